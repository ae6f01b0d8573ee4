"""Expressions over the four daughter slots d1..d4 (0 or null = empty)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ramify.schemas import SLOT_COLUMNS


def slot(c) -> Column:
    """A slot value with null read as 0 (an empty slot)."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0).cast("bigint"))


def slot_array(slots: int = 4) -> Column:
    """The first ``slots`` slots as an array<bigint>, nulls as 0."""
    return F.array(*[slot(c) for c in SLOT_COLUMNS[:slots]])


def count_nonzero(slots: int = 4) -> Column:
    """How many of the first ``slots`` slots hold a nonzero value."""
    total = None
    for c in SLOT_COLUMNS[:slots]:
        term = F.when(slot(c) != 0, F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total


def padded(values: Column, width: int = 4) -> list[Column]:
    """Columns d1..d<width> from an array, padded on the right with 0."""
    return [F.coalesce(F.get(values, i), F.lit(0).cast("bigint")).alias(SLOT_COLUMNS[i]) for i in range(width)]


def profile_label(k) -> Column:
    """The project's profile label, ``daughter num:<k>``."""
    return F.concat(F.lit("daughter num:"), (F.col(k) if isinstance(k, str) else k).cast("string"))

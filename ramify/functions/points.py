"""Expressions over points (x, y, z float32 triples).

Points are equal when all three coordinates are equal as numbers, so -0.0
equals 0.0, and a point with a null coordinate equals nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ramify.functions.text import positive_zero


def complete(*cols) -> Column:
    """True when every coordinate is non-null."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull() if isinstance(c, str) else c.isNotNull()
        cond = term if cond is None else cond & term
    return cond


def point_key(cols, names=("px", "py", "pz")) -> list[Column]:
    """Normalised coordinates (-0.0 as 0.0) for use as a join or grouping key."""
    return [positive_zero(c).alias(n) for c, n in zip(cols, names)]


def segment_length() -> Column:
    """Distance between a segment's points, computed in double precision."""
    return F.sqrt(sum(((F.col(f"e{c}").cast("double") - F.col(f"s{c}").cast("double")) ** 2 for c in "xyz"), F.lit(0.0)))

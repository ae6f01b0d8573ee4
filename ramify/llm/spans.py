"""Places of consecutive pieces of text, in time nearly proportional to their number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ramify.llm.quality_rules import let

#: Pieces whose lengths are added up one by one; beyond that, whole groups of them are.
GROUP = 128


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)


def starts(lengths: Column) -> Column:
    """Where each piece starts when pieces of these ``lengths`` (an int array) follow one another from 0 on.

    An aggregation that carries a growing array would copy it at every step, so only numbers are carried here.
    """
    def place(known: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(known) - 1) / GROUP).cast("int")),
                             lambda g: F.slice(known, g * GROUP + 1, F.lit(GROUP)))

        def place_groups(groups: Column) -> Column:
            def in_group(totals: Column) -> Column:
                return F.flatten(F.transform(groups, lambda group, g: let(
                    _total(F.slice(totals, F.lit(1), g)),
                    lambda before: F.transform(group, lambda _, i: before + _total(F.slice(group, F.lit(1), i))))))

            return let(F.transform(groups, _total), in_group)

        return F.when(F.size(known) == 0, F.array().cast("array<int>")).otherwise(let(groups, place_groups))

    return let(lengths, place)

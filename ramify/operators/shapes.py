"""Branches of equal shape, found without comparing them pair by pair."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ramify.operators.graph import narrow_copy
from ramify.operators.joins import split_join
from ramify.operators.references import daughter_links
from ramify.schemas import SLOT_COLUMNS
from ramify.session import materialize

#: Codes are numbers modulo this prime, 2**61 - 1.
PRIME = 2**61 - 1


def _times(a: Column, b: Column) -> Column:
    exact = a.cast("decimal(19,0)") * b.cast("decimal(19,0)")
    return (exact % F.lit(Decimal(PRIME))).cast("bigint")


def _plus(a: Column, b: Column) -> Column:
    return (a + b) % F.lit(PRIME)


def shape_codes(segments: DataFrame, seed: int = 1) -> DataFrame:
    """(id, height, code1, code2): equal for two segments whose branches have the same shape.

    The shape of a branch is a polynomial: x for a segment without children, otherwise
    y plus the product of its children's polynomials. Only equal shapes have equal
    polynomials (Liu, "A tree distinguishing polynomial", 2021). A code is its value at a random point
    modulo a prime of 61 bits. Two different shapes of n segments share both codes with a
    probability below (n / 2**61) squared.

    Segments on a ring of references, or above one, are left out.

    A segment that waits for one child only is a linear function of that child's value, so
    links to it can lead past it to the child. Runs of such segments halve in every round,
    and the number of rounds grows with the logarithm of the number of segments.
    """
    draw = random.Random(seed)
    codes = {c: (F.lit(draw.randrange(1, PRIME)), F.lit(draw.randrange(1, PRIME))) for c in ("1", "2")}
    links = materialize(daughter_links(segments))
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    waits = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("waits"))
    # Per node: children not settled yet, the product of the settled ones' values, and the height they give.
    nodes = materialize(segments.select("id").join(waits, "id", "left").select(
        "id", F.coalesce("waits", zero).alias("waits"), F.lit(0).alias("height"), *[one.alias(f"product{c}") for c in codes]))
    # A link gives factor * value + term of the node at its end, and the larger of height + lift and least.
    open_links = links.select("src", "dst", F.lit(0).alias("lift"), F.lit(0).alias("least"),
                              *[one.alias(f"factor{c}") for c in codes], *[zero.alias(f"term{c}") for c in codes])
    done = []
    while True:
        # Only a segment without children has height 0 when nothing is left to wait for.
        settled = nodes.where("waits = 0").select("id", "height", *[
            F.when(F.col("height") == 0, x).otherwise(_plus(y, F.col(f"product{c}"))).alias(f"code{c}")
            for c, (x, y) in codes.items()])
        done.append(settled)
        if settled.isEmpty():
            break
        met = materialize(split_join(open_links, settled.withColumnRenamed("id", "dst"), "dst", "left"))
        # A segment has at most four children, so the lists are short.
        gained = met.where(F.col("height").isNotNull()).groupBy(F.col("src").alias("id")).agg(
            F.count(F.lit(1)).alias("_n"), F.max(F.greatest(F.col("height") + F.col("lift"), "least") + 1).alias("_height"),
            *[F.collect_list(_plus(_times(F.col(f"factor{c}"), F.col(f"code{c}")), F.col(f"term{c}"))).alias(f"_values{c}")
              for c in codes])
        nodes = materialize(nodes.where("waits > 0").join(gained, "id", "left").select(
            "id", (F.col("waits") - F.coalesce("_n", zero)).alias("waits"), F.greatest("height", "_height").alias("height"),
            *[F.when(F.col("_n").isNull(), F.col(f"product{c}")).otherwise(
                F.aggregate(f"_values{c}", F.col(f"product{c}"), _times)).alias(f"product{c}") for c in codes]))
        left = met.where(F.col("height").isNull()).drop("height", "code1", "code2")
        single = nodes.where("waits = 1").select(F.col("id").alias("src"), "height", *[f"product{c}" for c in codes])
        past = left.join(single, "src").select(
            F.col("src").alias("dst"), F.col("dst").alias("_dst"), (F.col("lift") + 1).alias("_lift"),
            F.greatest("height", F.col("least") + 1).alias("_least"),
            *[_times(F.col(f"product{c}"), F.col(f"factor{c}")).alias(f"_factor{c}") for c in codes],
            *[_plus(y, _times(F.col(f"product{c}"), F.col(f"term{c}"))).alias(f"_term{c}") for c, (_, y) in codes.items()])
        passed = F.col("_dst").isNotNull()

        def through(column: str, value: Column) -> Column:
            return F.when(passed, value).otherwise(F.col(column)).alias(column)

        open_links = materialize(split_join(left, past, "dst", "left").select(
            "src", F.coalesce("_dst", "dst").alias("dst"), through("lift", F.col("lift") + F.col("_lift")),
            through("least", F.greatest("least", F.col("_least") + F.col("lift"))),
            *[through(f"factor{c}", _times(F.col(f"factor{c}"), F.col(f"_factor{c}"))) for c in codes],
            *[through(f"term{c}", _plus(_times(F.col(f"factor{c}"), F.col(f"_term{c}")), F.col(f"term{c}"))) for c in codes]))
    out = done[0]
    for rows in done[1:]:
        out = out.unionByName(rows)
    return out


def duplicate_branches(segments: DataFrame) -> DataFrame:
    """(id, shape, height, n_same): segments grouped by the shape of the branch below them.

    ``shape`` is the smallest id of the group and ``n_same`` its size. Ids, coordinates and
    the order of daughters play no part. Segments on or above a ring of references are left out.
    """
    coded = materialize(shape_codes(narrow_copy(segments, *SLOT_COLUMNS)))
    key = ["height", "code1", "code2"]
    groups = coded.groupBy(*key).agg(F.min("id").alias("shape"), F.count(F.lit(1)).alias("n_same"))
    # Segments without children all share one shape; joining on other expressions than the grouping lets Spark divide them.
    groups = groups.select("shape", "n_same", *[F.bitwise_not(c).alias(f"_{c}") for c in key])
    return coded.join(groups, [F.bitwise_not(coded[c]) == groups[f"_{c}"] for c in key]).select("id", "shape", "height", "n_same")

"""Where upstream the lines of two segments part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ramify.functions.points import complete, point_key
from ramify.operators.graph import depth_of_chains
from ramify.operators.references import daughter_links
from ramify.schemas import END_COLUMNS, SLOT_COLUMNS
from ramify.session import materialize


def pairs_ending_together(segments: DataFrame) -> DataFrame:
    """(a, b) with a < b: all pairs of segments with the same end point."""
    ends = segments.where(complete(*END_COLUMNS)).select("id", *point_key(END_COLUMNS))
    key = ["px", "py", "pz"]
    return ends.withColumnRenamed("id", "a").join(ends.withColumnRenamed("id", "b"), key).where("a < b").select("a", "b")


def common_ancestor(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b, ancestor, up_a, up_b): the first segment on the line of ``a`` that is also on that of ``b``.

    A line leads from a segment to its parent (the largest id that links to it), that one's
    parent and so on. The last three columns are null if the lines share no segment, or
    one of them returns to a segment it has passed.

    One table per power of two holds each segment's ancestor that many steps up. The deeper
    of two segments is raised to the level of the other, then both go up as long as they
    differ. That takes two joins per table: the logarithm of the depth, not the depth.
    """
    links = daughter_links(segments.select("id", *SLOT_COLUMNS))
    parents = materialize(segments.select("id").join(links.groupBy(F.col("dst").alias("id")).agg(
        F.max("src").alias("parent")), "id", "left"))
    depths = materialize(depth_of_chains(parents))  # null depth: the line runs into a ring
    jumps = [materialize(parents.join(depths.where("depth is not null"), "id", "left_semi").where("parent is not null"))]
    while True:
        last = jumps[-1]
        next_ = materialize(last.withColumnRenamed("parent", "_via").join(
            last.select(F.col("id").alias("_via"), "parent"), "_via").select("id", "parent"))
        if next_.isEmpty():
            break
        jumps.append(next_)

    def up(state: DataFrame, side: str, table: DataFrame) -> DataFrame:
        return state.join(table.select(F.col("id").alias(side), F.col("parent").alias(f"up_{side}")), side, "left")

    state = pairs.select("a", "b", F.col("a").alias("x"), F.col("b").alias("y"))
    for side, name in (("a", "da"), ("b", "db")):
        state = state.join(depths.select(F.col("id").alias(side), F.col("depth").alias(name)), side, "left")
    known = materialize(state)
    state = known.where("da is not null and db is not null")
    for k, table in reversed(list(enumerate(jumps))):
        gap = F.col("da") - F.col("db")
        for side, rise in (("x", gap), ("y", -gap)):
            bit = (rise > 0) & (F.shiftright(rise, k).bitwiseAND(F.lit(1)) == 1)
            state = up(state, side, table).withColumn(side, F.when(bit, F.col(f"up_{side}")).otherwise(F.col(side))).drop(
                f"up_{side}")
    state = materialize(state)
    for table in reversed(jumps):
        state = up(up(state, "x", table), "y", table)
        apart = F.coalesce(F.col("up_x") != F.col("up_y"), F.lit(False))
        state = materialize(state.select("a", "b", "da", "db", *[F.when(apart, F.col(f"up_{s}")).otherwise(F.col(s)).alias(s)
                                                                 for s in ("x", "y")]))
    met = up(up(state, "x", jumps[0]), "y", jumps[0]).select("a", "b", F.when(F.col("x") == F.col("y"), F.col("x")).when(
        F.col("up_x") == F.col("up_y"), F.col("up_x")).alias("ancestor")).where("ancestor is not null")
    levels = depths.select(F.col("id").alias("ancestor"), "depth")
    return known.join(met.join(levels, "ancestor"), ["a", "b"], "left").select(
        "a", "b", "ancestor", (F.col("da") - F.col("depth")).cast("int").alias("up_a"),
        (F.col("db") - F.col("depth")).cast("int").alias("up_b"))

"""Connected pieces of limited size, so that no single network holds up work done piece by piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ramify.operators.graph import chain_ends, narrow_copy
from ramify.operators.joins import split_join
from ramify.operators.references import daughter_links
from ramify.schemas import SLOT_COLUMNS
from ramify.session import store


def split_network(segments: DataFrame, size: int = 500) -> DataFrame:
    """(id, piece, n_segments): every segment in one connected piece of at most ``size`` segments.

    Two linked pieces always hold more than ``size`` segments together, so no cut is needless
    and a component of at most ``size`` segments stays whole. ``piece`` is the smallest id in it.

    Every segment starts as a piece. In each round about half of the pieces, drawn by a
    hash, ask a linked one of the other half to take them in, and that one takes the
    smallest as long as they fit. Pieces only grow, so a link between two that don't fit together is done with.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    segments = narrow_copy(segments, *SLOT_COLUMNS)
    one = F.lit(1).cast("bigint")
    links = store(daughter_links(segments).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), one.alias("n_a"), one.alias("n_b")).distinct())
    links = links.where(F.col("n_a") + F.col("n_b") <= size)
    taken, turn = [], 0
    while not links.isEmpty():
        asks = links.union(links.select("b", "a", "n_b", "n_a")).where(
            (F.xxhash64("a", F.lit(turn)) % 2 == 0) & (F.xxhash64("b", F.lit(turn)) % 2 != 0))
        asks = asks.groupBy(F.col("a").alias("id"), F.col("n_a").alias("n")).agg(
            F.min(F.struct(F.xxhash64("b", "a"), F.col("b").alias("up"), F.col("n_b").alias("n_up"))).alias("_b")).select(
            "id", "n", "_b.up", "_b.n_up")
        # Each one that asks has a segment or more, so no more than ``size`` of them can fit.
        smallest = Window.partitionBy("up").orderBy("n", "id")
        asks = asks.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= size)
        merged = store(asks.withColumn("_sum", F.col("n_up") + F.sum("n").over(
            smallest.rowsBetween(Window.unboundedPreceding, 0))).where(F.col("_sum") <= size).select("id", "up", "_sum"))
        taken.append(merged.select("id", "up"))
        grown = merged.groupBy("up").agg(F.max("_sum").alias("n"))
        changed = store(merged.select("id", "up").join(grown, "up").select("id", "up", "n").union(grown.select("up", "up", "n")))
        for end in ("a", "b"):
            links = split_join(links, changed.withColumnRenamed("id", end), end, "left").withColumns(
                {end: F.coalesce("up", end), f"n_{end}": F.coalesce("n", f"n_{end}")}).drop("up", "n")
        swap = F.col("a") > F.col("b")
        links = store(links.where((F.col("a") != F.col("b")) & (F.col("n_a") + F.col("n_b") <= size)).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.when(swap, F.col("n_b")).otherwise(F.col("n_a")).alias("n_a"),
            F.when(swap, F.col("n_a")).otherwise(F.col("n_b")).alias("n_b")).distinct())
        turn += 1
    into = segments.select("id", F.lit(None).cast("bigint").alias("up")).limit(0)
    for merged in taken:
        into = into.union(merged)
    placed = store(chain_ends(segments.select("id").join(into, "id", "left")))
    named = placed.groupBy("end").agg(F.min("id").alias("piece"), F.count(F.lit(1)).alias("n_segments"))
    return placed.join(named, "end").select("id", "piece", "n_segments")

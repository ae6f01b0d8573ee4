"""Branches of a network: runs of segments between branching points, and their orders.

A long vessel or river arm is stored as many short segments in a row. These
operators look at such rows as one branch each, either by order (how many
branches an order has and how long they are) or by merging every unbranched run
into a single segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ramify.functions.slots import padded
from ramify.operators.graph import connected_components, leaves_first, narrow_copy, segment_length
from ramify.operators.joins import split_join
from ramify.operators.references import daughter_links
from ramify.schemas import END_COLUMNS, SLOT_COLUMNS, START_COLUMNS
from ramify.session import materialize


def branching_ratios(segments: DataFrame) -> DataFrame:
    """(strahler, n_branches, mean_length, ratio), one row per Strahler order that occurs.

    A branch of an order begins at each of its segments that has no parent of
    the same order, and its length is that of all its segments. ``ratio`` compares
    the number of branches with that of the next order. Segments on a cycle or
    above one have no order and are left out.
    """
    segments = narrow_copy(segments, *SLOT_COLUMNS, *START_COLUMNS, *END_COLUMNS)
    resolved, links = leaves_first(segments)
    orders = materialize(resolved.select("id", "strahler"))
    parents = split_join(links, orders.select(F.col("id").alias("dst"), "strahler"), "dst")
    continued = parents.join(orders.select(F.col("id").alias("src"), "strahler"), ["src", "strahler"], "left_semi")
    begins = orders.join(continued.select(F.col("dst").alias("id")).distinct(), "id", "left_anti")
    counts = begins.groupBy("strahler").agg(F.count(F.lit(1)).alias("n_branches"))
    lengths = segments.select("id", segment_length().alias("length")).join(orders, "id").groupBy("strahler").agg(
        F.sum("length").alias("length"))
    per_order = materialize(counts.join(lengths, "strahler"))
    above = per_order.select((F.col("strahler") - 1).alias("strahler"), F.col("n_branches").alias("_above"))
    return per_order.join(above, "strahler", "left").select(
        F.col("strahler").cast("int").alias("strahler"), "n_branches",
        (F.col("length") / F.col("n_branches")).alias("mean_length"),
        (F.col("n_branches") / F.col("_above")).alias("ratio"))


def continuations(links: DataFrame) -> DataFrame:
    """(src, dst) where ``dst`` is the only child of ``src`` and ``src`` the only parent of ``dst``."""
    single_child = links.groupBy("src").agg(F.count(F.lit(1)).alias("_n"), F.min("dst").alias("dst")).where("_n = 1")
    single_parent = links.groupBy("dst").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
    return split_join(single_child.select("src", "dst"), single_parent.select("dst"), "dst", "left_semi")


def simplify_network(segments: DataFrame) -> DataFrame:
    """One row per unbranched run of segments, with the run's ends, length and daughters.

    Columns: id and last_id (first and last segment), n_segments, length (null
    when one segment's is), the start point of the first and the end point of the
    last segment, and the last segment's daughters, ascending, in d1..d4. Each
    daughter is the id of another row. A closed ring starts at its smallest id.

    A run is a component of the links between segments that continue into each
    other, so the number of rounds grows with the logarithm of its length, and
    its columns are plain aggregates that need no order.
    """
    segments = narrow_copy(segments, *SLOT_COLUMNS, *START_COLUMNS, *END_COLUMNS)
    links = materialize(daughter_links(segments))
    onward = materialize(continuations(links))
    runs = connected_components(segments.select("id"), onward)
    # A segment has four slots, so these lists hold at most four ids.
    kids = links.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("_kids"))
    known = segments.select("id", segment_length().alias("length"), *START_COLUMNS, *END_COLUMNS) \
        .join(runs, "id") \
        .join(onward.select(F.col("src").alias("id"), F.col("dst").alias("_next")), "id", "left") \
        .join(onward.select(F.col("dst").alias("id"), F.lit(True).alias("_led")), "id", "left") \
        .join(kids.withColumnRenamed("src", "id"), "id", "left")
    first, last = F.struct("id", *START_COLUMNS), F.struct("id", *END_COLUMNS, *padded(F.col("_kids")))
    merged = known.groupBy("component").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.when(F.count("length") == F.count(F.lit(1)), F.sum("length")).alias("length"),
        # Every segment of a ring has one before and one after it; there the smallest id is the first.
        F.coalesce(F.max(F.when(F.col("_led").isNull(), first)), F.min(first)).alias("_first"),
        F.coalesce(F.max(F.when(F.col("_next").isNull(), last)),
                   F.max(F.when(F.col("_next") == F.col("component"), last))).alias("_last"))
    return merged.select(
        "_first.id", F.col("_last.id").alias("last_id"), "n_segments", "length",
        *[f"_first.{c}" for c in START_COLUMNS], *[f"_last.{c}" for c in (*END_COLUMNS, *SLOT_COLUMNS)])

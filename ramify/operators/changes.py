"""Branches of a network that differ between two states of it, each named by its topmost changed segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ramify.functions.slots import slot_array
from ramify.operators.graph import chain_ends, reference_cycles
from ramify.operators.joins import split_join
from ramify.operators.references import daughter_links
from ramify.schemas import SLOT_COLUMNS, VALUE_COLUMNS
from ramify.session import materialize


def changed_segments(old: DataFrame, new: DataFrame) -> DataFrame:
    """(id, d1..d4, changed, is_new) for every id of ``new``.

    A segment is changed if ``old`` lacks it, or if a value or the set of its daughters
    differs; the order of the slots and repeated daughters don't count.
    """
    plain = [c for c in VALUE_COLUMNS if c not in SLOT_COLUMNS]
    daughters = F.array_sort(F.array_distinct(F.filter(slot_array(4), lambda d: d != 0)))
    before = old.select(F.col("id"), F.lit(True).alias("_known"), daughters.alias("_d"), *[F.col(c).alias(f"_{c}") for c in plain])
    same = F.col("_d") == daughters
    for c in plain:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    is_new = F.col("_known").isNull()
    return new.join(before, "id", "left").select("id", *SLOT_COLUMNS, (is_new | ~same).alias("changed"), is_new.alias("is_new"))


def _reached(start: DataFrame, arcs: DataFrame) -> DataFrame:
    """``start`` (top, at) and every (top, at) that follows from it along ``arcs`` (src, dst)."""
    found = last = materialize(start)
    while True:
        step = split_join(last.withColumnRenamed("at", "src"), arcs, "src").select("top", F.col("dst").alias("at")).distinct()
        last = materialize(step.join(found, ["top", "at"], "left_anti"))
        if last.isEmpty():
            return found
        found = materialize(found.unionByName(last))


def changed_subtrees(old: DataFrame, new: DataFrame) -> DataFrame:
    """(id, is_new, n_segments, n_changed): the changed segments of ``new`` that no other changed one leads to.

    ``n_segments`` counts the segment and all that it leads to by daughter links, each once,
    and ``n_changed`` the changed ones among them. Changed segments that lead to each other
    are one row under their smallest id.

    Rings of references are merged into one node first. Then runs of nodes with a single
    parent are skipped in rounds that grow with the logarithm of their length, so that only
    nodes with several parents are visited one after the other.
    """
    segments = materialize(changed_segments(old, new))
    rings = reference_cycles(segments)
    member = materialize(segments.join(rings, "id", "left").select(
        "id", F.coalesce("cycle_min", "id").alias("node"), "changed", "is_new"))
    first = F.min(F.when(F.col("changed"), F.struct("id", "is_new")))
    counted = member.groupBy(F.col("node").alias("id")).agg(
        first.alias("first"), F.count(F.lit(1)).alias("n"), F.count_if("changed").alias("n_changed"))
    arcs = daughter_links(segments)
    for side in ("src", "dst"):
        arcs = split_join(arcs, member.select(F.col("id").alias(side), F.col("node").alias(f"_{side}")), side)
    arcs = materialize(arcs.where("_src != _dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct())
    parents = arcs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_up"), F.min("src").alias("up"))
    nodes = materialize(counted.join(parents, "id", "left"))

    def skip_runs(stop) -> tuple[DataFrame, DataFrame]:
        """The node to stop at on the way up from each node, and the arcs from such nodes to the ends of runs."""
        ends = chain_ends(nodes.select("id", F.when(~stop & (F.col("n_up") == 1), F.col("up")).alias("up")))
        into = split_join(arcs, nodes.where(stop | (F.col("n_up") > 1)).select(F.col("id").alias("dst")), "dst", "left_semi")
        return ends, materialize(split_join(into, ends.withColumnRenamed("id", "src"), "src").select(
            F.col("end").alias("src"), "dst").distinct())

    changed = nodes.where(F.col("first").isNotNull()).select("id")
    _, short = skip_runs(F.col("first").isNotNull())
    # A changed node hides those below it. Unchanged nodes with several parents pass this on.
    below = split_join(short, changed.withColumnRenamed("id", "src"), "src", "left_semi").select(
        F.lit(0).alias("top"), F.col("dst").alias("at")).distinct()
    hidden = _reached(below, short).select(F.col("at").alias("id"))
    tops = materialize(changed.join(hidden, "id", "left_anti").withColumn("is_top", F.lit(True)))
    nodes = materialize(nodes.join(tops, "id", "left"))
    ends, short = skip_runs(F.col("is_top").isNotNull())
    branches = _reached(tops.select(F.col("id").alias("top"), F.col("id").alias("at")), short)
    weights = ends.join(nodes.select("id", "n", "n_changed"), "id").groupBy(F.col("end").alias("at")).agg(
        F.sum("n").alias("n"), F.sum("n_changed").alias("n_changed"))
    sizes = branches.join(weights, "at").groupBy(F.col("top").alias("id")).agg(
        F.sum("n").alias("n_segments"), F.sum("n_changed").alias("n_changed"))
    return sizes.join(nodes.select("id", "first"), "id").select("first.id", "first.is_new", "n_segments", "n_changed")

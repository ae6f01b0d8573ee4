"""Changes to a latest-version network: repairs of what its checks find, and what a delivery affects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ramify.functions.points import point_key
from ramify.functions.slots import count_nonzero, padded, slot_array
from ramify.operators.joins import split_join
from ramify.operators.points import broken_joins, parent_table
from ramify.operators.references import clean_daughters, explode_daughters
from ramify.schemas import END_COLUMNS, SEGMENT_COLUMNS, SLOT_COLUMNS, START_COLUMNS
from ramify.session import materialize


def repair_network(latest: DataFrame, within: float = 0.25) -> DataFrame:
    """The 16 segment columns after repair, ``moved`` and ``n_dropped``, one row per id of ``latest``.

    A segment that :func:`broken_joins` lists starts at the end of the parent named there;
    ``moved`` is true for it. The daughters are the distinct ids in the four slots that exist
    and are not the segment's own, ascending; ``n_dropped`` slots with a value were given up.
    """
    latest = materialize(latest.select(*SEGMENT_COLUMNS))
    ends = latest.select(F.col("id").alias("parent"), *[F.col(e).alias(f"_{s}") for s, e in zip(START_COLUMNS, END_COLUMNS)])
    starts = broken_joins(latest, within).select("id", "parent").join(ends, "parent").drop("parent")
    pairs = latest.select("id", F.explode(F.array_distinct(slot_array(4))).alias("daughter")).where(
        "daughter != 0 and daughter != id")
    kept = split_join(pairs, latest.select(F.col("id").alias("daughter")), "daughter", "left_semi").groupBy("id").agg(
        F.array_sort(F.collect_list("daughter")).alias("_kids"))
    joined = latest.join(starts.withColumn("moved", F.lit(True)), "id", "left").join(kept, "id", "left")
    new = {s: F.when(F.col("moved"), F.col(f"_{s}")).otherwise(F.col(s)).alias(s) for s in START_COLUMNS}
    new |= dict(zip(SLOT_COLUMNS, padded(F.col("_kids"))))
    return joined.select(*[new.get(c, F.col(c)) for c in SEGMENT_COLUMNS], F.coalesce("moved", F.lit(False)).alias("moved"),
                         (count_nonzero(4) - F.coalesce(F.size("_kids"), F.lit(0))).cast("int").alias("n_dropped"))


def repair_log(latest: DataFrame, repaired: DataFrame) -> DataFrame:
    """(id, moved, n_dropped, old, new): every repaired segment with its start point and slots before and after."""
    values = [*START_COLUMNS, *SLOT_COLUMNS]
    before = latest.select("id", F.struct(*values).alias("old"))
    return repaired.where("moved or n_dropped > 0").select("id", "moved", "n_dropped", F.struct(*values).alias("new")).join(
        before, "id").select("id", "moved", "n_dropped", "old", "new")


def segment_lists(segments: DataFrame, network: DataFrame) -> DataFrame:
    """(id, d1..d4, parents): cleaned daughters and geometric parents of ``segments``, a part of ``network``."""
    return clean_daughters(segments, 3, network).select("id", *SLOT_COLUMNS).join(parent_table(segments, network), "id")


def affected_segments(old: DataFrame, new: DataFrame) -> DataFrame:
    """(id, change, d1..d4, parents): segments of ``new`` whose daughters or parents are not those they had in ``old``.

    Both are one row per id. ``change`` is "added" for an id that ``old`` lacks and otherwise
    "changed". Lists are computed only for segments that a change can reach: those that
    changed, that name an added id, or that start where a changed segment ends or ended.
    """
    columns = ["id", *START_COLUMNS, *END_COLUMNS, *SLOT_COLUMNS]
    old, new = materialize(old.select(*columns)), materialize(new.select(*columns))
    before = old.select(F.col("id"), F.struct(*columns[1:]).alias("_old"))
    moved = materialize(new.join(before, "id", "left").where(~F.struct(*columns[1:]).eqNullSafe(F.col("_old"))))
    added = moved.where(F.col("_old").isNull()).select("id")
    naming = split_join(explode_daughters(new), added.withColumnRenamed("id", "daughter"), "daughter", "left_semi").select("id")
    key = ["px", "py", "pz"]
    ends = moved.select(*point_key(END_COLUMNS, key)).union(
        moved.select(*point_key([F.col(f"_old.{c}") for c in END_COLUMNS], key))).distinct()
    starting = new.select("id", *point_key(START_COLUMNS, key)).join(ends, key, "left_semi").select("id")
    reached = materialize(moved.select("id").union(naming).union(starting).distinct())
    now = segment_lists(new.join(reached, "id", "left_semi"), new)
    then = segment_lists(old.join(reached, "id", "left_semi"), old)
    lists = F.struct(*SLOT_COLUMNS, "parents")
    return now.join(then.select("id", lists.alias("_then")), "id", "left").where(~lists.eqNullSafe(F.col("_then"))).select(
        "id", F.when(F.col("_then").isNull(), "added").otherwise("changed").alias("change"), *SLOT_COLUMNS, "parents")

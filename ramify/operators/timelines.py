"""Deliveries seen over time: references against the versions in force, and lengths month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ramify.functions.points import segment_length
from ramify.functions.slots import slot_array
from ramify.operators.versions import segment_history, with_arrival
from ramify.schemas import END_COLUMNS, START_COLUMNS, VALUE_COLUMNS
from ramify.session import store

#: Size of a length sketch; its ranks are off by about a third of a percent.
SKETCH_SIZE = 1024


def references_as_of(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """(file_id, line_no, slot, id, daughter, daughter_from, joined), one row per delivered daughter reference.

    ``daughter_from`` is the start of the daughter's version that was in force when the
    reference's file was received, null if there was none yet. ``joined`` tells whether
    that version starts where the reference's own row ends.

    The moments at which a daughter is named are sorted together with the starts of its
    versions, and each takes the last version before it. Only distinct moments take part,
    so a daughter that very many rows name has as many as there are deliveries. The rows are
    stored once, since references, moments and versions all come from them.
    """
    prepared = store(prepared.select("file_id", "line_no", "id", *VALUE_COLUMNS))
    references = with_arrival(prepared, manifest).select(
        "file_id", "line_no", "id", "received_at", *END_COLUMNS, F.posexplode(slot_array(4)).alias("slot", "daughter")).where(
        "daughter != 0")
    start = F.struct(F.col("valid_from").alias("daughter_from"), *START_COLUMNS)
    versions = segment_history(prepared, manifest).select(
        F.col("id").alias("daughter"), F.col("valid_from").alias("at"), start.alias("version"))
    moments = references.select("daughter", F.col("received_at").alias("at")).distinct()
    # At equal times the version (named) sorts before the moment that looks for it.
    in_order = Window.partitionBy("daughter").orderBy("at", F.col("version").isNull())
    found = versions.unionByName(moments, allowMissingColumns=True).select(
        "daughter", F.col("at").alias("received_at"), F.col("version").isNull().alias("_asked"),
        F.last("version", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_v")).where(
        "_asked")
    meets = F.lit(True)
    for s, e in zip(START_COLUMNS, END_COLUMNS):
        meets = meets & F.coalesce(F.col(f"_v.{s}") == F.col(e), F.lit(False))
    return references.join(found, ["daughter", "received_at"]).select(
        "file_id", "line_no", (F.col("slot") + 1).cast("int").alias("slot"), "id", "daughter", "_v.daughter_from",
        F.when(F.col("_v").isNotNull(), meets).alias("joined"))


def _month(moment: str) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(F.col(moment)) / 86400).cast("int"))
    return F.trunc(day, "month").alias("month")


def length_summaries(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """(month, ord, n, sketch): segment lengths per month of arrival and order, as mergeable KLL sketches.

    Every delivered row counts, repeated and corrected ones too. The summary of a month
    is a few kilobytes per order and need not be computed again once the month is over.
    """
    lengths = with_arrival(prepared, manifest).select(_month("received_at"), "ord", segment_length().alias("length"))
    return lengths.where(F.col("length").isNotNull()).groupBy("month", "ord").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("length", F.lit(SKETCH_SIZE)).alias("sketch"))


def length_quantiles(summaries: DataFrame, manifest: DataFrame) -> DataFrame:
    """(month, ord, n, p50, p90, p99) over all rows received by the end of each month with a delivery.

    Only the stored ``summaries`` are read. ``n`` is exact; a quantile is off by less than 1% of n in rank.
    """
    # The months are few: one value for each calendar month with a delivery.
    months = [r.month for r in manifest.select(_month("received_at")).distinct().collect()]
    later = F.filter(F.array(*map(F.lit, months)) if months else F.array().cast("array<date>"), lambda m: m >= F.col("month"))
    merged = summaries.select("ord", "n", "sketch", F.explode(later).alias("month")).groupBy("month", "ord").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_s"))
    return merged.select("month", "ord", "n", *[F.kll_sketch_get_quantile_double("_s", F.lit(q)).alias(name)
                                                for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])

"""Structured Streaming jobs: continuous ingest, a live order histogram and landing-zone counts.

Each job reads a table folder as a file stream and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

* ``start_ingest`` appends validated rows and quarantined lines through two
  file sinks. File sinks commit each micro-batch through their own log, so a
  restarted batch is never written twice.
* ``start_order_histogram`` keeps a table of every id's latest version beside
  its checkpoint and publishes the histogram of their orders as a numbered
  snapshot per micro-batch.
* ``start_arrival_counts`` aggregates the file manifest per UTC arrival day.

The ``(spark, tables_dir)`` functions run a job to completion over everything
currently in the folder (``availableNow``) and return its final result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ramify.operators.ingest import classify, typed_segments
from ramify.operators.versions import LATEST_CTE
from ramify.schemas import LINE_SCHEMA, MANIFEST_SCHEMA
from ramify.session import checkpoint_dir
from ramify.sources.tables import table_path
from ramify.sources.text_io import latest_snapshot_path, mark_complete, new_snapshot_path

_DAY_MICROS = 86_400_000_000


def _stream(spark: SparkSession, folder: str, schema, pattern: str | None = None,
            max_files: int | None = None) -> DataFrame:
    """A parquet file stream over a landing folder, optionally limited to file names matching ``pattern``."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_ingest(spark: SparkSession, lines_dir: str, prepared_dir: str, quarantine_dir: str,
                 checkpoint_root: str, available_now: bool = False, pattern: str | None = None,
                 max_files: int | None = None) -> list[StreamingQuery]:
    """Validate export lines as they land; append prepared rows and quarantined lines."""
    c = classify(_stream(spark, lines_dir, LINE_SCHEMA, pattern, max_files))
    valid = c.where(F.col("reason").isNull() & ~F.col("zero_id")).select(
        "file_id", "line_no", *typed_segments(c))
    bad = c.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")
    out = []
    for df, path, name in ((valid, prepared_dir, "prepared"), (bad, quarantine_dir, "quarantine")):
        writer = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", os.path.join(checkpoint_root, name)).outputMode("append")
        out.append(_trigger(writer, available_now).start())
    return out


def _publish(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = new_snapshot_path(batch.sparkSession, folder)
        batch.write.parquet(path)
    return write


def start_order_histogram(spark: SparkSession, lines_dir: str, manifest_path: str, output_dir: str,
                          checkpoint_root: str, available_now: bool = False, pattern: str | None = None,
                          max_files: int | None = None) -> StreamingQuery:
    """Order histogram of the latest version of every id, updated per micro-batch.

    Each micro-batch reads the manifest anew. Lines of files that it does not
    list yet are kept and tried again with every later batch.
    """
    c = classify(_stream(spark, lines_dir, LINE_SCHEMA, pattern, max_files))
    valid = c.where(F.col("reason").isNull() & ~F.col("zero_id")).select("file_id", "line_no", *typed_segments(c))
    state_dir = os.path.join(checkpoint_root, "order_histogram_state")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.select("id", "file_id", "line_no", "ord")
        previous = latest_snapshot_path(session, state_dir)
        if previous:
            rows = rows.unionByName(session.read.parquet(f"{previous}/waiting"))
        listed = session.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).select("file_id", "received_at")
        newest = rows.join(listed, "file_id").select("id", F.struct("received_at", "file_id", "line_no", "ord").alias("v"))
        if previous:
            newest = newest.unionByName(session.read.parquet(f"{previous}/latest"))
        path = new_snapshot_path(session, state_dir)
        newest.groupBy("id").agg(F.max("v").alias("v")).write.parquet(f"{path}/latest")
        rows.join(listed, "file_id", "left_anti").write.parquet(f"{path}/waiting")
        # A batch that runs again after a stop merges the same rows, which changes nothing.
        mark_complete(session, path)
        latest = session.read.parquet(f"{path}/latest")
        _publish(output_dir)(latest.groupBy(F.col("v.ord").alias("ord")).agg(F.count(F.lit(1)).alias("n")), batch_id)

    query = valid.writeStream.option(
        "checkpointLocation", os.path.join(checkpoint_root, "order_histogram")).foreachBatch(update)
    return _trigger(query, available_now).start()


def arrival_counts(manifest: DataFrame) -> DataFrame:
    """(day, n_files, declared, n_late) per UTC arrival day; late means more than 2 days after export."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / _DAY_MICROS).cast("int"))
    late = F.coalesce(F.unix_micros("received_at") - F.unix_micros("exported_at") > 2 * _DAY_MICROS, F.lit(False))
    return manifest.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("declared_lines"), F.lit(0)).cast("bigint").alias("declared"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"))


def start_arrival_counts(spark: SparkSession, manifest_dir: str, output_dir: str, checkpoint_root: str,
                         available_now: bool = False, pattern: str | None = None,
                         max_files: int | None = None) -> StreamingQuery:
    """Per-day arrival counts of the manifest, republished per micro-batch."""
    counts = arrival_counts(_stream(spark, manifest_dir, MANIFEST_SCHEMA, pattern, max_files))
    query = counts.writeStream.outputMode("complete").option(
        "checkpointLocation", os.path.join(checkpoint_root, "arrival_counts")).foreachBatch(_publish(output_dir))
    return _trigger(query, available_now).start()


def _workspace(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex[:12]}")


def _table(tables_dir: str, name: str) -> str:
    """A table's path as a pattern, which a file stream accepts for one file as well as for a folder of them."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def ingest_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming ingest over every landed line and return the appended prepared rows."""
    ws = _workspace(spark, "ingest")
    prepared, quarantine = os.path.join(ws, "prepared"), os.path.join(ws, "quarantine")
    for q in start_ingest(spark, _table(tables_dir, "seg_lines"), prepared, quarantine,
                          os.path.join(ws, "checkpoints"), available_now=True):
        q.awaitTermination()
    return spark.read.parquet(prepared)


def order_histogram_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming order histogram to completion and return its latest snapshot."""
    ws = _workspace(spark, "order-histogram")
    out = os.path.join(ws, "histogram")
    start_order_histogram(spark, _table(tables_dir, "seg_lines"), table_path(tables_dir, "export_files"), out,
                          os.path.join(ws, "checkpoints"), available_now=True).awaitTermination()
    return spark.read.parquet(latest_snapshot_path(spark, out))


def arrival_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming arrival counts to completion and return the latest snapshot."""
    ws = _workspace(spark, "arrivals")
    out = os.path.join(ws, "counts")
    start_arrival_counts(spark, _table(tables_dir, "export_files"), out, os.path.join(ws, "checkpoints"),
                         available_now=True).awaitTermination()
    return spark.read.parquet(latest_snapshot_path(spark, out))


# Reference SQL (DuckDB) for the final results of the streaming jobs.
ORDER_HISTOGRAM_STREAM_SQL = LATEST_CTE + "SELECT ord, COUNT(*)::BIGINT AS n FROM merged GROUP BY ord"

ARRIVAL_COUNTS_STREAM_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER)) AS day,
       COUNT(*)::BIGINT AS n_files, COALESCE(SUM(declared_lines), 0)::BIGINT AS declared,
       SUM((exported_at IS NOT NULL AND epoch_us(received_at) - epoch_us(exported_at) > 172800000000)::INT)::BIGINT
         AS n_late
FROM export_files GROUP BY 1"""

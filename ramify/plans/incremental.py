"""Incremental upsert of delivered export files into the latest-version segment table.

Each run merges only what has landed since the last one. The table lives in
numbered snapshots under one folder. A snapshot holds ``segments`` (the latest
row per id, with its arrival key and the run that merged it), ``quarantine`` (the
invalid lines of all merged files, with the reason), ``ledger`` (how many lines of
each file are merged) and ``run`` (its number), and counts only once its
``_SUCCESS`` marker exists. A run that stops midway leaves an unmarked
snapshot that later runs ignore.

A listed file is merged when it has another number of lines than the ledger
says, so late lines are picked up, and files that the manifest does not list yet
wait. Merging a line twice changes nothing, because "latest wins" is a max over
the arrival key: several runs give the same table as one run over all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ramify.operators.ingest import split_ingest
from ramify.operators.versions import merge_into
from ramify.schemas import VALUE_COLUMNS
from ramify.sources.text_io import latest_snapshot_path, mark_complete, new_snapshot_path


def apply_export_updates(spark: SparkSession, lines: DataFrame, manifest: DataFrame, table_dir: str) -> str:
    """Merge newly landed lines of listed files into the table; returns the new snapshot's path."""
    previous = latest_snapshot_path(spark, table_dir)
    current = spark.read.parquet(f"{previous}/segments") if previous else None
    run = spark.read.parquet(f"{previous}/run").first()[0] + 1 if previous else 1
    listed = manifest.select("file_id", "received_at")
    landed = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines")).join(
        listed.select("file_id"), "file_id", "left_semi")
    changed = landed
    if previous:
        changed = landed.join(spark.read.parquet(f"{previous}/ledger"), ["file_id", "n_lines"], "left_anti")
    valid, invalid = split_ingest(lines.join(changed, "file_id", "left_semi"))
    if previous:
        invalid = spark.read.parquet(f"{previous}/quarantine").join(changed, "file_id", "left_anti").unionByName(invalid)
    path = new_snapshot_path(spark, table_dir)
    fresh = valid.join(listed, "file_id").withColumn("run", F.lit(run))
    merge_into(current, fresh).write.parquet(f"{path}/segments")
    invalid.write.parquet(f"{path}/quarantine")
    landed.write.parquet(f"{path}/ledger")
    spark.range(1).select(F.lit(run).alias("run")).write.parquet(f"{path}/run")
    mark_complete(spark, path)
    return path


def read_latest_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """(id, file_id, line_no, 15 value columns, run) of the newest complete snapshot."""
    path = latest_snapshot_path(spark, table_dir)
    return spark.read.parquet(f"{path}/segments").select("id", "file_id", "line_no", *VALUE_COLUMNS, "run")


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """(file_id, line_no, line, reason): the invalid lines behind the newest complete snapshot."""
    return spark.read.parquet(f"{latest_snapshot_path(spark, table_dir)}/quarantine")

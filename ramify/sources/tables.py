"""Readers for the parquet tables of a workload folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("seg_prepared", "seg_lines", "seg_points", "export_files")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster when the input has fewer splits than task slots.

    A table stored as a few large row groups scans in a few tasks, which
    leaves cores idle for CPU-heavy row work such as parsing and spelling.
    Large inputs already have more splits than slots and are left as they are,
    so this adds a shuffle only where the input is small.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "seg_prepared")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "seg_lines"))


def points(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "seg_points")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "export_files")

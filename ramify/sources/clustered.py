"""Segments stored so that neighbours in space share a file, and lookups by box that open only the files they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ramify.functions.points import complete
from ramify.functions.text import positive_zero
from ramify.operators.numbering import gap_free_rank
from ramify.schemas import END_COLUMNS, START_COLUMNS
from ramify.session import materialize
from ramify.sources.text_io import latest_snapshot_path, mark_complete, new_snapshot_path

BOUNDS = ["min_x", "min_y", "min_z", "max_x", "max_y", "max_z"]


def place_in_files(segments: DataFrame, n: int = 64) -> DataFrame:
    """``segments`` plus ``file``: 0 to n - 1 by place, n for those with a null coordinate.

    Space is cut into slabs of equally many segments along x, each slab along y and each
    of those parts along z. Segments are cut by their rank, so equal coordinates
    never make a file too large: all files hold the same number, give or take one.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    whole = complete(*START_COLUMNS, *END_COLUMNS)
    cuts = max(1, round(n ** (1 / 3)))
    middle = [((F.col(s).cast("double") + F.col(e)) / 2).alias(c) for s, e, c in zip(START_COLUMNS, END_COLUMNS, "xyz")]
    points = materialize(segments.where(whole).select("id", *middle))
    ends = points.agg(F.count(F.lit(1)), *[f(c) for c in "xyz" for f in (F.min, F.max)]).first()
    total, part = ends[0], F.lit(0)
    for i, axis in enumerate("xyz"):
        low, high = ends[1 + 2 * i] or 0.0, ends[2 + 2 * i] or 0.0
        # Parts come one after the other; within a part, segments are in order along this axis.
        keyed = points.withColumn("_key", part + (F.col(axis) - low) / (2 * (high - low) or 1))
        points = materialize(gap_free_rank(keyed, "_key", name="_rank").drop("_key"))
        parts = cuts ** (i + 1) if i < 2 else n
        part = F.floor(parts * (F.col("_rank") - 1) / F.lit(max(total, 1)))
        points = points.withColumn("file", part.cast("int")).drop("_rank")
        part = F.col("file")
    return segments.join(points.select("id", "file"), "id", "left").withColumn("file", F.coalesce("file", F.lit(n)))


def file_bounds(placed: DataFrame) -> DataFrame:
    """(file, min_x .. max_z): the box around each file's segments; null where a coordinate is."""
    whole = complete(*START_COLUMNS, *END_COLUMNS)
    ends = list(zip(START_COLUMNS, END_COLUMNS))
    sides = [F.min(F.when(whole, F.least(s, e))) for s, e in ends] + [F.max(F.when(whole, F.greatest(s, e))) for s, e in ends]
    bounds = placed.groupBy("file").agg(*[side.alias(name) for side, name in zip(sides, BOUNDS)])
    return bounds.select("file", *[positive_zero(c).alias(c) for c in BOUNDS])


def write_clustered(segments: DataFrame, folder: str, n: int = 64) -> str:
    """Write ``segments`` (one row per id) by place, with every file's bounds, as a new snapshot; returns its path."""
    spark = segments.sparkSession
    path = new_snapshot_path(spark, folder)
    place_in_files(segments, n).repartition(n + 1, "file").write.partitionBy("file").parquet(f"{path}/segments")
    file_bounds(spark.read.parquet(f"{path}/segments")).coalesce(1).write.parquet(f"{path}/bounds")
    mark_complete(spark, path)
    return path


def _meets(low: list[float], high: list[float], lower: list[Column], upper: list[Column]) -> Column:
    met = F.lit(True)
    for lo, hi, first, last in zip(low, high, lower, upper):
        met = met & (first <= hi) & (last >= lo)
    return met


def files_in_box(spark: SparkSession, folder: str, low: list[float], high: list[float]) -> list[int]:
    """Numbers of the files whose bounds meet the box from ``low`` to ``high``, touching included."""
    bounds = spark.read.parquet(f"{latest_snapshot_path(spark, folder)}/bounds")  # one row per file
    near = bounds.where(_meets(low, high, [F.col(c) for c in BOUNDS[:3]], [F.col(c) for c in BOUNDS[3:]]))
    return sorted(r.file for r in near.select("file").collect())


def segments_in_box(spark: SparkSession, folder: str, low: list[float], high: list[float]) -> DataFrame:
    """The segments whose own bounds meet the box; only files that can hold one are opened."""
    table = spark.read.parquet(f"{latest_snapshot_path(spark, folder)}/segments")
    some = table.where(F.col("file").isin(files_in_box(spark, folder, low, high)))
    ends = list(zip(START_COLUMNS, END_COLUMNS))
    return some.where(_meets(low, high, [F.least(s, e) for s, e in ends], [F.greatest(s, e) for s, e in ends])).drop("file")

"""Segments that cross or touch without sharing an end: places where a node is probably missing.

Two segments can only meet if the boxes around them do. Space is divided into cubes
of several sizes, each twice as wide as the one before. A segment owns the cubes of its own
size class that its box touches, at most a few, and is also entered in the cubes of
every larger class that occurs. Pairs meet in the cubes of the larger partner. So a few
long segments never force the many short ones into large cubes, and a dense region is
divided as finely as its segments are short.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ramify.functions.points import complete
from ramify.functions.text import positive_zero
from ramify.operators.joins import split_join
from ramify.schemas import END_COLUMNS, START_COLUMNS
from ramify.session import materialize

_POINTS = [*START_COLUMNS, *END_COLUMNS]


def _candidates(segments: DataFrame) -> DataFrame:
    """(id_a, id_b, points of both) for segments whose boxes meet and that share no end, each pair once."""
    boxes = segments.where(complete(*_POINTS)).select("id", *[positive_zero(c).cast("double").alias(c) for c in _POINTS])
    low = [F.least(s, e) for s, e in zip(START_COLUMNS, END_COLUMNS)]
    high = [F.greatest(s, e) for s, e in zip(START_COLUMNS, END_COLUMNS)]
    extent = F.greatest(*[h - lo for lo, h in zip(low, high)])
    sized = materialize(boxes.withColumn("size", F.ceil(F.log2(F.when(extent > 0, extent))).cast("int")))
    # One value per power of two between the shortest and the longest segment; points join the smallest class.
    sizes = sorted(r["size"] for r in sized.select("size").distinct().collect() if r["size"] is not None) or [0]
    sized = sized.withColumn("size", F.coalesce("size", F.lit(sizes[0])))
    entered = sized.select("*", F.explode(F.filter(F.array(*map(F.lit, sizes)), lambda c: c >= F.col("size"))).alias("class"))
    width = F.pow(F.lit(2.0), F.col("class"))
    for i in range(3):
        entered = entered.withColumn(f"c{i}", F.explode(F.sequence(F.floor(low[i] / width), F.floor(high[i] / width))))
    cube = F.xxhash64("class", "c0", "c1", "c2").alias("cube")
    small = entered.select(cube, "class", "c0", "c1", "c2", *[F.col(c).alias(f"b_{c}") for c in ("id", "size", *_POINTS)])
    large = entered.where(F.col("class") == F.col("size")).select(
        cube, F.col("size").alias("a_size"), *[F.col(c).alias(f"a_{c}") for c in ("id", *_POINTS)])
    met = split_join(small, large, "cube").where(F.col("class") == F.col("a_size"))
    met = met.where((F.col("b_size") < F.col("a_size")) | ((F.col("b_size") == F.col("a_size")) & (F.col("b_id") < F.col("a_id"))))
    for i, (s, e) in enumerate(zip(START_COLUMNS, END_COLUMNS)):
        lowest = F.greatest(F.least(f"a_{s}", f"a_{e}"), F.least(f"b_{s}", f"b_{e}"))
        highest = F.least(F.greatest(f"a_{s}", f"a_{e}"), F.greatest(f"b_{s}", f"b_{e}"))
        # Boxes that meet in several cubes count in the one that holds the lowest corner they share.
        met = met.where((lowest <= highest) & (F.floor(lowest / F.pow(F.lit(2.0), F.col("class"))) == F.col(f"c{i}")))
    for p in (START_COLUMNS, END_COLUMNS):
        for q in (START_COLUMNS, END_COLUMNS):
            same = [F.col(f"a_{x}") == F.col(f"b_{y}") for x, y in zip(p, q)]
            met = met.where(~(same[0] & same[1] & same[2]))
    return met.select("a_id", "b_id", *[f"{side}_{c}" for side in "ab" for c in _POINTS])


def _cross(a, b):
    return a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0]


def _dot(a, b):
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def segments_meet(points: tuple[float, ...]) -> bool:
    """Whether two closed segments in space, given by their 12 coordinates, have a point in common.

    Every float is a whole number of some power of two, so the test runs on integers and is exact.
    """
    ratios = [x.as_integer_ratio() for x in points]
    unit = max(below for _, below in ratios)
    x = [above * (unit // below) for above, below in ratios]
    p, q, r, s = x[0:3], x[3:6], x[6:9], x[9:12]
    u, v, w = ([b - a for a, b in zip(*ends)] for ends in ((p, q), (r, s), (p, r)))
    normal = _cross(u, v)
    square = _dot(normal, normal)
    if square:
        return _dot(w, normal) == 0 and all(0 <= _dot(_cross(w, d), normal) <= square for d in (v, u))
    along = next((d for d in (u, v) if any(d)), w)  # parallel, or one or both are a single point
    if any(_cross(w, along)):
        return False
    first = sorted((0, _dot(u, along)))
    second = sorted((_dot(w, along), _dot([b - a for a, b in zip(p, s)], along)))
    return max(first[0], second[0]) <= min(first[1], second[1])


def crossing_segments(segments: DataFrame) -> DataFrame:
    """(id_a, id_b), the smaller id first: segments with a common point but no common end, each pair once.

    Segments with a null coordinate are left out. A segment without length is a point
    and can lie on another segment.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            found = [sorted(row[:2]) for row in zip(*columns) if all(map(math.isfinite, row[2:])) and segments_meet(row[2:])]
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)],
                                             names=["id_a", "id_b"])

    return _candidates(segments).mapInArrow(check, "id_a long, id_b long")


# Tasks carry this module's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Files by place: even sizes, small boxes, and lookups that find everything."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ramify.operators import segments
from ramify.schemas import SEGMENT_COLUMNS
from ramify.sources import clustered, tables


@pytest.fixture(scope="module")
def network(spark, data_root):
    return segments.segment_set(tables.prepared(spark, os.path.join(data_root, "sf0.001"))).cache()


def volume(r):
    return (r.max_x - r.min_x) * (r.max_y - r.min_y) * (r.max_z - r.min_z)


def test_files_are_even_and_compact(spark, network):
    placed = clustered.place_in_files(network, 64).cache()
    sizes = Counter(r.file for r in placed.select("file").collect())
    broken = sizes.pop(64, 0)
    whole = network.count() - broken
    assert len(sizes) == 64 and max(sizes.values()) - min(sizes.values()) <= 1 and sum(sizes.values()) == whole
    boxes = [r for r in clustered.file_bounds(placed).collect() if r.file < 64]
    around = clustered.file_bounds(placed.where("file < 64").withColumn("file", F.lit(0))).first()
    assert sum(map(volume, boxes)) / len(boxes) <= 0.1 * volume(around)


def test_lookups_find_all_segments_and_open_few_files(spark, network, scratch_dir):
    clustered.write_clustered(network, scratch_dir, 27)
    rows = network.collect()
    for low, high in (([-5.0] * 3, [5.0] * 3), ([0.0, 0.0, 0.0], [0.0, 0.0, 0.0]), ([-1e9] * 3, [1e9] * 3), ([1e6] * 3, [1e7] * 3)):
        expected = {r.id for r in rows if all(
            None not in (r[f"s{c}"], r[f"e{c}"]) for c in "xyz") and all(
            min(r[f"s{c}"], r[f"e{c}"]) <= hi and max(r[f"s{c}"], r[f"e{c}"]) >= lo for c, lo, hi in zip("xyz", low, high))}
        found = clustered.segments_in_box(spark, scratch_dir, low, high)
        assert set(found.columns) == set(SEGMENT_COLUMNS)
        assert {r.id for r in found.collect()} == expected
        assert found.count() == len(expected)
    assert len(clustered.files_in_box(spark, scratch_dir, [0.0] * 3, [0.5] * 3)) < 14
    assert clustered.files_in_box(spark, scratch_dir, [1e6] * 3, [1e7] * 3) == []


def test_one_place_for_all_and_no_segments(spark, network):
    same = spark.range(100).select("id", *[F.lit(1.0).cast("float").alias(c) for c in ("sx", "sy", "sz", "ex", "ey", "ez")])
    assert max(r["count"] for r in clustered.place_in_files(same, 10).groupBy("file").count().collect()) == 10
    assert clustered.place_in_files(network.limit(0), 4).count() == 0

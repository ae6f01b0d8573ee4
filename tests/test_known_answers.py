"""Point, reference and profile operators on one small network, with answers worked out by hand.

The network is the shared eight-segment one plus two made-up segments: 20 has no
length, no network and broken slots; 21 starts nowhere and ends (at -0.0) where 1 starts.
"""

import math

import pytest

from fixtures import TINY, frame
from ramify.operators import ingest, points, profiles, references, segments

ODD = [
    (20, None, None, 0, 0, 6, 5, 5, 6, 5, 5, 20, 0, 4, 4, 0),
    (21, 2, 1, 0, 0, None, 0, 0, -0.0, 0, 0, None, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def network(spark):
    return frame(spark, TINY + ODD).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_roots_and_parents(network):
    assert rows(profiles.roots_by_geometry(network)) == [(12, 2.0), (21, 2.0)]
    parents = points.parent_table(network)
    assert {r.id: r.parents for r in parents.collect()} == {
        1: [21], 2: [1], 3: [1], 4: [2], 5: [2], 7: [3], 10: [2], 12: [], 20: [12, 20], 21: []}
    assert rows(profiles.multi_parent_segments(parents)) == [(20, 2, [12, 20])]
    assert rows(points.shared_end_points(network)) == [(6.0, 5.0, 5.0, 2, [12, 20])]
    assert rows(points.zero_length_segments(network)) == [(20, None)]


def test_points(network):
    starts = {r.id: (r.tag, r.x, r.y, r.z) for r in points.start_points(network).collect()}
    ends = {r.id: (r.tag, r.x, r.y, r.z) for r in points.end_points(network).collect()}
    assert len(starts) == len(ends) == 10
    assert (starts[5], starts[21]) == (("from", 2.0, 1.0, 0.0), ("from", None, 0.0, 0.0))
    assert ends[5] == ("To", 3.0, 1.0, 0.5)
    assert points.all_points(network).count() == 20
    distinct = rows(points.distinct_end_points(network))
    assert len(distinct) == 9 and all(math.copysign(1, r[0]) == 1 for r in distinct)


def test_tagged_points_find_parents(spark):
    tagged = [("from", 1, 0.0, 0.0, 0.0), ("FROM", 2, 1.0, 0.0, 0.0), (" from", 3, 1.0, 0.0, 0.0), ("To", 4, -0.0, 0.0, 0.0),
              ("To", 4, -0.0, 0.0, 0.0), (None, 5, 1.0, 0.0, 0.0), ("from", 6, None, 0.0, 0.0), ("To", 7, None, 0.0, 0.0)]
    table = spark.createDataFrame(tagged, "tag string, id long, x float, y float, z float")
    assert {r.id: r.parents for r in points.find_parents(table).collect()} == {1: [4], 2: [3, 5], 6: []}


def test_reference_checks(network):
    assert rows(references.dangling_references(network)) == [(1, 2, 99), (5, 1, 98)]
    assert rows(references.reference_anomalies(network)) == [
        (1, False, False, False, 1), (20, True, True, True, 0), (3, False, False, True, 0), (5, False, False, False, 1)]
    assert rows(profiles.topology_mismatch(network)) == [
        (12, 20, "geometry"), (20, 4, "reference"), (21, 1, "geometry")]


def test_profiles(network):
    assert {r[0]: tuple(r[1:]) for r in profiles.network_summary(network).collect()} == {
        1.0: (7, 3, 2, 0, 2, 7), 2.0: (2, 2, 0, 2, 0, 2), None: (1, 0, 1, 0, 0, 1)}
    assert {(r[0], r[1]): r[2] for r in profiles.order_by_daughter_count(network).collect()} == {
        (1.0, 0): 5, (1.0, 1): 1, (2.0, 1): 1, (2.0, 3): 1, (3.0, 3): 1, (None, 3): 1}
    assert [tuple(r) for r in profiles.largest_networks(network, 10).collect()] == [(1, 1.0, 7), (2, 2.0, 2), (3, None, 1)]
    assert len(profiles.largest_networks(network, 2).collect()) == 2


def test_repeated_ids_and_order(spark):
    changed = (10, 9, *TINY[0][2:])
    table = frame(spark, [*TINY, TINY[0], changed, TINY[1], (0, *TINY[0][1:]), (0, *TINY[0][1:])])
    assert rows(segments.duplicate_segment_ids(table)) == [(10, 3, 2), (2, 2, 1)]
    assert [r.id for r in segments.sort_by_id(table).collect()] == [0, 0, 1, 2, 2, 3, 4, 5, 7, 10, 10, 10, 12]


def test_raw_lines(spark):
    fields = [f"f{i}" for i in range(27)]
    fields[0] = " 7.0"
    lines = spark.createDataFrame([(1, 1, "\t".join(fields)), (1, 2, "7\t1"), (1, 3, "\t".join(["0", *fields[1:]]))],
                                  "file_id long, line_no long, line string")
    raw = {r.line_no: r for r in ingest.read_raw_export(lines).collect()}
    assert (raw[1].n_fields, raw[1].c00, raw[1].c24, raw[1].extra) == (27, " 7.0", "f24", "f25\tf26")
    assert (raw[2].n_fields, raw[2].c01, raw[2].c02, raw[2].extra) == (2, "1", None, None)
    kept = [0, 1, 2, 4, 5, 6, 7, 8, 10, 11, 12, 18, 19, 20, 21, 25, 26, 24]
    assert rows(ingest.trim_export(lines)) == [(1, 1, "\t".join(fields[i] for i in kept))]
    texts = spark.createDataFrame([(1, 1, "12\t 1e7\t-0\t.1"), (1, 2, "1\tx")], "file_id long, line_no long, prepared string")
    good, bad = ingest.cast_to_float(texts)
    assert rows(good) == [(1, 1, "12.0\t1.0E7\t-0.0\t0.1")]
    assert rows(bad) == [(1, 2, "1\tx", "bad_number")]

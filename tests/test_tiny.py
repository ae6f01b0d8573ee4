"""Known answers on the eight-segment network and its edge cases."""

import pytest
from pyspark.sql import functions as F

from fixtures import TINY, frame
from ramify.operators import numbering, points, profiles, references, segments


def by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_parents_and_labels(spark):
    s = frame(spark)
    parents = {r.id: r.parents for r in points.parent_table(s).collect()}
    assert parents == {1: [], 2: [1], 3: [1], 4: [2], 5: [2], 7: [3], 10: [2], 12: []}
    labels = {r.label: (r.ex, r.ey, r.ez) for r in numbering.node_dictionary(s).collect()}
    assert labels["@1"] == (1.0, 0.0, 0.0)
    assert labels["@2"] == (10.0, 0.0, 0.0)
    assert labels["@8"] == (6.0, 5.0, 5.0)


@pytest.mark.parametrize("k,ids", [(0, [4, 7, 10, 12]), (1, [3, 5]), (3, [1, 2])])
def test_filter_by_daughter_count(spark, k, ids):
    got = sorted(r.id for r in profiles.filter_by_daughter_count(frame(spark), k).collect())
    assert got == ids


def test_reference_pairs(spark):
    s = frame(spark)
    pairs = sorted(tuple(r) for r in references.explode_daughters(s, 3).collect())
    assert pairs == [(1, 2), (1, 3), (1, 99), (2, 4), (2, 5), (2, 10), (5, 98)]
    valid = sorted(tuple(r) for r in references.valid_edges(s, 3).where("daughter != 0").collect())
    assert valid == [(1, 2), (1, 3), (2, 4), (2, 5), (2, 10)]
    assert references.valid_edges(s, 3).where("daughter = 0").count() == 8
    narrow = references.valid_edges_narrow(references.daughter_slots(s, 3))
    assert sorted(narrow.collect()) == sorted(references.valid_edges(s, 3).collect())


def test_histograms(spark):
    s = frame(spark)
    orders = sorted((r.ord, r.n) for r in profiles.order_histogram(s).collect())
    assert orders == [(1.0, 5), (2.0, 2), (3.0, 1)]
    slots = {r.label: r.n for r in profiles.daughter_histogram(s, 3).collect()}
    assert slots == {"daughter num:0": 5, "daughter num:1": 1, "daughter num:3": 2}
    packed = references.pack_daughters(references.valid_edges(s, 3), 4)
    counts = {r.label: r.n for r in profiles.daughter_histogram(packed, 4).collect()}
    assert counts == {"daughter num:0": 6, "daughter num:2": 1, "daughter num:3": 1}
    geo = {r.label: r.n for r in profiles.parent_count_histogram(s).collect()}
    assert geo == {"daughter num:0": 2, "daughter num:1": 6}


def test_four_slots_keep_slot_four(spark):
    cleaned = references.clean_daughters(frame(spark), slots=4)
    assert by_id(cleaned, "d1", "d2", "d3", "d4")[3] == (7, 0, 0, 0)


def test_repeats_and_self_references_are_kept(spark):
    rows = [list(r) for r in TINY]
    rows[2][11:14] = [2, 2, 0]      # segment 1 lists 2 twice
    rows[7][11] = 4                 # segment 4 lists itself
    cleaned = references.clean_daughters(frame(spark, [tuple(r) for r in rows]))
    got = by_id(cleaned, "d1", "d2", "d3", "d4")
    assert got[1] == (2, 2, 0, 0)
    assert got[4] == (4, 0, 0, 0)


def test_conflicting_rows_are_quarantined_and_copies_kept_once(spark):
    rows = list(TINY) + [TINY[1]]                   # an exact copy of segment 2
    changed = list(TINY[0])
    changed[3] = 9.5                                # a second version of segment 10
    rows.append(tuple(changed))
    s, quarantine = segments.split_segment_set(frame(spark, rows))
    assert sorted(r.id for r in s.collect()) == [1, 2, 3, 4, 5, 7, 12]
    assert [(r.id, r.n_rows) for r in quarantine.collect()] == [(10, 2)]


def test_replace_daughters_full_outer(spark):
    s = frame(spark)
    seg_side = s.where(F.col("id") != 1)
    packed = s.where(F.col("id") != 12).select("id", F.lit(7).cast("bigint").alias("d1"),
                                                  *[F.lit(0).cast("bigint").alias(c) for c in ["d2", "d3", "d4"]])
    got = by_id(references.replace_daughters(seg_side, packed), "a1", "d1")
    assert got[1] == (None, 7)
    assert got[12] == (2.0, None)
    assert got[2] == (1.0, 7)


def test_broken_joins_find_the_nearest_end(spark):
    def segment(id, start, end):
        return (id, 1, 1, 0, 0, *start, *end, 0, 0, 0, 0, 0)

    rows = [
        segment(1, (0, 0, 0), (1, 0, 0)),
        segment(2, (1, 0, 0), (2, 0, 0)),            # joins 1 exactly
        segment(3, (1.25, 0, 0), (9, 0, 0)),         # a step away from 1
        segment(4, (2, 0.125, 0), (9, 9, 0)),        # between 2 and 5: same distance, the larger id wins
        segment(5, (50, 0, 0), (2, 0.25, 0)),
        segment(6, (70, 0, 0), (70.125, 0, 0)),      # only its own end is near
        segment(7, (80, 0, 0), (80.125, 0, 0)),      # its own end is shared with 0
        segment(-8, (90, 0, 0), (80.125, 0, 0)),
        segment(9, (None, 0, 0), (3e38, 0, 0)),
        segment(10, (-3e38, 0, 0), (1, 0, -0.0)),
        segment(11, (1.2501, 0, 0), (99, 0, 0)),     # just too far
    ]
    got = by_id(points.broken_joins(frame(spark, rows)), "parent", "distance")
    assert got == {3: (10, 0.25), 4: (5, 0.125), 7: (-8, 0.125)}
    with pytest.raises(ValueError):
        points.broken_joins(frame(spark, rows), 0)


def test_replace_daughters_takes_one_row_per_id(spark):
    s = frame(spark)
    packed = s.where("id in (2, 12)").select("id", *[F.lit(i).cast("long").alias(f"d{i}") for i in range(1, 5)]) \
        .unionByName(spark.createDataFrame([(77, 5, 6, 7, 8)], "id long, d1 long, d2 long, d3 long, d4 long"))
    got = by_id(references.replace_daughters(s, packed), "tail", "d1", "d4")
    assert len(got) == 9
    assert (got[2], got[12], got[77], got[1]) == ((102.0, 1, 4), (112.0, 1, 4), (None, 5, 8), (101.0, None, None))
    for sides in ((s, packed.unionByName(packed)), (s.unionByName(s), packed)):
        with pytest.raises(Exception, match="more than one row for id"):
            references.replace_daughters(*sides).collect()


def test_pack_daughters_overflow(spark):
    rows = [(1, 0), (1, 5), (1, 4), (1, 4), (2, 0), (2, 9), (2, 8), (2, 7), (2, 6), (3, 0)]   # 2 has one too many
    edges = spark.createDataFrame(rows, "id long, daughter long")
    assert by_id(references.pack_daughters(edges), "d1", "d2", "d3", "d4") == {1: (4, 4, 5, 0), 3: (0, 0, 0, 0)}
    with pytest.raises(Exception, match="more daughters than slots for id: 2"):
        references.pack_daughters(edges, on_overflow="error").collect()

"""References in time, repairs, affected lists, crossings and common ancestors against plain versions of the same."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from fixtures import TINY, frame
from ramify.operators import ancestry, crossings, ingest, numbering, points, repairs, timelines, versions
from ramify.plans import jobs
from ramify.schemas import SLOT_COLUMNS
from ramify.sources import tables


@pytest.fixture(scope="module")
def delivered(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return ingest.ingest_export(tables.lines(spark, folder)).cache(), tables.manifest(spark, folder).cache()


def test_references_find_the_version_in_force(spark, delivered):
    prepared, manifest = delivered
    received = {r.file_id: r.received_at for r in manifest.collect()}
    rows = [r for r in prepared.collect() if r.file_id in received]
    history = defaultdict(list)
    for r in versions.segment_history(prepared, manifest).collect():
        history[r.id].append((r.valid_from, (r.sx, r.sy, r.sz)))
    expected = []
    for r in rows:
        for slot, c in enumerate(SLOT_COLUMNS, 1):
            if r[c]:
                known = [v for v in sorted(history[r[c]]) if v[0] <= received[r.file_id]]
                expected.append((r.file_id, r.line_no, slot, r.id, r[c], known[-1][0] if known else None,
                                 known[-1][1] == (r.ex, r.ey, r.ez) if known else None))
    found = list(map(tuple, timelines.references_as_of(prepared, manifest).collect()))
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert len({r[6] for r in expected}) == 3


def test_length_quantiles_stay_within_their_error(spark, delivered, data_root):
    prepared, manifest = delivered
    month = {r.file_id: r.received_at.date().replace(day=1) for r in manifest.collect()}
    lengths = defaultdict(list)
    for r in prepared.collect():
        if r.file_id in month:
            length = sum((float(r[f"e{c}"]) - float(r[f"s{c}"])) ** 2 for c in "xyz") ** 0.5
            for m in set(month.values()):
                if m >= month[r.file_id]:
                    lengths[m, r.ord].append(length)
    found = jobs.length_quantiles(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {(r.month, r.ord): r.n for r in found} == {k: len(v) for k, v in lengths.items()}
    for r in found:
        values = np.array(lengths[r.month, r.ord])
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert (values < r[name]).mean() <= q + 0.01 and (values <= r[name]).mean() >= q - 0.01


def test_repair_of_a_known_network(spark):
    rows = [list(r) for r in TINY]
    rows[3][11:15] = [12, 12, 1, 50]  # 12 names itself twice, an existing segment and a missing one
    rows[4][5] = 1.125  # 3 starts an eighth of a unit beside the end of 1
    out = {r.id: r for r in repairs.repair_network(frame(spark, rows)).collect()}
    assert [out[12][c] for c in (*SLOT_COLUMNS, "n_dropped", "moved")] == [1, 0, 0, 0, 3, False]
    assert (out[3].sx, out[3].d1, out[3].n_dropped, out[3].moved) == (1.0, 7, 0, True)
    assert (out[1].d1, out[1].d2, out[1].d3, out[1].n_dropped) == (2, 3, 0, 1)


def test_every_point_is_one_node(spark):
    nodes, edges = numbering.point_graph(frame(spark, [*TINY, (20, *[0] * 4, None, 0, 0, -0.0, 0, 0, *[0] * 5)]))
    at = {r.label: (r.x, r.y, r.z) for r in nodes.collect()}
    assert sorted(at, key=lambda name: int(name[1:])) == [f"@{i}" for i in range(1, 11)]
    assert sorted(at, key=lambda name: ["%s" % x for x in at[name]]) == [f"@{i}" for i in range(1, 11)]
    found = {r.id: (at.get(r.from_node), at.get(r.to_node), r.length) for r in edges.collect()}
    assert found[1] == ((0, 0, 0), (1, 0, 0), 1.0) and found[20] == (None, (0, 0, 0), None)
    assert found[10][:2] == ((2, 1, 0), (10, 0, 0)) and len(found) == 9


def test_crossings_equal_all_pairs(spark):
    rng = random.Random(51)
    # Exact crossings are made by coordinates on a small grid; one segment is long and some are points.
    rows = []
    for i in range(1, 241):
        p = [rng.randint(-8, 8) / 4 for _ in range(3)]
        q = [x + rng.randint(-4, 4) / 2 for x in p] if i % 9 else p
        rows.append((i, *p, *q))
    rows += [(500, -64.0, 0.0, 0.0, 64.0, 0.0, 0.0), (501, None, 0.0, 0.0, 1.0, 0.0, 0.0), (502, -0.0, 0.0, 0.0, 0.25, 0.25, 0.25)]
    table = spark.createDataFrame(rows, "id long, sx float, sy float, sz float, ex float, ey float, ez float")
    whole = [r for r in rows if None not in r]
    expected = {(a[0], b[0]) for a, b in itertools.combinations(whole, 2)
                if not {a[1:4], a[4:]} & {b[1:4], b[4:]} and crossings.segments_meet((*a[1:], *b[1:]))}
    found = [tuple(r) for r in crossings.crossing_segments(table).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20
    assert crossings.crossing_segments(table.limit(0)).count() == 0


@pytest.mark.parametrize("points_, meet", [
    ((0, 0, 0, 2, 2, 0, 0, 2, 0, 2, 0, 0), True), ((0, 0, 0, 2, 2, 0, 0, 2, 1, 2, 0, 1), False),
    ((0, 0, 0, 4, 0, 0, 1, 0, 0, 9, 0, 0), True), ((0, 0, 0, 1, 0, 0, 2, 0, 0, 3, 0, 0), False),
    ((0, 0, 0, 4, 0, 0, 1, 0, 0, 1, 0, 0), True), ((1, 0, 0, 1, 0, 0, 0, 0, 0, 4, 0, 0), True),
    ((0, 0, 0, 4, 0, 0, 2, 0, 0, 2, 5, 0), True), ((0, 0, 0, 4, 0, 0, 2, 1e-30, 0, 2, 5, 0), False),
    ((0, 0, 0, 4, 0, 0, 0, 1, 0, 4, 1, 0), False), ((1, 1, 1, 1, 1, 1, 2, 2, 2, 2, 2, 2), False)])
def test_meeting_in_space(points_, meet):
    values = tuple(map(float, points_))
    assert crossings.segments_meet(values) == meet
    assert crossings.segments_meet((*values[6:], *values[:6])) == meet
    assert crossings.segments_meet((*values[3:6], *values[:3], *values[9:], *values[6:9])) == meet


def test_common_ancestors_equal_a_walk_up(spark):
    rng = random.Random(52)
    kids = {i: [] for i in range(1, 121)}
    for i in range(2, 115):
        parent = rng.randint(max(1, i - 9), i - 1)
        if len(kids[parent]) < 4 and i % 30:
            kids[parent].append(i)
    kids[118], kids[119], kids[120] = [119], [120, 5], [118]  # a ring above segment 5
    table = spark.createDataFrame([(i, *(k + [0] * 4)[:4]) for i, k in kids.items()], "id long, d1 long, d2 long, d3 long, d4 long")
    parent = {d: max(p for p in kids if d in kids[p]) for p in kids for d in kids[p]}

    def line(i):
        seen = [i]
        while seen[-1] in parent:
            if parent[seen[-1]] in seen:
                return None
            seen.append(parent[seen[-1]])
        return seen

    pairs = [tuple(sorted(rng.sample(sorted(kids), 2))) for _ in range(150)]
    expected = []
    for a, b in pairs:
        up, other = line(a), line(b)
        met = next((x for x in up if x in other), None) if up and other else None
        expected.append((a, b, met, *((up.index(met), other.index(met)) if met else (None, None))))
    distinct = spark.createDataFrame(sorted(set(pairs)), "a long, b long")
    found = [tuple(r) for r in ancestry.common_ancestor(table, distinct).collect()]
    assert sorted(found, key=repr) == sorted(set(expected), key=repr)
    assert len({r[2] for r in found}) > 5


def counted_lines(spark, folder):
    """The export lines, and a counter of how many were read, each time anew."""
    lines = tables.load_table(spark, folder, "seg_lines")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return lines.mapInArrow(count, lines.schema), read, lines.count()


@pytest.mark.parametrize("job", [
    lambda lines, manifest: timelines.references_as_of(ingest.ingest_export(lines), manifest)])
def test_export_lines_are_parsed_once(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.001")
    lines, read, n = counted_lines(spark, folder)
    job(lines, tables.manifest(spark, folder)).collect()
    assert read.value == n


def test_changed_branches_parse_the_lines_once(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    lines, read, n = counted_lines(spark, folder)
    monkeypatch.setattr(tables, "lines", lambda *_: lines)
    assert jobs.changed_subtrees(spark, folder).count()
    assert read.value == n

"""Changed branches, branch shapes, routes and pieces against plain versions of the same on small random networks."""

import heapq
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fixtures import TINY, frame
from ramify.operators import changes, pieces, routes, shapes
from ramify.session import store


def network(seed, n=60, rings=True):
    """A made-up network: mostly a tree, with some shared daughters, missing ones and rings."""
    draw = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        slots = [0, 0, 0, 0]
        for k in range(4):
            if draw.random() < 0.35:
                slots[k] = draw.randint(i + 1, min(n, i + 6) + 1)
        if rings and draw.random() < 0.06:
            slots[draw.randrange(4)] = draw.randint(max(1, i - 4), i)
        x, y = draw.randint(0, 6), draw.randint(0, 6)
        rows.append([i, 1, 1, 0.5, 1, x, y, 0, x + draw.randint(-1, 1), y + draw.randint(-1, 1), 0, *slots, i])
    draw.shuffle(rows)
    return rows


def children(rows):
    ids = {r[0] for r in rows}
    return {r[0]: {d for d in r[11:15] if d in ids and d != r[0]} for r in rows}


def below(kids):
    """Everything that each segment leads to by one or more links."""
    out = {}
    for i in kids:
        seen, todo = set(), list(kids[i])
        while todo:
            d = todo.pop()
            if d not in seen:
                seen.add(d)
                todo += kids[d]
        out[i] = seen
    return out


def expected_changes(old, new):
    def content(r):
        return r[1:11] + [r[15], {d for d in r[11:15] if d}]

    before = {r[0]: content(r) for r in old}
    changed = {r[0] for r in new if before.get(r[0]) != content(r)}
    down = below(children(new))
    out = set()
    for i in changed:
        same = {j for j in changed if j == i or (j in down[i] and i in down[j])}
        if i == min(same) and not any(i in down[j] for j in changed - same):
            branch = down[i] | {i}
            out.add((i, i not in before, len(branch), len(branch & changed)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_changed_branches(spark, seed):
    new = network(seed)
    draw = random.Random(seed)
    old = [list(r) for r in new if draw.random() > 0.08]
    for r in old:
        if draw.random() < 0.08:
            r[8] += 1
        r[11:15] = reversed(r[11:15])  # another order of the slots is no change
    found = changes.changed_subtrees(frame(spark, old), frame(spark, new)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected_changes(old, new)


def test_nothing_changed(spark):
    assert changes.changed_subtrees(frame(spark), frame(spark)).count() == 0


def expected_shapes(rows):
    kids = children(rows)
    down = below(kids)
    on_ring = {i for i in kids if i in down[i]}
    codes = {}

    def code(i):
        if i not in codes:
            codes[i] = tuple(sorted(code(d) for d in kids[i]))
        return codes[i]

    def height(c):
        return 1 + max(map(height, c)) if c else 0

    usable = {i: code(i) for i in kids if i not in on_ring and not down[i] & on_ring}
    groups = Counter(usable.values())
    return {(i, min(j for j in usable if usable[j] == c), height(c), groups[c]) for i, c in usable.items()}


@pytest.mark.parametrize("rows", [network(4, 25, rings=False), network(5, 40), TINY], ids=["shared", "rings", "tiny"])
def test_branches_of_equal_shape(spark, rows):
    found = shapes.duplicate_branches(frame(spark, rows)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected_shapes(rows)


def test_shapes_along_a_chain(spark):
    rows = [[i, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, i + 1 if i < 300 else 0, 0, 0, 0, 0] for i in range(1, 301)]
    found = {tuple(r) for r in shapes.duplicate_branches(frame(spark, rows)).collect()}
    assert found == {(i, i, 300 - i, 1) for i in range(1, 301)}


def expected_routes(rows):
    links, points = defaultdict(list), set()
    for r in rows:
        a, b = (None if None in p else p for p in (tuple(r[5:8]), tuple(r[8:11])))
        points |= {a, b} - {None}
        if a and b:
            length = sum((p - q) ** 2 for p, q in zip(a, b)) ** 0.5
            links[a].append((b, length))
            links[b].append((a, length))
    ends = {tuple(r[8:11]) for r in rows}
    best = {}
    todo = [(0.0, tuple(r[5:8])) for r in rows if None not in r[5:8] and tuple(r[5:8]) not in ends]
    heapq.heapify(todo)
    while todo:
        d, p = heapq.heappop(todo)
        if p not in best:
            best[p] = d
            for q, length in links[p]:
                heapq.heappush(todo, (d + length, q))
    return {p: best.get(p) for p in points}


@pytest.mark.parametrize("seed", [6, 7])
def test_routes_are_the_shortest(spark, seed):
    rows = network(seed, 70)
    rows[0][5] = None
    rows[1][9] = None
    rows.append([99, 1, 1, 0, 0, 50, 50, 0, 50, 50, 0, 0, 0, 0, 0, 0])  # touches nothing, so no route leads to it
    found = routes.route_lengths(frame(spark, rows)).collect()
    expected = expected_routes(rows)
    assert len(found) == len(expected)
    assert {(r.x, r.y, r.z): r.distance for r in found} == pytest.approx(expected)


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_pieces_are_connected_and_full(spark, size):
    rows = network(8, 120)
    rows += [[i, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 500, 0, 0, 0, 0] for i in range(500, 540)]  # many name one daughter
    found = {r.id: r for r in pieces.split_network(frame(spark, rows), size).collect()}
    kids = children(rows)
    assert set(found) == set(kids)
    members, near = defaultdict(set), defaultdict(set)
    for i, r in found.items():
        members[r.piece].add(i)
        for d in kids[i]:
            near[i].add(d)
            near[d].add(i)
    for name, ids in members.items():
        assert name == min(ids) and len(ids) <= size and {found[i].n_segments for i in ids} == {len(ids)}
        seen, todo = {name}, [name]
        while todo:
            new = near[todo.pop()] & ids - seen
            seen |= new
            todo += new
        assert seen == ids
    for i in found:
        for j in near[i]:
            assert found[i].piece == found[j].piece or found[i].n_segments + found[j].n_segments > size


def test_distances_take_few_tasks(spark):
    """Each round adds a table; these must not all have as many partitions as a shuffle."""
    nodes = spark.range(60)
    edges = spark.createDataFrame([(i, i + 1, 1.0) for i in range(59)], "a long, b long, length double")
    found = routes.shortest_distances(nodes, edges, nodes.where("id = 0"))
    assert {r.id: r.distance for r in found.collect()} == {i: float(i) for i in range(60)}
    assert found.rdd.getNumPartitions() < 30


def test_finished_pieces_leave_the_rounds(spark, monkeypatch):
    sizes = []

    def watched(df):
        kept = store(df)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(pieces, "store", watched)
    n = 600
    chain = spark.range(1, n + 1).select("id", F.when(F.col("id") < n, F.col("id") + 1).otherwise(0).alias("d1"),
                                         *[F.lit(0).cast("long").alias(c) for c in ("d2", "d3", "d4")])
    found = pieces.split_network(chain, 20).groupBy("piece", "n_segments").agg(F.count("id").alias("n"), F.max("id").alias("last")).collect()
    assert sum(r.n for r in found) == n
    assert all(r.n == r.n_segments <= 20 and r.last - r.piece + 1 == r.n for r in found)
    assert sum(sizes) < 8 * n

"""Graph analyses against brute-force answers on small made-up networks.

The networks are made up for the test: random forests plus a few extra
references that create shared children and cycles, which the shipped tables
rarely contain.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from fixtures import frame
from ramify.operators import branches, graph
from ramify.operators.joins import split_join
from ramify.session import materialize, store


def make_network(seed, n=60, extra=8):
    rnd = random.Random(seed)
    ids = rnd.sample(range(1, 10_000), n)
    kids = {i: [] for i in ids}
    for pos, i in enumerate(ids[1:], start=1):
        if rnd.random() < 0.85:
            kids[rnd.choice(ids[:pos])].append(i)
    for _ in range(extra):
        a, b = rnd.choice(ids), rnd.choice(ids)
        kids[a].append(b)                      # may add shared children, cycles or self links
    rows = []
    for i in ids:
        slots = (kids[i] + [rnd.choice([0, 99_999])] * 4)[:4]   # 99999 dangles
        x, y = rnd.randint(-3, 3) / 4, rnd.randint(-3, 3) / 4
        rows.append((i, float(seed % 3), 1.0, 0.0, 0.0, x, y, 0.0, rnd.randint(-3, 3) / 4, rnd.randint(-3, 3) / 4,
                     0.0, *slots, 0.0))
    return rows


def links_of(rows, include_self=False):
    ids = {r[0] for r in rows}
    out = {r[0]: set() for r in rows}
    for r in rows:
        for d in r[11:15]:
            if d and d in ids and (include_self or d != r[0]):
                out[r[0]].add(d)
    return out


def reach(links, v):
    seen, stack = set(), list(links[v])
    while stack:
        u = stack.pop()
        if u not in seen:
            seen.add(u)
            stack.extend(links[u])
    return seen


SEEDS = [1, 2, 3, 4]


@pytest.mark.parametrize("seed", SEEDS)
def test_depth_subtree_cycles(spark, seed):
    rows = make_network(seed)
    s = frame(spark, rows)
    links = links_of(rows)
    tops = [v for v in links if not any(v in links[u] for u in links)]
    depth = {}
    frontier, d = list(tops), 0
    while frontier:
        nxt = []
        for v in frontier:
            if v not in depth:
                depth[v] = d
                nxt.extend(links[v])
        frontier, d = nxt, d + 1
    got = {r.id: r.depth for r in graph.depth_from_root(s).collect()}
    assert got == {v: depth.get(v) for v in links}

    got = {r.id: r.n_descendants for r in graph.subtree_size(s).collect()}
    assert got == {v: len(reach(links, v) - {v}) for v in links}

    full = links_of(rows, include_self=True)
    want = {}
    for v in full:
        if v in reach(full, v):
            want[v] = min(u for u in reach(full, v) | {v} if v in reach(full, u) or u == v)
    got = {r.id: r.cycle_min for r in graph.reference_cycles(s).collect()}
    assert got == want


def strahler_brute(links, v, memo, on_path):
    if v in memo:
        return memo[v]
    if v in on_path:
        return None
    on_path.add(v)
    vals = [strahler_brute(links, c, memo, on_path) for c in links[v]]
    on_path.discard(v)
    if any(x is None for x in vals):
        memo[v] = None
    elif not vals:
        memo[v] = 1
    else:
        m = max(vals)
        memo[v] = m + 1 if vals.count(m) >= 2 else m
    return memo[v]


@pytest.mark.parametrize("seed", SEEDS)
def test_strahler(spark, seed):
    rows = make_network(seed)
    links = links_of(rows)
    want = {}
    for v in links:
        # Null on a cycle or above one: exactly the nodes that reach a cycle.
        on_cycle = any(u in reach(links, u) for u in reach(links, v) | {v})
        want[v] = None if on_cycle else strahler_brute(links, v, {}, set())
    got = {r.id: r.strahler for r in graph.strahler_order(frame(spark, rows)).collect()}
    assert got == want


@pytest.mark.parametrize("seed", SEEDS)
def test_components(spark, seed):
    rows = make_network(seed)
    links = links_of(rows)
    undirected = {v: set() for v in links}
    for v, ds in links.items():
        for d in ds:
            undirected[v].add(d)
            undirected[d].add(v)
    want = {v: min(reach(undirected, v) | {v}) for v in links}
    got = {r.id: r.component for r in graph.reference_components(frame(spark, rows)).collect()}
    assert got == want

    geo = {r[0]: set() for r in rows}
    for a in rows:
        for b in rows:
            if a[0] != b[0] and (a[8], a[9], a[10]) == (b[5], b[6], b[7]):
                geo[a[0]].add(b[0])
                geo[b[0]].add(a[0])
    want = {v: min(reach(geo, v) | {v}) for v in geo}
    got = {r.id: r.component for r in graph.geometry_components(frame(spark, rows)).collect()}
    assert got == want


@pytest.mark.parametrize("seed", SEEDS)
def test_path_length(spark, seed):
    rows = make_network(seed)
    by_id = {r[0]: r for r in rows}
    parent = {}
    for r in rows:
        cands = [p[0] for p in rows if p[0] != r[0] and (p[8], p[9], p[10]) == (r[5], r[6], r[7])]
        parent[r[0]] = max(cands) if cands else None

    def length(r):
        return math.sqrt((r[8] - r[5]) ** 2 + (r[9] - r[6]) ** 2 + (r[10] - r[7]) ** 2)

    want = {}
    for v in by_id:
        total, cur, seen = 0.0, v, set()
        while cur is not None and cur not in seen:
            seen.add(cur)
            total += length(by_id[cur])
            cur = parent[cur]
        want[v] = None if cur is not None else round(total, 6)
    got = {r.id: None if r.path_length is None else round(r.path_length, 6)
           for r in graph.path_length_to_root(frame(spark, rows)).collect()}
    assert got == want


def test_depth_single_parent_chains_with_a_loop(spark):
    # Made-up network: a forest (every segment has at most one parent) plus two
    # segments that only reference each other, so no top reaches them.
    rows = make_network(11, n=50, extra=0)
    links = links_of(rows)
    roots = [v for v in links if not any(v in links[u] for u in links)]
    a, b = roots[-2], roots[-1]
    fixed = []
    for r in rows:
        r = list(r)
        if r[0] == a:
            r[11:15] = [b, 0, 0, 0] if not links[a] else [b] + r[11:14]
        if r[0] == b:
            r[11:15] = [a, 0, 0, 0] if not links[b] else [a] + r[11:14]
        fixed.append(tuple(r))
    links = links_of(fixed)
    assert max(sum(v in links[u] for u in links) for v in links) == 1
    tops = [v for v in links if not any(v in links[u] for u in links)]
    depth, frontier, d = {}, list(tops), 0
    while frontier:
        nxt = []
        for v in frontier:
            if v not in depth:
                depth[v] = d
                nxt.extend(links[v])
        frontier, d = nxt, d + 1
    got = {r.id: r.depth for r in graph.depth_from_root(frame(spark, fixed)).collect()}
    assert got == {v: depth.get(v) for v in links}
    assert got[a] is None and got[b] is None


def length_of(row):
    return math.dist(row[5:8], row[8:11])


@pytest.mark.parametrize("seed", SEEDS)
def test_branching_ratios(spark, seed):
    rows = make_network(seed)
    s = frame(spark, rows)
    links = links_of(rows)
    order = {r.id: r.strahler for r in graph.strahler_order(s).collect() if r.strahler is not None}
    want = {}
    for m in set(order.values()):
        members = {v for v in order if order[v] == m}
        begins = [v for v in members if not any(v in links[u] for u in members)]
        want[m] = (len(begins), sum(length_of(r) for r in rows if r[0] in members) / len(begins))
    got = {r.strahler: r for r in branches.branching_ratios(s).collect()}
    assert set(got) == set(want) == set(range(1, max(want) + 1))
    for m, (n, mean) in want.items():
        assert got[m].n_branches == n
        assert got[m].mean_length == pytest.approx(mean)
        assert got[m].ratio == (pytest.approx(n / want[m + 1][0]) if m + 1 in want else None)


def runs_of(rows):
    """Every run as the list of its ids, walked one step at a time."""
    links = links_of(rows)
    parents = {v: [u for u in links if v in links[u]] for v in links}
    onward = {u: next(iter(c)) for u, c in links.items() if len(c) == 1 and len(parents[next(iter(c))]) == 1}
    led, runs, seen = set(onward.values()), [], set()
    for start in [*(v for v in sorted(links) if v not in led), *sorted(links)]:
        if start not in seen:
            run = [start]
            while run[-1] in onward and onward[run[-1]] != start:
                run.append(onward[run[-1]])
            seen.update(run)
            runs.append(run)
    return links, runs


def with_chain(rows, length=40, ring=0):
    """``rows`` plus a made-up chain of segments, and a ring if asked for."""
    last = (0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 2.0)
    chain = [(20_000 + (i * 7) % length, *last[1:], 20_000 + ((i + 1) * 7) % length if i + 1 < length else 0, 0, 0, 0, 0.0)
             for i in range(length)]
    loop = [(30_000 + (i * 3) % ring, *last[1:], 30_000 + ((i + 1) * 3) % ring, 0, 0, 0, 0.0) for i in range(ring)]
    return rows + chain + loop


@pytest.mark.parametrize("seed", SEEDS)
def test_simplify_network(spark, seed):
    rows = with_chain(make_network(seed), ring=10 if seed % 2 else 0)
    by_id = {r[0]: r for r in rows}
    links, runs = runs_of(rows)
    got = {r.id: r for r in branches.simplify_network(frame(spark, rows)).collect()}
    assert set(got) == {run[0] for run in runs}
    for run in runs:
        r, first, last = got[run[0]], by_id[run[0]], by_id[run[-1]]
        assert (r.last_id, r.n_segments) == (run[-1], len(run))
        assert r.length == pytest.approx(sum(length_of(by_id[v]) for v in run))
        assert (r.sx, r.sy, r.sz, r.ex, r.ey, r.ez) == (*first[5:8], *last[8:11])
        assert [r.d1, r.d2, r.d3, r.d4] == (sorted(links[run[-1]]) + [0] * 4)[:4]
        assert {r.d1, r.d2, r.d3, r.d4} - {0} <= set(got)


def test_simplify_keeps_null_lengths(spark):
    rows = [(1, 1, 1, 0, 0, 0, 0, 0, 1, 0, 0, 2, 2, 0, 0, 0), (2, 1, 1, 0, 0, None, 0, 0, 2, 0, 0, 2, 0, 0, 0, 0)]
    r = branches.simplify_network(frame(spark, rows)).first()
    assert (r.id, r.last_id, r.n_segments, r.length, r.ex, r.d1) == (1, 2, 2, None, 2.0, 0)


def test_long_chains_need_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "_freeze", lambda df: rounds.append(1) or materialize(df))
    n = 5000
    chain = spark.range(1, n + 1).select("id", F.when(F.col("id") < n, F.col("id") + 1).otherwise(0).alias("d1"),
                                         *[F.lit(0).cast("long").alias(c) for c in ("d2", "d3", "d4")])
    sizes, _ = graph.leaves_first(chain)
    found = sizes.where("not impure").agg(F.count("id"), F.sum("size"), F.max("strahler")).first()
    assert tuple(found) == (n, n * (n - 1) // 2, 1)
    assert len(rounds) <= 2 * 15 + 2


def test_finished_chains_leave_the_rounds(spark, monkeypatch):
    """Rows without an ancestor would all have the same empty key and meet in one task."""
    keyless = []

    def watched(rows, others, key, how="inner"):
        keyless.append(rows.where(F.col(key).isNull()).count())
        return split_join(rows, others, key, how)

    monkeypatch.setattr(graph, "split_join", watched)
    parents = spark.createDataFrame([(1, None)] + [(i, i - 1) for i in range(2, 12)] + [(20, 21), (21, 20)], "id long, parent long")
    depths = {r.id: r.depth for r in graph.depth_of_chains(parents).collect()}
    assert depths == {i: i - 1 for i in range(1, 12)} | {20: None, 21: None}
    assert keyless and not any(keyless)


def test_stored_tables_keep_rows_and_tell_their_size(spark):
    rows = spark.createDataFrame([(1, -0.0, None), (2, float("nan"), ["a", None])], "id long, x double, names array<string>")
    kept = store(rows)
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, rows.collect()))
    assert store(rows.limit(0)).collect() == []
    assert kept._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_only_links_between_trees_take_part_in_the_general_rounds(spark, monkeypatch):
    """Made-up network: two long chains with one link between them, a ring with a branch, and a single segment."""
    links_left, search = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda nodes, edges: links_left.append(edges.count()) or search(nodes, edges))
    daughters = {i: [i + 1] for i in [*range(1, 40), *range(101, 120)]} | {40: [110], 120: [], 300: []}
    daughters |= {200: [201], 201: [202], 202: [200, 203], 203: []}
    table = spark.createDataFrame([(i, *(d + [0] * 4)[:4]) for i, d in daughters.items()],
                                  "id long, d1 long, d2 long, d3 long, d4 long")
    found = {r.id: r.component for r in graph.reference_components(table).collect()}
    assert found == {i: 1 if i < 200 else 200 if i < 300 else 300 for i in daughters}
    assert links_left == [5]


def test_depth_profile_reads_the_segments_once(spark):
    table, read = frame(spark, make_network(1)), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert graph.depth_profile(table.mapInArrow(counted, table.schema)).count()
    assert read.value == 60

"""Graph analyses of a network: components, depth, subtree sizes, Strahler order,
reference cycles and path lengths.

All algorithms are iterative DataFrame plans. Each round is a few joins and
grouped aggregations over (id, ...) columns, and every round's state is
materialised in the session's checkpoint folder, so plans stay short and a
lost executor costs at most one round. Round counts:

* connected components: alternating large-star / small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
  O(log^2 n) rounds, edge count never grows; in a network most links are followed
  up to the top of their tree before that, O(log height) rounds;
* depth: one round per tree level (breadth-first frontier);
* subtree size and Strahler order: tree contraction (Miller and Reif, 1985),
  O(log n) rounds for a tree of n nodes;
* path length: pointer jumping, O(log chain length) rounds;
* cycles: colour propagation restricted to the nodes that can reach a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ramify.functions.points import segment_length
from ramify.functions.text import positive_zero
from ramify.operators.joins import split_join
from ramify.operators.points import geometry_links, largest_parent
from ramify.operators.references import daughter_links
from ramify.operators.segments import SEGMENT_SET_SQL
from ramify.session import store


def _freeze(df: DataFrame) -> DataFrame:
    return store(df)


def _pointer_jump(state: DataFrame, rounds: int) -> DataFrame:
    """Follow single-parent chains to their ends, summing ``acc`` along the way.

    ``state`` has (id, anc, acc): the next ancestor not yet added and the sum
    so far. Each round adds the ancestor's own sum and jumps to its ancestor,
    so the covered chain doubles. Every suffix of a finite chain is itself a
    shorter chain, so some chain closes in every round until all finite chains
    are closed; a round that closes none proves the chains still open run into
    a cycle, and those keep a non-null ``anc``. ``rounds`` bounds the loop.

    Only open chains take part in a round's join. Closed ones have no ancestor to
    look up, and rows without a key would all meet in one task.
    """
    state = _freeze(state)
    closed, moving = state.where("anc is null"), state.where("anc is not null")
    still_open = moving.count()
    for _ in range(rounds):
        if still_open == 0:
            break
        known = closed.unionByName(moving).select(F.col("id").alias("anc"), F.col("anc").alias("_next"), F.col("acc").alias("_more"))
        moved = _freeze(split_join(moving, known, "anc", "left").select(
            "id", F.col("_next").alias("anc"), (F.col("acc") + F.col("_more")).alias("acc")))
        closed, moving = closed.unionByName(moved.where("anc is null")), moved.where("anc is not null")
        now_open = moving.count()
        if now_open == still_open:
            break
        still_open = now_open
    return closed.unionByName(moving)


def chain_ends(nodes: DataFrame) -> DataFrame:
    """(id, end): the node without ``up`` that a chain of ``nodes`` (id, up) leads to from each id, perhaps itself.

    The chains must not run into rings. The distance covered doubles in every round.
    """
    ends = _freeze(nodes.select("id", F.coalesce("up", "id").alias("end")))
    while True:
        further = ends.where("id != end").select(F.col("id").alias("end"), F.col("end").alias("_next"))
        moved = _freeze(split_join(ends, further, "end", "left"))
        if moved.where(F.col("_next").isNotNull()).isEmpty():
            return ends
        ends = moved.select("id", F.coalesce("_next", "end").alias("end"))


def _chain_rounds(n: int) -> int:
    return int(math.ceil(math.log2(max(2, n)))) + 2


# Connected components -------------------------------------------------------------------

def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id connected to each node.

    ``nodes`` has column id; ``edges`` has src, dst (undirected, any ids in
    nodes). Isolated nodes are their own component. The rounds go on until every
    component is a star around its smallest id, which they always reach.
    """
    e = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()
    e = _freeze(e)
    while True:
        # Large star: link every larger neighbour of u to the smallest of u's neighbourhood.
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("_m"))
        large = split_join(both, m, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("a"), F.least("_m", "u").alias("b")).distinct()
        # Small star: link u and its smaller neighbours to the smallest of them.
        m2 = large.groupBy("a").agg(F.min("b").alias("_m"))
        joined = split_join(large, m2, "a")
        small = joined.where(F.col("b") != F.col("_m")).select(F.col("b").alias("a"), F.col("_m").alias("b")) \
            .unionByName(joined.select("a", F.col("_m").alias("b"))).distinct()
        e = _freeze(small)
        # Converged when the edges form stars: one link per node, centres never linked upward.
        multi = e.groupBy("a").count().where(F.col("count") > 1).select("a")
        chained = e.select(F.col("b").alias("a")).distinct().join(e.select("a"), "a", "left_semi")
        if multi.unionByName(chained).isEmpty():
            break
    labels = e.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def tree_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) as from ``connected_components``, for ``links`` (id, up) that mostly form trees.

    Each node first follows one of its links up to the top of its tree, which takes about
    log2(height) rounds with one join each. Only the other links, between different trees, go
    through the general rounds. A way up that runs into a ring has no top, so its nodes
    stand for themselves and keep all their links.
    """
    links = _freeze(links.where("id != up"))
    ways = links.groupBy("id").agg(F.min("up").alias("anc"), F.max("up").alias("_other"))
    # All nodes but the top add 0, so the sum along a way is the id of its top.
    own = F.when(F.col("anc").isNull(), F.col("id")).otherwise(F.lit(0)).alias("acc")
    climbed = _pointer_jump(nodes.select("id").join(ways, "id", "left").select("id", "anc", own), _chain_rounds(nodes.count()))
    in_ring = F.col("anc").isNotNull()
    tops = _freeze(climbed.select("id", F.when(in_ring, F.col("id")).otherwise(F.col("acc")).alias("top"), in_ring.alias("in_ring")))
    unused = links.join(ways.where("anc != _other").select("id").unionByName(tops.where("in_ring").select("id")), "id", "left_semi")
    between = _freeze(split_join(unused.join(tops.select("id", F.col("top").alias("src")), "id"),
                                 tops.select(F.col("id").alias("up"), F.col("top").alias("dst")), "up")
                      .where("src != dst").select("src", "dst").distinct())
    trees = tops.groupBy("top").agg(F.min("id").alias("component"))
    if not between.isEmpty():
        joined = connected_components(trees.select(F.col("top").alias("id")), between).select(
            F.col("id").alias("top"), F.col("component").alias("group"))
        grouped = _freeze(trees.join(joined, "top"))
        smallest = grouped.groupBy("group").agg(F.min("component").alias("component"))
        trees = split_join(grouped.select("top", "group"), smallest, "group").select("top", "component")
    return split_join(tops, trees, "top").select("id", "component")


def narrow_copy(segments: DataFrame, *cols: str) -> DataFrame:
    """Materialise the id and the given columns once, so later rounds never recompute the input plan."""
    return _freeze(segments.select("id", *cols))


_SLOTS = ("d1", "d2", "d3", "d4")
_POINTS = ("sx", "sy", "sz", "ex", "ey", "ez")


def reference_components(segments: DataFrame) -> DataFrame:
    """Components of the undirected daughter-reference graph (valid references, four slots)."""
    segs = narrow_copy(segments, *_SLOTS)
    return tree_components(segs.select("id"), daughter_links(segs).select(F.col("dst").alias("id"), F.col("src").alias("up")))


def geometry_components(segments: DataFrame) -> DataFrame:
    """Components of the geometric graph (a segment touches each segment ending at its start)."""
    segs = narrow_copy(segments, *_POINTS)
    return tree_components(segs.select("id"), geometry_links(segs).select(F.col("src").alias("id"), F.col("dst").alias("up")))


# Depth ------------------------------------------------------------------------------------

def depth_of_chains(parents: DataFrame) -> DataFrame:
    """(id, depth): steps up to the end of each chain of ``parents`` (id, parent); null if it runs into a ring."""
    state = parents.select("id", F.col("parent").alias("anc"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("acc"))
    done = _pointer_jump(state, _chain_rounds(parents.count()))
    return done.select("id", F.when(F.col("anc").isNull(), F.col("acc")).cast("int").alias("depth"))


def depth_from_root(segments: DataFrame) -> DataFrame:
    """(id, depth): fewest daughter links from any top segment; null when no top reaches it.

    When no segment is the daughter of two others, every segment has at most
    one parent and its depth is the length of its parent chain: pointer
    jumping finds it in about log2(depth) rounds, and a chain that never
    reaches a top (it runs into a cycle) gets null. Otherwise a breadth-first
    search expands one level per round and never revisits a node.
    """
    segments = narrow_copy(segments, *_SLOTS)
    links = _freeze(daughter_links(segments))
    shared = not links.groupBy("dst").count().where(F.col("count") > 1).isEmpty()
    if not shared:
        return depth_of_chains(segments.select("id").join(
            links.select(F.col("dst").alias("id"), F.col("src").alias("parent")), "id", "left"))
    frontier = _freeze(segments.select("id").join(links.select(F.col("dst").alias("id")), "id", "left_anti")
                       .select("id", F.lit(0).alias("depth")))
    levels = [frontier]
    visited = frontier
    while True:
        nxt = frontier.join(links, frontier.id == links.src).select(
            F.col("dst").alias("id"), (F.col("depth") + 1).alias("depth")).distinct()
        nxt = _freeze(nxt.join(visited.select("id"), "id", "left_anti"))
        if nxt.isEmpty():
            break
        levels.append(nxt)
        visited = _freeze(visited.unionByName(nxt))
        frontier = nxt
    reached = levels[0]
    for lv in levels[1:]:
        reached = reached.unionByName(lv)
    reached = reached.groupBy("id").agg(F.min("depth").cast("int").alias("depth"))
    return segments.select("id").join(reached, "id", "left")


# Bottom-up (leaves first) -----------------------------------------------------------------

def depth_profile(segments: DataFrame) -> DataFrame:
    """(a1, max_depth, mean_depth, n_unreached) per network: how deep it is and what no top reaches."""
    segments = narrow_copy(segments, "a1", *_SLOTS)
    depths = segments.select("id", positive_zero("a1").alias("a1")).join(depth_from_root(segments), "id")
    return depths.groupBy("a1").agg(F.max("depth").alias("max_depth"), F.avg("depth").alias("mean_depth"),
                                    F.count_if(F.col("depth").isNull()).alias("n_unreached"))


#: The order of a link's child, seen from the parent at its start, is ``floor`` if it is below ``turn``, and otherwise
#: the larger of itself and ``floor`` + 1. These two numbers leave the order as it is.
_UNCHANGED = {"turn": 0, "floor": -1}


def _order_through(order: Column, turn: Column, floor: Column) -> Column:
    return F.when(order < turn, floor).otherwise(F.greatest(floor + 1, order))


def _then(turn: Column, floor: Column, next_turn: Column, next_floor: Column) -> tuple[Column, Column]:
    """(turn, floor) of one change of order followed by another; both keep ``turn`` at most ``floor`` + 1."""
    low, level, higher = floor + 1 < next_turn, floor + 1 == next_turn, next_floor >= floor
    return (F.when(low, next_turn).when(level, turn).when(higher, 0).otherwise(turn),
            F.when(low | level | higher, next_floor).otherwise(floor))


def leaves_first(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve nodes from the leaves up over distinct non-self daughter links, by tree contraction.

    Returns (resolved, links) where resolved has (id, size, strahler, impure):
    size is the tree sum of 1 + size over children, exact when no node at or
    below has two parents (impure false); strahler follows the branching rule.
    Nodes on a cycle or above one never resolve and are absent.

    Each round settles the nodes whose children are all settled ("rake"). A node
    that waits for one child only is a fixed change of that child's values, so every
    link that leads to it is led past it to the child, and takes the change along
    ("compress"). Runs of such nodes halve in every round: the number of rounds grows
    with the logarithm of the number of nodes in a tree, whatever its height.
    """
    links = _freeze(daughter_links(segments))
    shared = links.groupBy("dst").agg(F.count(F.lit(1)).alias("_in")).where("_in > 1").select(
        F.col("dst").alias("id"), F.lit(True).alias("shared"))
    waits = links.groupBy("src").agg(F.count(F.lit(1)).alias("waits")).withColumnRenamed("src", "id")
    none = F.lit(0).cast("bigint")
    # Per node: children not settled yet, and of the others their total size, highest order and how many have it.
    nodes = _freeze(segments.select("id").join(waits, "id", "left").join(shared, "id", "left").select(
        "id", F.coalesce("waits", none).alias("waits"), none.alias("size"), F.lit(0).alias("top"), none.alias("n_top"),
        F.coalesce("shared", F.lit(False)).alias("impure")))
    open_links = links.select("src", "dst", none.alias("more"), F.lit(False).alias("mixed"),
                              *[F.lit(v).alias(c) for c, v in _UNCHANGED.items()])
    done = []
    while True:
        settled = nodes.where("waits = 0").select(
            "id", "size", F.when(F.col("n_top") >= 2, F.col("top") + 1).otherwise(F.greatest("top", F.lit(1))).alias("strahler"),
            "impure")
        if settled.isEmpty():
            break
        done.append(settled)
        met = open_links.join(settled.withColumnRenamed("id", "dst"), "dst", "left")
        per_order = met.where(F.col("size").isNotNull()).groupBy(
            "src", _order_through(F.col("strahler"), F.col("turn"), F.col("floor")).alias("order")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("size") + F.col("more") + 1).alias("size"),
            F.max(F.col("impure") | F.col("mixed")).alias("impure"))
        gained = per_order.groupBy("src").agg(
            F.sum("n").alias("_n"), F.sum("size").alias("_size"), F.max("impure").alias("_impure"),
            F.max("order").alias("_top"), F.max_by("n", "order").alias("_n_top"))
        top = F.greatest("top", F.coalesce("_top", F.lit(0)))
        nodes = _freeze(nodes.where("waits > 0").join(gained.withColumnRenamed("src", "id"), "id", "left").select(
            "id", (F.col("waits") - F.coalesce("_n", none)).alias("waits"),
            (F.col("size") + F.coalesce("_size", none)).alias("size"), top.alias("top"),
            (F.when(F.col("top") == top, F.col("n_top")).otherwise(0)
             + F.when(F.col("_top") == top, F.col("_n_top")).otherwise(0)).alias("n_top"),
            (F.col("impure") | F.coalesce("_impure", F.lit(False))).alias("impure")))
        left = met.where(F.col("size").isNull()).select("src", "dst", "more", "mixed", "turn", "floor")
        # A settled child of the highest order lifts an equal one by one; two of them lift all up to theirs.
        single = nodes.where("waits = 1").select(
            F.col("id").alias("src"), "size", "impure", F.when(F.col("n_top") == 1, F.col("top")).otherwise(0).alias("_turn"),
            F.when(F.col("n_top") == 0, -1).otherwise(F.col("top")).alias("_floor"))
        turn, floor = _then(F.col("turn"), F.col("floor"), F.col("_turn"), F.col("_floor"))
        past = left.join(single, "src").select(
            F.col("src").alias("_via"), F.col("dst").alias("_dst"), (F.col("more") + F.col("size") + 1).alias("_more"),
            (F.col("mixed") | F.col("impure")).alias("_mixed"), turn.alias("_turn"), floor.alias("_floor"))
        turn, floor = _then(F.col("_turn"), F.col("_floor"), F.col("turn"), F.col("floor"))
        passed = F.col("_via").isNotNull()
        open_links = _freeze(left.join(past, left.dst == past["_via"], "left").select(
            "src", F.coalesce("_dst", "dst").alias("dst"), (F.col("more") + F.coalesce("_more", none)).alias("more"),
            (F.col("mixed") | F.coalesce("_mixed", F.lit(False))).alias("mixed"),
            F.when(passed, turn).otherwise(F.col("turn")).alias("turn"),
            F.when(passed, floor).otherwise(F.col("floor")).alias("floor")))
    if not done:
        done.append(nodes.select("id", "size", F.lit(1).alias("strahler"), "impure").limit(0))
    resolved = done[0]
    for d in done[1:]:
        resolved = resolved.unionByName(d)
    return resolved, links


def strahler_order(segments: DataFrame) -> DataFrame:
    """(id, ord, strahler, matches): Strahler order from the daughter tree, compared with ord.

    Leaves have 1; a parent takes the largest child order m, plus one when two
    or more children have m. Segments on a cycle or above one get null.
    """
    segments = narrow_copy(segments, "ord", *_SLOTS)
    resolved, _ = leaves_first(segments)
    out = segments.select("id", "ord").join(resolved.select("id", "strahler"), "id", "left")
    matches = F.when(F.col("ord").isNull() | F.col("strahler").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.col("ord") == F.col("strahler").cast("float"))
    return out.select("id", "ord", F.col("strahler").cast("int").alias("strahler"), matches.alias("matches"))


def subtree_size(segments: DataFrame) -> DataFrame:
    """(id, n_descendants): distinct segments reachable by one or more daughter links.

    Where no segment at or below a node has two parents, the subtree is a tree
    and the leaves-first sums are exact. The remaining region (nodes above a
    shared segment or a cycle) is small in practice and is solved exactly: the
    set of region nodes each reaches is grown to a fixpoint, and every reached
    node contributes itself plus its tree-shaped children's subtrees.
    """
    segments = narrow_copy(segments, *_SLOTS)
    resolved, links = leaves_first(segments)
    pure = resolved.where(~F.col("impure")).select("id", "size")
    region = _freeze(segments.select("id").join(pure.select("id"), "id", "left_anti"))
    if region.isEmpty():
        return segments.select("id").join(pure, "id", "left").select(
            "id", F.col("size").cast("bigint").alias("n_descendants"))
    # Weight of a region node: 1 (itself) + subtrees of its pure children.
    pure_child = links.join(pure, links.dst == pure.id).groupBy("src").agg(
        F.sum(F.col("size") + 1).alias("_w"))
    weights = region.join(pure_child.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("_w", F.lit(0)).alias("_w"))
    rlinks = links.join(region.withColumnRenamed("id", "src"), "src", "left_semi").join(
        region.withColumnRenamed("id", "dst"), "dst", "left_semi")
    reach = _freeze(rlinks.select(F.col("src").alias("v"), F.col("dst").alias("u")).distinct())
    frontier = reach
    while True:
        step = frontier.join(rlinks, frontier.u == rlinks.src).select("v", F.col("dst").alias("u")).distinct()
        new = _freeze(step.join(reach, ["v", "u"], "left_anti"))
        if new.isEmpty():
            break
        reach = _freeze(reach.unionByName(new))
        frontier = new
    counted = reach.where(F.col("v") != F.col("u")).join(weights.withColumnRenamed("id", "u"), "u").groupBy("v").agg(
        F.sum(1 + F.col("_w")).alias("_reach"))
    region_sizes = weights.join(counted.withColumnRenamed("v", "id"), "id", "left").select(
        "id", (F.col("_w") + F.coalesce("_reach", F.lit(0))).cast("bigint").alias("n_descendants"))
    return pure.select("id", F.col("size").cast("bigint").alias("n_descendants")).unionByName(region_sizes)


# Cycles ------------------------------------------------------------------------------------

def _without_sources(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` without those that no cycle among them leads to: a node with no incoming link goes, again and again."""
    size = nodes.count()
    while size:
        reached = links.join(nodes.withColumnRenamed("id", "src"), "src", "left_semi").select(F.col("dst").alias("id"))
        nodes = _freeze(split_join(nodes, reached.distinct(), "id", "left_semi"))
        left = nodes.count()
        if left == size:
            break
        size = left
    return nodes


def reference_cycles(segments: DataFrame) -> DataFrame:
    """(id, cycle_min) for segments on a directed cycle of daughter references.

    Only nodes that never resolve leaves-first can lie on a cycle of two or
    more; strongly connected components among them are found by colouring
    (each node takes the smallest id that reaches it) and a backward sweep
    from each colour's root. A self reference is a cycle of its own.
    """
    segments = narrow_copy(segments, *_SLOTS)
    resolved, links = leaves_first(segments)
    candidates = _freeze(segments.select("id").join(resolved.select("id"), "id", "left_anti"))
    found = []
    # A chain above a cycle is taken off here, a level per round, before any colour has to travel along it.
    remaining = _without_sources(candidates, links)
    while not remaining.isEmpty():
        e = links.join(remaining.withColumnRenamed("id", "src"), "src", "left_semi").join(
            remaining.withColumnRenamed("id", "dst"), "dst", "left_semi")
        e = _freeze(e)
        color = _freeze(remaining.select("id", F.col("id").alias("c")))
        while True:
            pushed = e.join(color.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(F.min("c").alias("_c"))
            new = color.join(pushed.withColumnRenamed("dst", "id"), "id", "left").select(
                "id", F.least("c", F.coalesce("_c", "c")).alias("c"))
            new = _freeze(new)
            changed = new.join(color, ["id", "c"], "left_anti").limit(1).count()
            color = new
            if changed == 0:
                break
        same = e.join(color.withColumnRenamed("id", "src").withColumnRenamed("c", "cs"), "src").join(
            color.withColumnRenamed("id", "dst").withColumnRenamed("c", "cd"), "dst").where(F.col("cs") == F.col("cd"))
        same = _freeze(same.select("src", "dst", F.col("cs").alias("c")))
        member = _freeze(color.where(F.col("id") == F.col("c")))
        while True:
            back = same.join(member.withColumnRenamed("id", "dst"), ["dst", "c"]).select(
                F.col("src").alias("id"), "c").distinct()
            new = _freeze(back.join(member, ["id", "c"], "left_anti"))
            if new.isEmpty():
                break
            member = _freeze(member.unionByName(new))
        sizes = member.groupBy("c").agg(F.count(F.lit(1)).alias("_n"))
        found.append(_freeze(member.join(sizes.where(F.col("_n") >= 2), "c").select(
            "id", F.col("c").alias("cycle_min"))))
        remaining = _without_sources(_freeze(remaining.join(member.select("id"), "id", "left_anti")), links)
    on_cycle = found[0] if found else None
    for f in found[1:]:
        on_cycle = on_cycle.unionByName(f)
    self_loops = daughter_links(segments, include_self=True).where(F.col("src") == F.col("dst")).select(
        F.col("src").alias("id"), F.col("src").alias("cycle_min"))
    if on_cycle is None:
        return self_loops
    return on_cycle.unionByName(self_loops.join(on_cycle, "id", "left_anti"))


# Path length ------------------------------------------------------------------------------

def path_length_to_root(segments: DataFrame) -> DataFrame:
    """(id, path_length): own length plus every length up the chosen-parent chain.

    The chosen parent is the largest other id ending at the segment's start
    point, so every segment has at most one and pointer jumping sums each
    chain in about log2(chain length) rounds. A chain that repeats a segment
    gets null, as does a chain with a null length.
    """
    segments = narrow_copy(segments, *_POINTS)
    base = segments.select("id", segment_length().alias("acc"))
    state = base.join(largest_parent(segments), "id", "left").select("id", F.col("parent").alias("anc"), "acc")
    done = _pointer_jump(state, _chain_rounds(segments.count()))
    return done.select("id", F.when(F.col("anc").isNull(), F.col("acc")).alias("path_length"))


# Reference SQL (DuckDB), by recursion over the segment set `s`. Links are the
# distinct (src, dst) pairs of nonzero slot values that are segment ids.
_RECURSIVE_SET = SEGMENT_SET_SQL.replace("WITH", "WITH RECURSIVE", 1)
_LINKS = """, links_all AS (
  SELECT DISTINCT s.id AS src, d AS dst FROM s, unnest([d1, d2, d3, d4]) AS t(d)
  WHERE d IS NOT NULL AND d <> 0 AND d IN (SELECT id FROM s)
), links AS (SELECT src, dst FROM links_all WHERE src <> dst)
"""

DEPTH_FROM_ROOT_SQL = _RECURSIVE_SET + _LINKS + """, walk(id, depth) AS (
  SELECT id, 0 FROM s WHERE id NOT IN (SELECT dst FROM links)
  UNION
  SELECT l.dst, w.depth + 1 FROM walk w JOIN links l ON l.src = w.id WHERE w.depth < (SELECT COUNT(*) FROM s)
)
SELECT s.id, (SELECT MIN(depth) FROM walk WHERE walk.id = s.id)::INTEGER AS depth FROM s"""

SUBTREE_SIZE_SQL = _RECURSIVE_SET + _LINKS + """, reach(v, u) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.v, l.dst FROM reach r JOIN links l ON l.src = r.u
)
SELECT s.id, (SELECT COUNT(DISTINCT u) FROM reach WHERE reach.v = s.id AND reach.u <> s.id)::BIGINT AS n_descendants
FROM s"""

REFERENCE_CYCLES_SQL = _RECURSIVE_SET + _LINKS + """, reach(v, u) AS (
  SELECT src, dst FROM links_all
  UNION
  SELECT r.v, l.dst FROM reach r JOIN links_all l ON l.src = r.u
)
SELECT a.v AS id, MIN(a.u) AS cycle_min
FROM reach a JOIN reach b ON a.u = b.v AND b.u = a.v
WHERE a.v IN (SELECT v FROM reach WHERE v = u)
GROUP BY a.v"""

_COMPONENTS = """, both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(v, u) AS (
  SELECT src, dst FROM both_ways
  UNION
  SELECT r.v, b.dst FROM reach r JOIN both_ways b ON b.src = r.u
)
SELECT s.id, LEAST(s.id, COALESCE((SELECT MIN(u) FROM reach WHERE reach.v = s.id), s.id)) AS component FROM s"""

REFERENCE_COMPONENTS_SQL = _RECURSIVE_SET + _LINKS + ", edges AS (SELECT src, dst FROM links)" + _COMPONENTS

_GEOMETRY = """, e AS (
  SELECT id, CASE WHEN ex = 0 THEN 0.0::FLOAT ELSE ex END AS x, CASE WHEN ey = 0 THEN 0.0::FLOAT ELSE ey END AS y,
         CASE WHEN ez = 0 THEN 0.0::FLOAT ELSE ez END AS z
  FROM s WHERE ex IS NOT NULL AND ey IS NOT NULL AND ez IS NOT NULL
), st AS (
  SELECT id, CASE WHEN sx = 0 THEN 0.0::FLOAT ELSE sx END AS x, CASE WHEN sy = 0 THEN 0.0::FLOAT ELSE sy END AS y,
         CASE WHEN sz = 0 THEN 0.0::FLOAT ELSE sz END AS z
  FROM s WHERE sx IS NOT NULL AND sy IS NOT NULL AND sz IS NOT NULL
), pairs AS (
  SELECT e.id AS parent, st.id AS child FROM st JOIN e ON e.x = st.x AND e.y = st.y AND e.z = st.z
)
"""

GEOMETRY_COMPONENTS_SQL = _RECURSIVE_SET + _GEOMETRY + """, edges AS (
  SELECT DISTINCT parent AS src, child AS dst FROM pairs WHERE parent <> child
)""" + _COMPONENTS

PATH_LENGTH_TO_ROOT_SQL = _RECURSIVE_SET + _GEOMETRY + """, chosen AS (
  SELECT child AS id, MAX(parent) AS parent FROM pairs WHERE parent <> child GROUP BY child
), seg AS (
  SELECT s.id, chosen.parent,
         sqrt((ex::DOUBLE - sx) ^ 2 + (ey::DOUBLE - sy) ^ 2 + (ez::DOUBLE - sz) ^ 2) AS len
  FROM s LEFT JOIN chosen ON chosen.id = s.id
), walk(id, cur, total, steps) AS (
  SELECT id, parent, len, 0 FROM seg
  UNION ALL
  SELECT w.id, g.parent, w.total + g.len, w.steps + 1
  FROM walk w JOIN seg g ON g.id = w.cur WHERE w.steps <= (SELECT COUNT(*) FROM s)
)
SELECT s.id, (SELECT MAX(total) FROM walk WHERE walk.id = s.id AND walk.cur IS NULL) AS path_length FROM s"""

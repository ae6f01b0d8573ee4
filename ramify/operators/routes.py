"""Shortest distances along segments, with loops taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ramify.functions.points import complete, point_key, segment_length
from ramify.operators.joins import split_join
from ramify.operators.profiles import roots_by_geometry
from ramify.schemas import END_COLUMNS, START_COLUMNS
from ramify.session import store

_POINT = ["x", "y", "z"]


def _set_aside(nodes: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """Nodes with at most two neighbours, no two of them neighbours: (id, best, n1, w1, n2, w2)."""
    around = links.groupBy(F.col("a").alias("id")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("b").alias("n1"), F.min_by("length", "b").alias("w1"),
        F.max("b").alias("n2"), F.max_by("length", "b").alias("w2"))
    few = store(nodes.join(around, "id", "left").where("_n is null or _n <= 2").select(
        "id", "best", "n1", "w1", "n2", "w2", F.xxhash64("id", F.lit(turn)).alias("_draw")))
    # Of neighbours that could both go, the one with the smaller draw goes.
    beside = few.select("id", "_draw", F.explode(F.array("n1", "n2")).alias("_beside"))
    rivals = beside.join(few.select(F.col("id").alias("_beside"), F.col("_draw").alias("_other")), "_beside").where(
        "_other < _draw or _other = _draw and _beside < id").select("id")
    return store(few.join(rivals.distinct(), "id", "left_anti").drop("_draw"))


def _relax(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, best) once no link shortens any distance; only nodes that came nearer pass it on."""
    nearer = nodes.where(F.col("best").isNotNull())
    while not nearer.isEmpty():
        offers = split_join(links, nearer.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id")).agg(
            F.min(F.col("best") + F.col("length")).alias("_offer"))
        tried = store(nodes.join(offers, "id", "left").select(
            "id", F.least("best", "_offer").alias("best"),
            F.coalesce(F.col("_offer") < F.col("best"), F.col("_offer").isNotNull()).alias("_nearer")))
        nodes, nearer = tried.select("id", "best"), tried.where("_nearer").select("id", "best")
    return nodes


def shortest_distances(nodes: DataFrame, edges: DataFrame, chosen: DataFrame) -> DataFrame:
    """(id, distance) from the nearest of the ``chosen`` (id) along ``edges`` (a, b, length), usable both ways.

    ``distance`` is null where no route leads. Lengths must not be negative.

    Nodes with at most two neighbours are set aside first, and a link between the two
    takes the place of each. In tree-like networks, the rounds that this takes grow with
    the logarithm of the number of nodes. The distances are spread over the links among the nodes
    that remain, and then the others get theirs from their neighbours, last ones first.
    """
    both = edges.select("a", "b", "length").union(edges.select("b", "a", "length")).where("a != b")
    both = store(both.groupBy("a", "b").agg(F.min("length").alias("length")))
    chosen = store(chosen.select("id").distinct())

    def without(links: DataFrame, gone: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            links = split_join(links, gone.select(F.col("id").alias(end)), end, "left_anti")
        return links

    first = split_join(both, chosen.withColumnRenamed("id", "a"), "a", "left_semi").groupBy(F.col("b").alias("id")).agg(
        F.min("length").alias("best"))
    rest = store(nodes.select("id").join(chosen, "id", "left_anti").join(first, "id", "left"))
    links = store(without(both, chosen))
    aside = []
    while True:
        gone = _set_aside(rest, links, len(aside))
        if gone.isEmpty():
            break
        aside.append(gone)
        offers = gone.select(F.col("n1").alias("id"), (F.col("best") + F.col("w1")).alias("_offer")).union(
            gone.select("n2", F.col("best") + F.col("w2"))).where("id is not null and _offer is not null")
        rest = store(rest.join(gone.select("id"), "id", "left_anti").join(
            offers.groupBy("id").agg(F.min("_offer").alias("_offer")), "id", "left").select(
            "id", F.least("best", "_offer").alias("best")))
        past = gone.where("n1 != n2").select(F.col("n1").alias("a"), F.col("n2").alias("b"), (F.col("w1") + F.col("w2")).alias("length"))
        links = store(without(links, gone).union(past).union(past.select("b", "a", "length")).groupBy("a", "b").agg(
            F.min("length").alias("length")))
    known = _relax(rest, links).select("id", F.col("best").alias("distance")).union(chosen.select("id", F.lit(0.0)))
    for gone in reversed(aside):
        for n in ("1", "2"):
            gone = split_join(gone, known.select(F.col("id").alias(f"n{n}"), F.col("distance").alias(f"d{n}")), f"n{n}", "left")
        known = known.union(store(gone.select(
            "id", F.least("best", F.col("d1") + F.col("w1"), F.col("d2") + F.col("w2")).alias("distance"))))
    return known


def route_lengths(segments: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """(x, y, z, distance) for every point of the network: the shortest way to it from any ``chosen`` point (x, y, z).

    By default the chosen points are the starts of the segments that begin at no other's end.
    Segments can be followed in both directions. A point with a null coordinate is left out,
    and so is a segment that has one. ``distance`` is null where no route leads.
    """
    segments = store(segments.select("id", "a1", *START_COLUMNS, *END_COLUMNS))
    if chosen is None:
        chosen = segments.join(roots_by_geometry(segments).select("id"), "id", "left_semi").select(
            *[F.col(s).alias(c) for s, c in zip(START_COLUMNS, _POINT)])
    sides = [segments.where(complete(*cols)).select(*point_key(cols, _POINT)) for cols in (START_COLUMNS, END_COLUMNS)]
    points = store(sides[0].union(sides[1]).distinct().select(F.monotonically_increasing_id().alias("id"), *_POINT))
    edges = segments.where(complete(*START_COLUMNS, *END_COLUMNS)).select(
        segment_length().alias("length"), *point_key(START_COLUMNS, ["ax", "ay", "az"]), *point_key(END_COLUMNS, ["bx", "by", "bz"]))
    for end in "ab":
        key = [f"{end}{c}" for c in _POINT]
        edges = edges.join(points.toDF(end, *key), key)
    starts = chosen.where(complete(*_POINT)).select(*point_key(_POINT, _POINT)).join(points, _POINT).select("id")
    return points.join(shortest_distances(points, edges, starts), "id").select(*_POINT, "distance")

"""Geometry: start and end points, geometric parents, shared points.

A segment's geometric parents are the segments whose end point is exactly its
start point. Matching is exact on float32 coordinates compared as numbers
(-0.0 equals 0.0); a point with a null coordinate matches nothing.

Parents are found with one equi-join on the point. The end side is first
aggregated per point (one row per distinct end point, with its sorted ids), so
a busy point never multiplies the start side; adaptive execution splits a
skewed point partition if one point is very busy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ramify.functions.points import complete, point_key
from ramify.operators.segments import SEGMENT_SET_SQL
from ramify.operators.versions import LATEST_CTE
from ramify.schemas import END_COLUMNS, START_COLUMNS
from ramify.session import materialize

_KEY = ["px", "py", "pz"]


def start_points(segments: DataFrame) -> DataFrame:
    """(tag 'from', id, x, y, z) per segment, nulls kept."""
    return segments.select(F.lit("from").alias("tag"), "id", F.col("sx").alias("x"), F.col("sy").alias("y"),
                           F.col("sz").alias("z"))


def end_points(segments: DataFrame) -> DataFrame:
    """(tag 'To', id, x, y, z) per segment, nulls kept."""
    return segments.select(F.lit("To").alias("tag"), "id", F.col("ex").alias("x"), F.col("ey").alias("y"),
                           F.col("ez").alias("z"))


def all_points(segments: DataFrame) -> DataFrame:
    """Start and end points in one tagged table (UNION ALL)."""
    return start_points(segments).unionByName(end_points(segments))


def _ids_per_point(ends: DataFrame) -> DataFrame:
    """One row per distinct complete point: sorted distinct ids ending there."""
    return (
        ends.where(complete("x", "y", "z"))
        .select("id", *point_key(["x", "y", "z"], _KEY))
        .groupBy(*_KEY)
        .agg(F.array_sort(F.collect_set("id")).alias("parents"))
    )


def find_parents(points: DataFrame) -> DataFrame:
    """For each distinct start row, the distinct ids of end rows at the same point.

    A row is a start when its tag is 'from' ignoring case (no trimming); every
    other row is an end. Identical rows count once. Roots get an empty list.
    """
    pts = points.select("tag", "id", "x", "y", "z")
    is_start = F.lower(F.col("tag")) == F.lit("from")
    starts = pts.where(is_start).select("id", *point_key(["x", "y", "z"], ["x", "y", "z"])).distinct()
    ends = pts.where(~is_start | F.col("tag").isNull())
    by_point = _ids_per_point(ends)
    joined = starts.join(by_point, (starts.x == by_point.px) & (starts.y == by_point.py) & (starts.z == by_point.pz),
                         "left")
    return joined.select("id", "x", "y", "z", F.coalesce("parents", F.array().cast("array<bigint>")).alias("parents"))


def parent_table(segments: DataFrame, network: DataFrame | None = None) -> DataFrame:
    """Per segment, the sorted distinct ids of segments whose end point is its start point.

    ``network`` holds the possible parents if ``segments`` is only a part of it.
    """
    ends = (segments if network is None else network).select("id", F.col("ex").alias("x"), F.col("ey").alias("y"), F.col("ez").alias("z"))
    by_point = _ids_per_point(ends)
    starts = segments.select("id", *point_key(["sx", "sy", "sz"], _KEY))
    joined = starts.join(by_point, _KEY, "left")
    return joined.select("id", F.coalesce("parents", F.array().cast("array<bigint>")).alias("parents"))


def largest_ids(segments: DataFrame) -> DataFrame:
    """(px, py, pz, _m1, _m2): the two largest ids ending at each point, so a segment can skip itself."""
    ends = segments.where(complete("ex", "ey", "ez")).select("id", *point_key(["ex", "ey", "ez"], _KEY))
    top = ends.groupBy(*_KEY).agg(F.max("id").alias("_m1"))
    second = (
        ends.join(top, _KEY).where(F.col("id") < F.col("_m1")).groupBy(*_KEY).agg(F.max("id").alias("_m2"))
    )
    return top.join(second, _KEY, "left")


def largest_parent(segments: DataFrame) -> DataFrame:
    """(id, parent): the largest other id ending at the segment's start point, or null.

    This is the parent that node numbering follows, because the largest end
    node at a point belongs to the largest id there. Only a max per point is
    carried, so no list is built.
    """
    starts = segments.where(complete("sx", "sy", "sz")).select(
        F.col("id").alias("child"), *point_key(["sx", "sy", "sz"], _KEY)
    )
    best = largest_ids(segments)
    joined = starts.join(best, _KEY, "inner")
    parent = F.when(F.col("_m1") != F.col("child"), F.col("_m1")).otherwise(F.col("_m2"))
    return joined.select(F.col("child").alias("id"), parent.alias("parent")).where(F.col("parent").isNotNull())


def broken_joins(segments: DataFrame, within: float = 0.25) -> DataFrame:
    """(id, parent, distance): segments that start close to another segment's end, but at no end exactly.

    ``parent`` is the segment whose end is nearest, at most ``within`` away; at
    equal distance the largest id wins. Space is divided into cubes a little
    wider than ``within``, so a start needs to meet only the ends in its own cube
    and the 26 around it, in an equi-join. Points with a null coordinate are near
    nothing.
    """
    if within <= 0:
        raise ValueError("within must be positive")
    segments = materialize(segments.select("id", *START_COLUMNS, *END_COLUMNS))
    ends = materialize(largest_ids(segments))
    starts = segments.where(complete(*START_COLUMNS)).select("id", *point_key(START_COLUMNS, ["qx", "qy", "qz"]))
    loose = starts.join(ends, [F.col(f"q{c}") == F.col(f"p{c}") for c in "xyz"], "left_anti")

    def cube(coordinate: str) -> F.Column:
        return F.rint(F.col(coordinate).cast("double") / (within * 1.001))

    for c in "xyz":
        loose = loose.select("*", F.explode(F.array(*[cube(f"q{c}") + step for step in (-1, 0, 1)])).alias(f"c{c}"))
    near = loose.join(ends.select("*", *[cube(f"p{c}").alias(f"c{c}") for c in "xyz"]), ["cx", "cy", "cz"])
    apart = F.sqrt(sum(((F.col(f"p{c}").cast("double") - F.col(f"q{c}").cast("double")) ** 2 for c in "xyz"), F.lit(0.0)))
    parent = F.when(F.col("_m1") != F.col("id"), F.col("_m1")).otherwise(F.col("_m2"))
    found = near.select("id", parent.alias("parent"), apart.alias("distance")).where(
        F.col("parent").isNotNull() & (F.col("distance") <= within))
    nearest = found.groupBy("id").agg(F.min(F.struct("distance", (-F.col("parent")).alias("_p"))).alias("_n"))
    return nearest.select("id", (-F.col("_n._p")).alias("parent"), F.col("_n.distance").alias("distance"))


def distinct_end_points(segments: DataFrame) -> DataFrame:
    """Distinct complete end points, -0.0 output as 0.0."""
    return (
        segments.where(complete("ex", "ey", "ez"))
        .select(*point_key(["ex", "ey", "ez"], ["ex", "ey", "ez"]))
        .distinct()
    )


def shared_end_points(segments: DataFrame) -> DataFrame:
    """End points shared by two or more segments, with the sorted ids ending there.

    Counting happens before collecting: only points with at least two segments
    build a list.
    """
    ends = segments.where(complete("ex", "ey", "ez")).select("id", *point_key(["ex", "ey", "ez"], ["ex", "ey", "ez"]))
    busy = ends.groupBy("ex", "ey", "ez").agg(F.count(F.lit(1)).alias("n_segments")).where(F.col("n_segments") >= 2)
    ids = ends.join(busy.select("ex", "ey", "ez"), ["ex", "ey", "ez"], "left_semi").groupBy("ex", "ey", "ez").agg(
        F.array_sort(F.collect_list("id")).alias("ids")
    )
    return busy.join(ids, ["ex", "ey", "ez"]).select("ex", "ey", "ez", "n_segments", "ids")


def zero_length_segments(segments: DataFrame) -> DataFrame:
    """Segments whose six coordinates are non-null and whose start equals their end."""
    cond = complete("sx", "sy", "sz", "ex", "ey", "ez") & (F.col("sx") == F.col("ex")) & (
        F.col("sy") == F.col("ey")) & (F.col("sz") == F.col("ez"))
    return segments.where(cond).select("id", "a1")


def geometry_links(segments: DataFrame) -> DataFrame:
    """Undirected geometric adjacency without emitting all pairs at a point.

    At every point where at least one segment starts and one ends, all those
    segments are joined in the geometric graph. Rather than list every
    (parent, child) pair, each is linked to one representative: the smallest
    id ending there. Connectivity is unchanged and the link count stays linear.
    Returns (src, dst) with src != dst.
    """
    ends = segments.where(complete("ex", "ey", "ez")).select("id", *point_key(["ex", "ey", "ez"], _KEY))
    starts = segments.where(complete("sx", "sy", "sz")).select("id", *point_key(["sx", "sy", "sz"], _KEY))
    rep = ends.groupBy(*_KEY).agg(F.min("id").alias("rep"))
    rep = rep.join(starts.select(*_KEY).distinct(), _KEY, "left_semi")
    from_starts = starts.join(rep, _KEY).select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    from_ends = ends.join(rep, _KEY).select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    return from_starts.unionByName(from_ends).where(F.col("src") != F.col("dst"))


# Reference SQL (DuckDB) for the queries above, over the segment set `s`.
# Coordinates are compared after mapping -0.0 to 0.0, and points with a null
# coordinate are left out of every match.
_NORMALISED_ENDS = """, e AS (
  SELECT id, CASE WHEN ex = 0 THEN 0.0::FLOAT ELSE ex END AS x, CASE WHEN ey = 0 THEN 0.0::FLOAT ELSE ey END AS y,
         CASE WHEN ez = 0 THEN 0.0::FLOAT ELSE ez END AS z
  FROM s WHERE ex IS NOT NULL AND ey IS NOT NULL AND ez IS NOT NULL
), st AS (
  SELECT id, CASE WHEN sx = 0 THEN 0.0::FLOAT ELSE sx END AS x, CASE WHEN sy = 0 THEN 0.0::FLOAT ELSE sy END AS y,
         CASE WHEN sz = 0 THEN 0.0::FLOAT ELSE sz END AS z
  FROM s
)
"""

START_POINTS_SQL = SEGMENT_SET_SQL + "SELECT 'from' AS tag, id, sx AS x, sy AS y, sz AS z FROM s"
END_POINTS_SQL = SEGMENT_SET_SQL + "SELECT 'To' AS tag, id, ex AS x, ey AS y, ez AS z FROM s"
ALL_POINTS_SQL = SEGMENT_SET_SQL + """
SELECT 'from' AS tag, id, sx AS x, sy AS y, sz AS z FROM s
UNION ALL SELECT 'To' AS tag, id, ex AS x, ey AS y, ez AS z FROM s"""

PARENT_TABLE_SQL = SEGMENT_SET_SQL + _NORMALISED_ENDS + """
SELECT st.id, COALESCE(list_sort(list_distinct(list(e.id) FILTER (WHERE e.id IS NOT NULL))), []::BIGINT[]) AS parents
FROM st LEFT JOIN e ON e.x = st.x AND e.y = st.y AND e.z = st.z
GROUP BY st.id ORDER BY st.id"""

FIND_PARENTS_SQL = """
WITH p AS (SELECT DISTINCT tag, id, x, y, z FROM seg_points),
n AS (
  SELECT lower(tag) = 'from' AS is_start, id, CASE WHEN x = 0 THEN 0.0::FLOAT ELSE x END AS x,
         CASE WHEN y = 0 THEN 0.0::FLOAT ELSE y END AS y, CASE WHEN z = 0 THEN 0.0::FLOAT ELSE z END AS z
  FROM p
), starts AS (SELECT DISTINCT id, x, y, z FROM n WHERE is_start),
ends AS (SELECT id, x, y, z FROM n WHERE NOT is_start AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)
SELECT starts.id, starts.x, starts.y, starts.z,
       COALESCE(list_sort(list_distinct(list(ends.id) FILTER (WHERE ends.id IS NOT NULL))), []::BIGINT[]) AS parents
FROM starts LEFT JOIN ends ON ends.x = starts.x AND ends.y = starts.y AND ends.z = starts.z
GROUP BY starts.id, starts.x, starts.y, starts.z"""

DISTINCT_END_POINTS_SQL = SEGMENT_SET_SQL + _NORMALISED_ENDS + "SELECT DISTINCT x AS ex, y AS ey, z AS ez FROM e"

SHARED_END_POINTS_SQL = SEGMENT_SET_SQL + _NORMALISED_ENDS + """
SELECT x AS ex, y AS ey, z AS ez, COUNT(*)::BIGINT AS n_segments, list_sort(list(id)) AS ids
FROM e GROUP BY x, y, z HAVING COUNT(*) >= 2"""

ZERO_LENGTH_SEGMENTS_SQL = SEGMENT_SET_SQL + """
SELECT id, a1 FROM s
WHERE sx IS NOT NULL AND sy IS NOT NULL AND sz IS NOT NULL AND ex IS NOT NULL AND ey IS NOT NULL AND ez IS NOT NULL
  AND sx = ex AND sy = ey AND sz = ez"""

# Over the latest version of every segment, with the default distance.
BROKEN_JOINS_SQL = LATEST_CTE + """, pairs AS (
  SELECT c.id, p.id AS parent,
         sqrt((p.ex::DOUBLE - c.sx) ^ 2 + (p.ey::DOUBLE - c.sy) ^ 2 + (p.ez::DOUBLE - c.sz) ^ 2) AS distance
  FROM merged c JOIN merged p ON p.id <> c.id AND p.ex BETWEEN c.sx - 1 AND c.sx + 1
  WHERE NOT EXISTS (SELECT 1 FROM merged q WHERE q.ex = c.sx AND q.ey = c.sy AND q.ez = c.sz)
)
SELECT id, arg_min(parent, struct_pack(distance, p := -parent)) AS parent, MIN(distance) AS distance
FROM pairs WHERE distance <= 0.25 GROUP BY id"""

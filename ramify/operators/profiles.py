"""Profiles of a network: histograms, per-network summaries and top networks.

All of these are grouped aggregations with map-side partial aggregation, so a
network holding a large share of the rows (network 1 holds about a tenth)
is pre-aggregated on every input partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ramify.functions.points import complete, point_key
from ramify.functions.slots import count_nonzero, profile_label
from ramify.operators.references import CLEANED_CTE, dangling_references, daughter_links
from ramify.operators.segments import SEGMENT_SET_SQL

_KEY = ["px", "py", "pz"]


def order_histogram(segments: DataFrame) -> DataFrame:
    """(ord, n): segments per order value, ascending; null ord is its own row."""
    return segments.groupBy("ord").agg(F.count(F.lit(1)).alias("n")).orderBy("ord")


def daughter_histogram(segments: DataFrame, slots: int = 3) -> DataFrame:
    """(label, n): segments per count of nonzero values in the first ``slots`` slots."""
    return (
        segments.select(count_nonzero(slots).alias("k"))
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(profile_label("k").alias("label"), "n")
    )


def filter_by_daughter_count(segments: DataFrame, k: int) -> DataFrame:
    """Whole segments listing exactly ``k`` nonzero values in the four slots (k=0: leaves)."""
    return segments.where(count_nonzero(4) == k)


def order_by_daughter_count(segments: DataFrame) -> DataFrame:
    """(ord, k, n): segments per order and number of listed daughters (four slots)."""
    return segments.groupBy("ord", count_nonzero(4).alias("k")).agg(F.count(F.lit(1)).alias("n"))


def largest_networks(segments: DataFrame, k: int = 10) -> DataFrame:
    """(rank, a1, n): the ``k`` networks with most segments; ties by a1, null last.

    ``orderBy(...).limit(k)`` is planned as a distributed top-k (each partition
    keeps its best k), so only k rows per partition reach the final merge.
    """
    counts = segments.groupBy("a1").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("a1").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("a1").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), "a1", "n")


def _ends_per_point(segments: DataFrame) -> DataFrame:
    """(point, n_ends) for complete end points."""
    return (
        segments.where(complete("ex", "ey", "ez"))
        .select(*point_key(["ex", "ey", "ez"], _KEY))
        .groupBy(*_KEY)
        .agg(F.count(F.lit(1)).alias("n_ends"))
    )


def parent_counts(segments: DataFrame) -> DataFrame:
    """(id, a1, k): number of segments ending at each segment's start point.

    Ids are unique in a segment set, so this equals the length of its parent
    list, computed from counts alone without building any list.
    """
    starts = segments.select("id", "a1", *point_key(["sx", "sy", "sz"], _KEY))
    joined = starts.join(_ends_per_point(segments), _KEY, "left")
    return joined.select("id", "a1", F.coalesce("n_ends", F.lit(0)).alias("k"))


def parent_count_histogram(segments: DataFrame) -> DataFrame:
    """(label, n): segments per number of geometric parents."""
    return (
        parent_counts(segments).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        .select(profile_label("k").alias("label"), "n")
    )


def roots_by_geometry(segments: DataFrame) -> DataFrame:
    """(id, a1): segments whose start point is no segment's end point (or has a null coordinate)."""
    ends = segments.where(complete("ex", "ey", "ez")).select(*point_key(["ex", "ey", "ez"], _KEY)).distinct()
    starts = segments.select("id", "a1", *point_key(["sx", "sy", "sz"], _KEY))
    return starts.join(ends, _KEY, "left_anti").select("id", "a1")


def multi_parent_segments(parents: DataFrame) -> DataFrame:
    """(id, n_parents, parents) for segments with two or more geometric parents."""
    return parents.select("id", F.size("parents").alias("n_parents"), "parents").where(F.col("n_parents") >= 2)


def topology_mismatch(segments: DataFrame) -> DataFrame:
    """(parent, child, source): pairs found by daughter references or by geometry, not both.

    Reference pairs missing from geometry are found by checking each pair's
    points directly (a linear join). Geometric pairs are the (end, start)
    matches at each point, which is the set the comparison is defined on.
    """
    refs = daughter_links(segments).select(F.col("src").alias("parent"), F.col("dst").alias("child"))
    ends = segments.where(complete("ex", "ey", "ez")).select(
        F.col("id").alias("parent"), *point_key(["ex", "ey", "ez"], _KEY))
    starts = segments.where(complete("sx", "sy", "sz")).select(
        F.col("id").alias("child"), *point_key(["sx", "sy", "sz"], _KEY))
    geometry = ends.join(starts, _KEY).where(F.col("parent") != F.col("child")).select("parent", "child")
    other = ["_x", "_y", "_z"]
    begins = starts.select("child", *[F.col(k).alias(o) for k, o in zip(_KEY, other)])
    meets = F.struct(*_KEY) == F.struct(*other)
    only_refs = refs.join(ends, "parent", "left").join(begins, "child", "left").where(
        F.col("px").isNull() | F.col("_x").isNull() | ~meets).select("parent", "child", F.lit("reference").alias("source"))
    only_geo = geometry.join(refs, ["parent", "child"], "left_anti").withColumn("source", F.lit("geometry"))
    return only_refs.unionByName(only_geo)


def network_summary(segments: DataFrame) -> DataFrame:
    """Per network (a1, null its own group): segment, leaf, branch, root, dangling and end-point counts.

    Per-segment facts (root or not, dangling slots) are joined by id, then one
    grouped aggregation produces every count; distinct end points are counted
    exactly with ``count(DISTINCT point)``.
    """
    k = count_nonzero(4)
    roots = roots_by_geometry(segments).select("id", F.lit(1).alias("_root"))
    dangling = dangling_references(segments).groupBy("id").agg(F.count(F.lit(1)).alias("_nd"))
    base = segments.select(
        "id", "a1",
        F.when(k == 0, 1).otherwise(0).alias("_leaf"),
        F.when(k >= 2, 1).otherwise(0).alias("_branch"),
        F.when(complete("ex", "ey", "ez"), F.struct(*point_key(["ex", "ey", "ez"], _KEY))).alias("_pt"),
    )
    rows = base.join(roots, "id", "left").join(dangling, "id", "left")
    return rows.groupBy("a1").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.sum("_leaf").cast("bigint").alias("n_leaves"),
        F.sum("_branch").cast("bigint").alias("n_branch"),
        F.coalesce(F.sum("_root"), F.lit(0)).cast("bigint").alias("n_roots"),
        F.coalesce(F.sum("_nd"), F.lit(0)).cast("bigint").alias("n_dangling"),
        F.count_distinct("_pt").cast("bigint").alias("n_end_points"),
    )


def node_degrees(network: DataFrame) -> DataFrame:
    """(node, n_out, n_in) over a numbered network; node 1 gathers every root's out-edge."""
    out_deg = network.groupBy(F.col("start_node").alias("node")).agg(F.count(F.lit(1)).alias("n_out"))
    in_deg = network.groupBy(F.col("end_node").alias("node")).agg(F.count(F.lit(1)).alias("n_in"))
    joined = out_deg.join(in_deg, "node", "full")
    return joined.select("node", F.coalesce("n_out", F.lit(0)).alias("n_out"),
                         F.coalesce("n_in", F.lit(0)).alias("n_in"))


def approx_distinct_end_points(segments: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(n_points): HyperLogLog++ estimate of distinct complete end points.

    With relative standard deviation 0.5% the estimate is within 2% at four
    standard deviations. The sketch is merged across partitions, so the cost
    is one pass with no shuffle of the points.
    """
    pts = segments.where(complete("ex", "ey", "ez")).select(
        F.xxhash64(*point_key(["ex", "ey", "ez"], _KEY)).alias("_h"))
    return pts.agg(F.approx_count_distinct("_h", rsd).cast("double").alias("n_points"))


def approx_points_per_network(segments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(a1, n_points): per-network HyperLogLog++ estimate of distinct complete end points.

    Sketches are built per network on every partition and merged, so the
    dominant network costs one sketch per partition, not a shuffle of its rows.
    Networks whose points all have a null coordinate get 0.
    """
    h = F.when(complete("ex", "ey", "ez"), F.xxhash64(*point_key(["ex", "ey", "ez"], _KEY)))
    return segments.groupBy("a1").agg(F.approx_count_distinct(h, rsd).cast("double").alias("n_points"))


# Reference SQL (DuckDB) over the segment set `s`.
_K4 = ("((COALESCE(d1, 0) <> 0)::INT + (COALESCE(d2, 0) <> 0)::INT + (COALESCE(d3, 0) <> 0)::INT"
       " + (COALESCE(d4, 0) <> 0)::INT)")
_K3 = "((COALESCE(d1, 0) <> 0)::INT + (COALESCE(d2, 0) <> 0)::INT + (COALESCE(d3, 0) <> 0)::INT)"

ORDER_HISTOGRAM_SQL = SEGMENT_SET_SQL + "SELECT ord, COUNT(*)::BIGINT AS n FROM s GROUP BY ord ORDER BY ord"

DAUGHTER_HISTOGRAM_SQL = SEGMENT_SET_SQL + f"""
SELECT 'daughter num:' || {_K3} AS label, COUNT(*)::BIGINT AS n FROM s GROUP BY 1"""

FILTER_BY_DAUGHTER_COUNT_SQL = SEGMENT_SET_SQL + f"SELECT * FROM s WHERE {_K4} = 0"

ORDER_BY_DAUGHTER_COUNT_SQL = SEGMENT_SET_SQL + f"""
SELECT ord, {_K4}::INTEGER AS k, COUNT(*)::BIGINT AS n FROM s GROUP BY 1, 2"""

LARGEST_NETWORKS_SQL = SEGMENT_SET_SQL + """, c AS (SELECT a1, COUNT(*)::BIGINT AS n FROM s GROUP BY a1)
SELECT (row_number() OVER (ORDER BY n DESC, a1 ASC NULLS LAST))::INTEGER AS rank, a1, n
FROM c ORDER BY n DESC, a1 ASC NULLS LAST LIMIT 10"""

_POINTS = """, e AS (
  SELECT id, a1, CASE WHEN ex = 0 THEN 0.0::FLOAT ELSE ex END AS x, CASE WHEN ey = 0 THEN 0.0::FLOAT ELSE ey END AS y,
         CASE WHEN ez = 0 THEN 0.0::FLOAT ELSE ez END AS z
  FROM s WHERE ex IS NOT NULL AND ey IS NOT NULL AND ez IS NOT NULL
), st AS (
  SELECT id, a1, CASE WHEN sx = 0 THEN 0.0::FLOAT ELSE sx END AS x, CASE WHEN sy = 0 THEN 0.0::FLOAT ELSE sy END AS y,
         CASE WHEN sz = 0 THEN 0.0::FLOAT ELSE sz END AS z
  FROM s
), pc AS (
  SELECT st.id, st.a1, COUNT(e.id) AS k, list_sort(list(e.id) FILTER (WHERE e.id IS NOT NULL)) AS parents
  FROM st LEFT JOIN e ON e.x = st.x AND e.y = st.y AND e.z = st.z GROUP BY st.id, st.a1
)
"""

PARENT_COUNT_HISTOGRAM_SQL = SEGMENT_SET_SQL + _POINTS + """
SELECT 'daughter num:' || k AS label, COUNT(*)::BIGINT AS n FROM pc GROUP BY k"""

ROOTS_BY_GEOMETRY_SQL = SEGMENT_SET_SQL + _POINTS + "SELECT id, a1 FROM pc WHERE k = 0"

MULTI_PARENT_SEGMENTS_SQL = SEGMENT_SET_SQL + _POINTS + """
SELECT id, k::INTEGER AS n_parents, parents FROM pc WHERE k >= 2"""

TOPOLOGY_MISMATCH_SQL = SEGMENT_SET_SQL + _POINTS + """, r AS (
  SELECT DISTINCT s.id AS parent, d AS child FROM s, unnest([d1, d2, d3, d4]) AS t(d)
  WHERE d IS NOT NULL AND d <> 0 AND d <> s.id AND d IN (SELECT id FROM s)
), g AS (
  SELECT DISTINCT e.id AS parent, st.id AS child FROM st JOIN e ON e.x = st.x AND e.y = st.y AND e.z = st.z
  WHERE e.id <> st.id
)
SELECT parent, child, 'reference' AS source FROM (SELECT * FROM r EXCEPT SELECT * FROM g)
UNION ALL SELECT parent, child, 'geometry' AS source FROM (SELECT * FROM g EXCEPT SELECT * FROM r)"""

NETWORK_SUMMARY_SQL = SEGMENT_SET_SQL + _POINTS + f""", dang AS (
  SELECT s.id, COUNT(*) AS nd FROM s, unnest([d1, d2, d3, d4]) AS t(d)
  WHERE d IS NOT NULL AND d <> 0 AND d NOT IN (SELECT id FROM s) GROUP BY s.id
), base AS (
  SELECT s.a1, s.id, {_K4} AS k, pc.k AS np, COALESCE(dang.nd, 0) AS nd
  FROM s JOIN pc ON pc.id = s.id LEFT JOIN dang ON dang.id = s.id
), counts AS (
  SELECT a1, COUNT(*)::BIGINT AS n_segments, SUM((k = 0)::INT)::BIGINT AS n_leaves,
         SUM((k >= 2)::INT)::BIGINT AS n_branch, SUM((np = 0)::INT)::BIGINT AS n_roots,
         SUM(nd)::BIGINT AS n_dangling
  FROM base GROUP BY a1
), pts AS (
  SELECT a1, COUNT(*)::BIGINT AS n_end_points FROM (SELECT DISTINCT a1, x, y, z FROM e) GROUP BY a1
)
SELECT counts.*, COALESCE(pts.n_end_points, 0)::BIGINT AS n_end_points
FROM counts LEFT JOIN pts ON pts.a1 IS NOT DISTINCT FROM counts.a1"""

DAUGHTER_HISTOGRAM_CLEAN_SQL = SEGMENT_SET_SQL + CLEANED_CTE + f"""
SELECT 'daughter num:' || {_K4} AS label, COUNT(*)::BIGINT AS n FROM cleaned GROUP BY 1"""

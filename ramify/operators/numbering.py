"""Gap-free global numbering and the node-numbered network.

Numbering rows 1..N in key order is a global operation: ``row_number()`` over
an unpartitioned window runs in a single task. Instead rows are numbered in
two levels:

1. Each row gets a bucket that never decreases as the key grows. Bucket
   bounds come from approximate quantiles of the key (or, for text keys, a
   sample), computed once and embedded as literals, so every branch of the
   plan assigns the same bucket.
2. Rows are counted per bucket; a running sum over that small table (one row
   per bucket, bounded by the bucket count) gives each bucket's offset, which
   is broadcast.
3. ``row_number()`` within each bucket plus the offset is the global number.

Each bucket holds about N/B rows, so the work spreads over B tasks, and the
window buffers only one bucket at a time (spilling to disk when needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ramify.functions.points import complete, point_key, segment_length
from ramify.functions.text import float32_text
from ramify.operators.segments import SEGMENT_SET_SQL
from ramify.session import materialize, shuffle_partitions

_NUMERIC = ("byte", "short", "integer", "long", "float", "double", "decimal")


def default_buckets(df: DataFrame) -> int:
    """Four buckets per shuffle partition, at least 8 and at most 2048."""
    return max(8, min(2048, 4 * shuffle_partitions(df.sparkSession)))


def key_bounds(df: DataFrame, key: str, buckets: int | None = None) -> list:
    """Sorted distinct cut points that split ``key`` into about ``buckets`` equal parts.

    Numeric keys use ``approxQuantile`` (one pass, bounded memory); text keys
    use a seeded sample whose expected size is 64 rows per bucket.
    """
    buckets = buckets or default_buckets(df)
    if buckets <= 1:
        return []
    dtype = df.schema[key].dataType.typeName()
    if dtype.startswith(_NUMERIC):
        probs = [i / buckets for i in range(1, buckets)]
        cuts = df.approxQuantile(key, probs, 0.25 / buckets)
    else:
        total = df.count()
        if total == 0:
            return []
        fraction = min(1.0, 64.0 * buckets / total)
        sample = sorted(r[0] for r in df.select(key).where(F.col(key).isNotNull())
                        .sample(False, fraction, seed=20).collect())
        if not sample:
            return []
        cuts = [sample[min(len(sample) - 1, (i * len(sample)) // buckets)] for i in range(1, buckets)]
    out = []
    for c in cuts:
        if c is not None and (not out or c != out[-1]):
            out.append(c)
    return out


def bucket_of(col, bounds: list):
    """Bucket index of ``col``: the number of bounds <= value, as a balanced comparison tree."""
    c = F.col(col) if isinstance(col, str) else col

    def tree(lo: int, hi: int):
        # Buckets lo..hi; bucket i holds bounds[i-1] <= value < bounds[i].
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c < F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(bounds))


def gap_free_rank(df: DataFrame, key: str, bounds: list | None = None, name: str = "rank") -> DataFrame:
    """Add ``name``: 1..N in ascending ``key`` order, with no gaps, computed in parallel.

    Rows with equal keys get distinct consecutive numbers in no set order.
    ``bounds`` may come from a larger table with the same key distribution (for
    example the raw input), which avoids an extra pass over ``df``.
    """
    if bounds is None:
        bounds = key_bounds(df, key)
    keyed = df.withColumn("_bucket", bucket_of(key, bounds))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(key)
    ranked = keyed.withColumn("_pos", F.row_number().over(within))
    return ranked.join(F.broadcast(offsets), "_bucket").withColumn(
        name, (F.col("_offset") + F.col("_pos")).cast("bigint")
    ).drop("_bucket", "_offset", "_pos")


def id_ranks(segments: DataFrame, bounds: list | None = None) -> DataFrame:
    """(id, end_node): end_node = 1 + rank of id, so values run 2..N+1."""
    ranked = gap_free_rank(segments.select("id"), "id", bounds, name="_r")
    return ranked.select("id", (F.col("_r") + 1).alias("end_node"))


def number_end_nodes(segments: DataFrame, bounds: list | None = None) -> DataFrame:
    """(ex, ey, ez, node): each segment's end point numbered 2.. in id order, shared points not merged."""
    ranks = id_ranks(segments, bounds)
    return segments.select("id", "ex", "ey", "ez").join(ranks, "id").select(
        "ex", "ey", "ez", F.col("end_node").alias("node")
    )


def append_end_node(segments: DataFrame, bounds: list | None = None) -> DataFrame:
    """All columns plus end_node (1 + rank by id), ascending by id."""
    return segments.join(id_ranks(segments, bounds), "id").orderBy("id")


_KEY = ["px", "py", "pz"]


def attach_start_node(segments: DataFrame, end_nodes: DataFrame, root: int = 1) -> DataFrame:
    """All columns plus start_node: the largest node numbered at the start point, else ``root``.

    The end-node side is reduced to one row per point before the join, so a
    point shared by many segments never multiplies rows. Only ids and points
    are shuffled by point; the wide rows meet the result on their id, which is
    expected to be unique.
    """
    best = (
        end_nodes.where(complete("ex", "ey", "ez"))
        .select(*point_key(["ex", "ey", "ez"], _KEY), "node")
        .groupBy(*_KEY)
        .agg(F.max("node").alias("_best"))
    )
    keyed = segments.select("id", *point_key(["sx", "sy", "sz"], _KEY))
    found = keyed.join(best, _KEY).select("id", "_best")
    return segments.join(found, "id", "left").select(
        *segments.columns, F.coalesce("_best", F.lit(root).cast("bigint")).alias("start_node"))


def start_node_of(segments: DataFrame, ranks: DataFrame, root: int = 1) -> DataFrame:
    """(id, start_node) from narrow columns only.

    The largest end node at a point belongs to the largest id ending there,
    because end nodes grow with id. So the point join carries only ids, and
    the winning id is then looked up in ``ranks`` (id, end_node).
    """
    ends = segments.where(complete("ex", "ey", "ez")).select(F.col("id").alias("_pid"),
                                                             *point_key(["ex", "ey", "ez"], _KEY))
    best = ends.groupBy(*_KEY).agg(F.max("_pid").alias("_pid"))
    starts = segments.select("id", *point_key(["sx", "sy", "sz"], _KEY))
    parent = starts.join(best, _KEY, "left").select("id", "_pid")
    lookup = ranks.select(F.col("id").alias("_pid"), F.col("end_node").alias("_node"))
    return parent.join(lookup, "_pid", "left").select(
        "id", F.coalesce("_node", F.lit(root).cast("bigint")).alias("start_node")
    )


def number_segments(segments: DataFrame, bounds: list | None = None) -> DataFrame:
    """All columns plus start_node and end_node, unsorted.

    The wide rows are joined only by id, and the segment set is already
    partitioned by id, so the wide data is not shuffled here; the ranking and
    the point join run on (id) and (id, point) columns alone.
    """
    ranks = id_ranks(segments, bounds)
    starts = start_node_of(segments, ranks)
    return segments.join(starts, "id").join(ranks, "id")


def node_dictionary(segments: DataFrame, buckets: int | None = None) -> DataFrame:
    """Distinct end points labelled '@1', '@2', ... in character order of their text key.

    The key is the three coordinates in the shortest float32 spelling joined by
    tabs, so '10.0' sorts before '2.0'. -0.0 counts and prints as 0.0.
    """
    points = (
        segments.where(complete("ex", "ey", "ez"))
        .select(*point_key(["ex", "ey", "ez"], ["ex", "ey", "ez"]))
        .distinct()
    )
    # Spelling is the costly step and the bounds sample, the bucket counts and
    # the ranking all read the keys, so they are computed once and materialised.
    keyed = materialize(points.withColumn(
        "_key", F.concat_ws("\t", float32_text("ex"), float32_text("ey"), float32_text("ez"))
    ))
    bounds = key_bounds(keyed, "_key", buckets)
    ranked = gap_free_rank(keyed, "_key", bounds, name="_r")
    return ranked.select("ex", "ey", "ez", F.concat(F.lit("@"), F.col("_r").cast("string")).alias("label"))


def point_graph(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): the network as a graph in which every distinct point is one node.

    ``nodes`` has label, x, y and z, labelled as in :func:`node_dictionary` over start and end
    points together. ``edges`` has id, from_node, to_node and length, one row per segment;
    a point with a null coordinate is no node and has a null label.
    """
    ends = segments.select("ex", "ey", "ez").union(segments.select("sx", "sy", "sz"))
    nodes = materialize(node_dictionary(ends).select("label", F.col("ex").alias("x"), F.col("ey").alias("y"),
                                                     F.col("ez").alias("z")))
    edges = segments.select("id", segment_length().alias("length"), *point_key(["sx", "sy", "sz"], ["s1", "s2", "s3"]),
                            *point_key(["ex", "ey", "ez"], ["e1", "e2", "e3"]))
    for side, name in (("s", "from_node"), ("e", "to_node")):
        key = [f"{side}{i}" for i in (1, 2, 3)]
        edges = edges.join(nodes.toDF(name, *key), key, "left")
    return nodes, edges.select("id", "from_node", "to_node", "length")


# Reference SQL (DuckDB) over the segment set `s`.
NUMBERED_CTE = """, numbered AS (
  SELECT *, (row_number() OVER (ORDER BY id) + 1)::BIGINT AS end_node FROM s
), best AS (
  SELECT CASE WHEN ex = 0 THEN 0.0::FLOAT ELSE ex END AS x, CASE WHEN ey = 0 THEN 0.0::FLOAT ELSE ey END AS y,
         CASE WHEN ez = 0 THEN 0.0::FLOAT ELSE ez END AS z, MAX(end_node) AS node
  FROM numbered WHERE ex IS NOT NULL AND ey IS NOT NULL AND ez IS NOT NULL GROUP BY 1, 2, 3
), network AS (
  SELECT numbered.id, a1, ord, a3, a4, sx, sy, sz, ex, ey, ez, d1, d2, d3, d4, tail,
         COALESCE(best.node, 1)::BIGINT AS start_node, end_node
  FROM numbered LEFT JOIN best
    ON best.x = (CASE WHEN sx = 0 THEN 0.0::FLOAT ELSE sx END) AND best.y = (CASE WHEN sy = 0 THEN 0.0::FLOAT ELSE sy END)
   AND best.z = (CASE WHEN sz = 0 THEN 0.0::FLOAT ELSE sz END)
)
"""

NUMBER_END_NODES_SQL = SEGMENT_SET_SQL + NUMBERED_CTE + "SELECT ex, ey, ez, end_node AS node FROM numbered"

APPEND_END_NODE_SQL = SEGMENT_SET_SQL + NUMBERED_CTE + "SELECT * FROM numbered ORDER BY id"

ATTACH_START_NODE_SQL = SEGMENT_SET_SQL + NUMBERED_CTE + """
SELECT id, a1, ord, a3, a4, sx, sy, sz, ex, ey, ez, d1, d2, d3, d4, tail, start_node FROM network"""

NUMBER_NETWORK_SQL = SEGMENT_SET_SQL + NUMBERED_CTE + "SELECT * FROM network ORDER BY id"

NODE_DEGREES_SQL = SEGMENT_SET_SQL + NUMBERED_CTE + """, o AS (
  SELECT start_node AS node, COUNT(*)::BIGINT AS n_out FROM network GROUP BY 1
), i AS (SELECT end_node AS node, COUNT(*)::BIGINT AS n_in FROM network GROUP BY 1)
SELECT COALESCE(o.node, i.node) AS node, COALESCE(n_out, 0)::BIGINT AS n_out, COALESCE(n_in, 0)::BIGINT AS n_in
FROM o FULL JOIN i ON o.node = i.node"""

# Labels compare the points' text keys by character code. Coordinates here lie
# on a quarter-unit grid in plain-notation range, where DuckDB's float text is
# the same shortest spelling the job uses.
NODE_DICTIONARY_SQL = SEGMENT_SET_SQL + """, p AS (
  SELECT DISTINCT CASE WHEN ex = 0 THEN 0.0::FLOAT ELSE ex END AS ex, CASE WHEN ey = 0 THEN 0.0::FLOAT ELSE ey END AS ey,
         CASE WHEN ez = 0 THEN 0.0::FLOAT ELSE ez END AS ez
  FROM s WHERE ex IS NOT NULL AND ey IS NOT NULL AND ez IS NOT NULL
)
SELECT ex, ey, ez, '@' || row_number() OVER (ORDER BY
  (CAST(ex AS VARCHAR) || chr(9) || CAST(ey AS VARCHAR) || chr(9) || CAST(ez AS VARCHAR)) COLLATE C) AS label
FROM p"""

"""Deliveries and versions: re-sent files, corrections and the latest segment table.

Export files arrive out of order, are sometimes delivered twice, and later
correction files re-export segments with new values. These operators join
ingested lines with the file manifest (by file_id) and resolve versions.

"Latest wins" is a max over the arrival key (received_at, file_id, line_no),
computed as a grouped ``max(struct(...))``. A max is associative and
commutative, so it pre-aggregates on the map side (an id corrected many times
moves one partial row per partition) and gives the same answer however the
files are split into runs, which is what makes incremental merging safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ramify.functions.slots import slot_array
from ramify.operators.ingest import INGEST_EXPORT_SQL
from ramify.operators.joins import split_join
from ramify.schemas import SEGMENT_COLUMNS, VALUE_COLUMNS

ARRIVAL = ["received_at", "file_id", "line_no"]


def with_arrival(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """Prepared rows of listed files, with the file's received_at; unlisted files are dropped."""
    return prepared.join(manifest.select("file_id", "received_at"), "file_id")


def latest_versions(arrived: DataFrame) -> DataFrame:
    """One row per id: the row with the greatest (received_at, file_id, line_no).

    Input columns: received_at, file_id, line_no and the 16 segment columns.
    Output: id, received_at, file_id, line_no and the 15 value columns.
    """
    packed = F.struct(*[F.col(c) for c in ARRIVAL], *[F.col(c) for c in VALUE_COLUMNS])
    best = arrived.groupBy("id").agg(F.max(packed).alias("_v"))
    return best.select("id", *[F.col(f"_v.{c}").alias(c) for c in ARRIVAL + VALUE_COLUMNS])


def merge_export_updates(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """(id, file_id, line_no, 15 value columns): the latest version of every id."""
    latest = latest_versions(with_arrival(prepared, manifest))
    return latest.select("id", "file_id", "line_no", *VALUE_COLUMNS)


def merge_into(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current``, both with arrival columns and the ``run`` that merged each row.

    A row that is merged again keeps its first run.
    """
    cols = ["id", *ARRIVAL, *VALUE_COLUMNS, "run"]
    both = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    newest = F.struct(*ARRIVAL, *VALUE_COLUMNS, (-F.col("run")).alias("run"))
    best = both.groupBy("id").agg(F.max(newest).alias("_v"))
    return best.select("id", *[F.col(f"_v.{c}").alias(c) for c in ARRIVAL + VALUE_COLUMNS], (-F.col("_v.run")).alias("run"))


def segment_history(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """(id, valid_from, valid_to, 15 value columns): every version of each segment and when it was in force.

    Of an id's rows received at one time only the last counts. A version starts
    where any value differs from the row before, and ends where the next starts.
    """
    values = F.struct(*VALUE_COLUMNS)
    per_time = with_arrival(prepared, manifest).groupBy("id", "received_at").agg(
        F.max(F.struct("file_id", "line_no", values.alias("v"))).alias("_last"))
    in_order = Window.partitionBy("id").orderBy("received_at")
    before = F.lag("_v").over(in_order)
    starts = per_time.select("id", "received_at", F.col("_last.v").alias("_v")).withColumn(
        "_new", before.isNull() | ~F.col("_v").eqNullSafe(before)).where("_new")
    return starts.select("id", F.col("received_at").alias("valid_from"),
                         F.lead("received_at").over(in_order).alias("valid_to"), "_v.*")


def orphan_daughters_by_file(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """(file_id, path, n_references, daughters): references of each listed file that point at no delivered segment."""
    listed = prepared.join(manifest.select("file_id", "path"), "file_id")
    pairs = listed.select("file_id", "path", "id", F.explode(slot_array(4)).alias("daughter")).where(
        "daughter != 0").distinct()
    orphans = split_join(pairs, listed.select(F.col("id").alias("daughter")).distinct(), "daughter", "left_anti")
    return orphans.groupBy("file_id", "path").agg(
        F.count(F.lit(1)).alias("n_references"), F.sort_array(F.collect_set("daughter")).alias("daughters"))


def segment_version_history(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """(id, n_lines, n_versions, first_received, last_received) for ids with two or more versions.

    Versions are distinct tuples of the 15 value columns (ingest already reads
    -0 as 0). Rows are combined per version first, then per id; both steps
    pre-aggregate on the map side.
    """
    arrived = with_arrival(prepared, manifest)
    per_version = arrived.groupBy("id", *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    per_id = per_version.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
    return per_id.where(F.col("n_versions") >= 2)


def duplicate_deliveries(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """(path, n_deliveries, first_file_id, last_file_id, identical) for paths delivered twice or more.

    ``identical`` compares the deliveries' line sequences without collecting
    them: after removing copies, every (path, line_no, line) must occur in all
    n deliveries, and either every delivery has lines or none has.
    """
    order = F.struct("received_at", "file_id")
    paths = manifest.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    ).where(F.col("n_deliveries") >= 2)
    files = manifest.select("file_id", "path").join(paths.select("path"), "path", "left_semi")
    # Only lines of re-delivered files are compared, so restrict before removing copies.
    file_lines = lines.select("file_id", "line_no", "line").join(files, "file_id").distinct()
    per_line = file_lines.groupBy("path", "line_no", "line").agg(F.count(F.lit(1)).alias("_in"))
    coverage = per_line.groupBy("path").agg(F.min("_in").alias("_min_in"))
    with_lines = file_lines.select("path", "file_id").distinct().groupBy("path").agg(
        F.count(F.lit(1)).alias("_files_with_lines"))
    joined = paths.join(coverage, "path", "left").join(with_lines, "path", "left")
    identical = F.when(F.col("_files_with_lines").isNull(), F.lit(True)).otherwise(
        (F.col("_files_with_lines") == F.col("n_deliveries")) & (F.col("_min_in") == F.col("n_deliveries"))
    )
    return joined.select(
        "path",
        F.col("n_deliveries").cast("bigint").alias("n_deliveries"),
        F.col("_first.file_id").alias("first_file_id"),
        F.col("_last.file_id").alias("last_file_id"),
        identical.alias("identical"),
    )


def as_segments(latest: DataFrame) -> DataFrame:
    """The 16 segment columns of a latest-version table."""
    return latest.select(*SEGMENT_COLUMNS)


# Reference SQL (DuckDB): ingested rows of listed files, latest per id by arrival.

_ARRIVED = "WITH ing AS (" + INGEST_EXPORT_SQL + """
), arrived AS (
  SELECT ing.*, m.received_at FROM ing JOIN export_files m ON m.file_id = ing.file_id
)
"""

LATEST_CTE = _ARRIVED + """, latest AS (
  SELECT id, arg_max(struct_pack(file_id, line_no, a1, ord, a3, a4, sx, sy, sz, ex, ey, ez, d1, d2, d3, d4, tail),
                     struct_pack(received_at, file_id, line_no)) AS v
  FROM arrived GROUP BY id
), merged AS (
  SELECT id, v.file_id AS file_id, v.line_no AS line_no, v.a1 AS a1, v.ord AS ord, v.a3 AS a3, v.a4 AS a4,
         v.sx AS sx, v.sy AS sy, v.sz AS sz, v.ex AS ex, v.ey AS ey, v.ez AS ez, v.d1 AS d1, v.d2 AS d2,
         v.d3 AS d3, v.d4 AS d4, v.tail AS tail
  FROM latest
)
"""

MERGE_EXPORT_UPDATES_SQL = LATEST_CTE + "SELECT * FROM merged"

SEGMENT_VERSION_HISTORY_SQL = _ARRIVED + """
SELECT id, COUNT(*)::BIGINT AS n_lines,
       COUNT(DISTINCT (a1, ord, a3, a4, sx, sy, sz, ex, ey, ez, d1, d2, d3, d4, tail))::BIGINT AS n_versions,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM arrived GROUP BY id
HAVING COUNT(DISTINCT (a1, ord, a3, a4, sx, sy, sz, ex, ey, ez, d1, d2, d3, d4, tail)) >= 2"""

DUPLICATE_DELIVERIES_SQL = """
WITH p AS (
  SELECT path, COUNT(*) AS n, arg_min(file_id, (received_at, file_id)) AS first_file_id,
         arg_max(file_id, (received_at, file_id)) AS last_file_id
  FROM export_files GROUP BY path HAVING COUNT(*) >= 2
), seqs AS (
  SELECT m.path, m.file_id,
         COALESCE((SELECT list(DISTINCT (l.line_no, l.line) ORDER BY (l.line_no, l.line))
                   FROM seg_lines l WHERE l.file_id = m.file_id), []) AS seq
  FROM export_files m WHERE m.path IN (SELECT path FROM p)
)
SELECT p.path, p.n::BIGINT AS n_deliveries, first_file_id, last_file_id,
       (SELECT COUNT(DISTINCT seq) = 1 FROM seqs WHERE seqs.path = p.path) AS identical
FROM p"""

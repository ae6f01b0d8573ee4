"""The segment set: one trusted row per segment id.

Exports repeat rows and sometimes deliver two different versions of one id.
Every job that treats the table as a network starts from the *segment set*:
the distinct rows with a nonzero id, leaving out (and quarantining) every id
that has two or more distinct rows.

The set is computed with a single hash aggregation keyed by id. Per column it
keeps min and max, plus min and max of a per-row null mask; an id has exactly
one distinct row when, for every column, min equals max (null-safe, so -0.0
equals 0.0) and every row has the same columns null. The aggregation combines
copies on the map side before the shuffle, so an id repeated in a third of all
rows still moves only one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ramify.functions.text import positive_zero
from ramify.schemas import SEGMENT_COLUMNS, VALUE_COLUMNS


def _summarise_versions(segments: DataFrame) -> DataFrame:
    """Per id: row count, min and max of every value column, and min and max of a null mask.

    The mask has one bit per column that is null in the row, so all rows of an
    id have the same nulls exactly when its min and max masks are equal; with
    min equal to max (null-safe, -0.0 equal to 0.0) in every column, the id has
    a single distinct row. Every buffer is fixed-width, so Spark uses its hash
    aggregate with code generation and combines rows on the map side.
    """
    mask = None
    for i, c in enumerate(VALUE_COLUMNS):
        bit = F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
        mask = bit if mask is None else mask + bit
    aggs = [F.count(F.lit(1)).alias("_rows"), F.min(mask).alias("_mask_min"), F.max(mask).alias("_mask_max")]
    for c in VALUE_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    summary = segments.where(F.col("id") != 0).groupBy("id").agg(*aggs)
    single = F.col("_mask_min") == F.col("_mask_max")
    for c in VALUE_COLUMNS:
        single = single & F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}"))
    return summary.withColumn("_single", single)


def segment_set(segments: DataFrame) -> DataFrame:
    """Distinct rows with a nonzero id; ids with conflicting rows are left out.

    Returns the 16 segment columns, one row per id, values unchanged.
    """
    summary = _summarise_versions(segments)
    return summary.where("_single").select("id", *[F.col(f"_min_{c}").alias(c) for c in VALUE_COLUMNS])


def conflicting_ids(segments: DataFrame) -> DataFrame:
    """Quarantine: ids that have two or more distinct rows, with their row counts."""
    summary = _summarise_versions(segments)
    return summary.where(~F.col("_single")).select("id", F.col("_rows").alias("n_rows"))


def split_segment_set(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The segment set and its quarantine, from one shared aggregation."""
    summary = _summarise_versions(segments)
    kept = summary.where("_single").select("id", *[F.col(f"_min_{c}").alias(c) for c in VALUE_COLUMNS])
    quarantined = summary.where(~F.col("_single")).select("id", F.col("_rows").alias("n_rows"))
    return kept, quarantined


def duplicate_segment_ids(segments: DataFrame) -> DataFrame:
    """Ids (not 0) occurring in more than one row, with row and distinct-version counts.

    Versions compare as numbers (-0.0 equals 0.0) and null equals null. Copies
    are combined per version first (map-side partial aggregation), then per id.
    """
    versions = (
        segments.where(F.col("id") != 0)
        .select("id", *[positive_zero(c).alias(c) if c in _FLOATS else F.col(c) for c in VALUE_COLUMNS])
        .groupBy("id", *VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("id")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def sort_by_id(table: DataFrame) -> DataFrame:
    """Every row, ascending by numeric id; rows with equal ids come in no set order.

    Spark range-partitions on sampled bounds, then sorts locally. The random second
    key lets a bound fall between rows of one id, so a very common id fills several tasks.
    """
    return table.orderBy("id", F.rand(0))


_FLOATS = {"a1", "ord", "a3", "a4", "sx", "sy", "sz", "ex", "ey", "ez", "tail"}

# Reference SQL (DuckDB) for the segment set, used as a prefix by the other
# reference queries: distinct rows with id not 0, minus ids with conflicting rows.
# Float columns are compared as numbers, so -0.0 and 0.0 are one value.
SEGMENT_SET_SQL = """
WITH norm AS (
  SELECT id, a1, ord, a3, a4, sx, sy, sz, ex, ey, ez, d1, d2, d3, d4, tail,
         CASE WHEN a1 = 0 THEN 0.0::FLOAT ELSE a1 END AS n_a1, CASE WHEN ord = 0 THEN 0.0::FLOAT ELSE ord END AS n_ord,
         CASE WHEN a3 = 0 THEN 0.0::FLOAT ELSE a3 END AS n_a3, CASE WHEN a4 = 0 THEN 0.0::FLOAT ELSE a4 END AS n_a4,
         CASE WHEN sx = 0 THEN 0.0::FLOAT ELSE sx END AS n_sx, CASE WHEN sy = 0 THEN 0.0::FLOAT ELSE sy END AS n_sy,
         CASE WHEN sz = 0 THEN 0.0::FLOAT ELSE sz END AS n_sz, CASE WHEN ex = 0 THEN 0.0::FLOAT ELSE ex END AS n_ex,
         CASE WHEN ey = 0 THEN 0.0::FLOAT ELSE ey END AS n_ey, CASE WHEN ez = 0 THEN 0.0::FLOAT ELSE ez END AS n_ez,
         CASE WHEN tail = 0 THEN 0.0::FLOAT ELSE tail END AS n_tail
  FROM seg_prepared WHERE id <> 0
), versions AS (
  SELECT id, COUNT(*) AS nv FROM (
    SELECT DISTINCT id, n_a1, n_ord, n_a3, n_a4, n_sx, n_sy, n_sz, n_ex, n_ey, n_ez, d1, d2, d3, d4, n_tail FROM norm
  ) GROUP BY id
), s AS (
  SELECT id, ANY_VALUE(a1) AS a1, ANY_VALUE(ord) AS ord, ANY_VALUE(a3) AS a3, ANY_VALUE(a4) AS a4,
         ANY_VALUE(sx) AS sx, ANY_VALUE(sy) AS sy, ANY_VALUE(sz) AS sz, ANY_VALUE(ex) AS ex, ANY_VALUE(ey) AS ey,
         ANY_VALUE(ez) AS ez, ANY_VALUE(d1) AS d1, ANY_VALUE(d2) AS d2, ANY_VALUE(d3) AS d3, ANY_VALUE(d4) AS d4,
         ANY_VALUE(tail) AS tail
  FROM norm WHERE id IN (SELECT id FROM versions WHERE nv = 1) GROUP BY id
)
"""

# Reference SQL: ids with repeated rows and their distinct-version counts.
DUPLICATE_SEGMENT_IDS_SQL = """
WITH norm AS (
  SELECT id, CASE WHEN a1 = 0 THEN 0.0 ELSE a1 END a1, CASE WHEN ord = 0 THEN 0.0 ELSE ord END ord,
         CASE WHEN a3 = 0 THEN 0.0 ELSE a3 END a3, CASE WHEN a4 = 0 THEN 0.0 ELSE a4 END a4,
         CASE WHEN sx = 0 THEN 0.0 ELSE sx END sx, CASE WHEN sy = 0 THEN 0.0 ELSE sy END sy,
         CASE WHEN sz = 0 THEN 0.0 ELSE sz END sz, CASE WHEN ex = 0 THEN 0.0 ELSE ex END ex,
         CASE WHEN ey = 0 THEN 0.0 ELSE ey END ey, CASE WHEN ez = 0 THEN 0.0 ELSE ez END ez,
         d1, d2, d3, d4, CASE WHEN tail = 0 THEN 0.0 ELSE tail END tail
  FROM seg_prepared WHERE id <> 0
), v AS (
  SELECT id, a1, ord, a3, a4, sx, sy, sz, ex, ey, ez, d1, d2, d3, d4, tail, COUNT(*) AS n
  FROM norm GROUP BY ALL
)
SELECT id, SUM(n)::BIGINT AS n_rows, COUNT(*)::BIGINT AS n_versions FROM v GROUP BY id HAVING SUM(n) >= 2
"""

SORT_BY_ID_SQL = "SELECT * FROM seg_prepared ORDER BY id"

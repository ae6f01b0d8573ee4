"""Ingest of raw export lines: splitting, validation, trimming and typing.

An export line holds tab-separated fields c00..c24 (and sometimes extra
fields). Ingest checks the fields it reads, quarantines lines that fail with a
reason, drops summary rows with id 0, and types the rest into the 16-column
prepared layout. Every step is a row-local expression, so ingest is a single
narrow stage with no shuffle; only the manifest joins (by file_id) move data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ramify.functions.text import (
    float32_texts,
    float32_value,
    is_blank,
    is_decimal,
    is_whole,
    split_fields,
    trim_space,
    whole_value,
)
from ramify.schemas import (
    CHECKED_FIELDS,
    RAW_FIELD_COUNT,
    RAW_FIELD_OF_COLUMN,
    SEGMENT_COLUMNS,
    SLOT_COLUMNS,
    WHOLE_FIELDS,
)

# Raw positions kept by the prepared text layout, in order (field 24 goes last,
# after any extra fields).
TRIM_FIELDS = [0, 1, 2, 4, 5, 6, 7, 8, 10, 11, 12, 18, 19, 20, 21]
TAIL_FIELD = 24
REASONS = ["empty", "short", "bad_number", "fractional_id"]


def _field(i: int):
    return F.get(F.col("_f"), i)


def with_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``_f`` (the split fields), ``_t`` (the same fields trimmed) and ``n_fields``.

    The fields come out of a one-row generator (``inline``), which filters are
    never pushed below; without it the optimizer would substitute the split
    into every later field reference and split each line dozens of times.
    """
    fields = split_fields(column)
    bound = lines.select("*", F.inline(F.array(F.struct(
        fields.alias("_f"), F.transform(fields, lambda x: trim_space(x)).alias("_t")))))
    return bound.withColumn("n_fields", F.size("_f"))


def read_raw_export(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, n_fields, c00..c24, extra): positional text fields, unchanged.

    A field is null when the line is shorter; ``extra`` joins fields past the
    25th with tabs and is null when there are none.
    """
    f = with_fields(lines)
    extra = F.when(
        F.col("n_fields") > RAW_FIELD_COUNT,
        F.array_join(F.slice("_f", RAW_FIELD_COUNT + 1, F.col("n_fields") - RAW_FIELD_COUNT), "\t"),
    )
    cols = [_field(i).alias(f"c{i:02d}") for i in range(RAW_FIELD_COUNT)]
    return f.select("file_id", "line_no", F.col("n_fields").cast("int").alias("n_fields"), *cols,
                    extra.alias("extra"))


def _trimmed(i: int):
    return F.get(F.col("_t"), i)


def classify(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid line) and ``zero_id`` (valid with id 0).

    Reasons, first that applies: 'empty' (blank line), 'short' (under 25
    fields), 'bad_number' (a read field is not a decimal number),
    'fractional_id' (field 0 or 18-21 is not a whole number).
    """
    f = with_fields(lines)
    bad_number = None
    for i in CHECKED_FIELDS:
        term = ~is_decimal(_trimmed(i))
        bad_number = term if bad_number is None else bad_number | term
    not_whole = None
    for i in WHOLE_FIELDS:
        term = ~is_whole(_trimmed(i))
        not_whole = term if not_whole is None else not_whole | term
    reason = (
        F.when(is_blank("line"), F.lit("empty"))
        .when(F.col("n_fields") < RAW_FIELD_COUNT, F.lit("short"))
        .when(bad_number, F.lit("bad_number"))
        .when(not_whole, F.lit("fractional_id"))
    )
    return f.withColumn("reason", reason).withColumn(
        "zero_id", F.col("reason").isNull() & (whole_value(_trimmed(0)) == 0)
    )


def typed_segments(classified: DataFrame) -> DataFrame:
    """Typed prepared columns for classified rows (valid rows only)."""
    cols = []
    for c in SEGMENT_COLUMNS:
        src = _trimmed(RAW_FIELD_OF_COLUMN[c])
        if c == "id" or c in SLOT_COLUMNS:
            cols.append(whole_value(src).alias(c))
        else:
            cols.append(float32_value(src).alias(c))
    return cols


def ingest_export(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, 16 typed columns) for valid lines with a nonzero id; repeats kept."""
    c = classify(lines)
    valid = c.where(F.col("reason").isNull() & ~F.col("zero_id"))
    return valid.select("file_id", "line_no", *typed_segments(valid))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, line, reason) for every invalid line."""
    c = classify(lines)
    return c.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def split_ingest(lines: DataFrame, place: tuple[str, str] = ("file_id", "line_no")) -> tuple[DataFrame, DataFrame]:
    """The prepared rows and the quarantine from one shared classification.

    ``place`` names the columns that tell where a line comes from; both results keep them.
    """
    c = classify(lines)
    valid = c.where(F.col("reason").isNull() & ~F.col("zero_id")).select(
        *place, *typed_segments(c))
    bad = c.where(F.col("reason").isNotNull()).select(*place, "line", "reason")
    return valid, bad


def trim_export(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, prepared): the 16-field text layout of lines with >= 25 fields and a nonzero numeric id.

    Field text is unchanged (spaces and carriage returns included). Extra
    fields past the 25th go before field 24, which is always last.
    """
    f = with_fields(lines)
    id_text = _trimmed(0)
    keep = (F.col("n_fields") >= RAW_FIELD_COUNT) & is_decimal(id_text)
    kept = f.where(keep & (id_text.try_cast("double") != 0))
    extras = F.slice("_f", RAW_FIELD_COUNT + 1, F.greatest(F.col("n_fields") - RAW_FIELD_COUNT, F.lit(0)))
    parts = F.concat(F.array(*[_field(i) for i in TRIM_FIELDS]), extras, F.array(_field(TAIL_FIELD)))
    return kept.select("file_id", "line_no", F.array_join(parts, "\t").alias("prepared"))


def cast_to_float(trimmed: DataFrame, column: str = "prepared") -> tuple[DataFrame, DataFrame]:
    """Normalise every field to its shortest float32 spelling.

    Returns (normalized rows (file_id, line_no, normalized), quarantined rows
    (file_id, line_no, <column>, reason 'bad_number')). Any field count works.
    """
    f = trimmed.select("*", F.inline(F.array(F.struct(
        F.transform(split_fields(column), lambda x: trim_space(x)).alias("_f")))))
    bad = F.exists("_f", lambda x: ~is_decimal(x))
    ok = f.where(~bad).select(
        "file_id", "line_no",
        F.array_join(float32_texts(F.transform("_f", lambda x: x.try_cast("float"))), "\t").alias("normalized"),
    )
    quarantine = f.where(bad).select("file_id", "line_no", column, F.lit("bad_number").alias("reason"))
    return ok, quarantine


def folder_of(path_col) -> F.Column:
    """The path component just before the file name, as exact text; null for a path without a folder."""
    return F.try_element_at(F.split(path_col, "/"), F.lit(-2))


def tag_by_folder(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """(file_id, line_no, folder) for lines of files listed in the manifest."""
    files = manifest.select("file_id", folder_of(F.col("path")).alias("folder"))
    return lines.select("file_id", "line_no").join(files, "file_id").select("file_id", "line_no", "folder")


def file_audit(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file (in the manifest or in the lines): declared vs received lines and counts per outcome.

    Lines are classified and counted per file with one partial aggregation;
    the small per-file result is then full-joined with the manifest.
    """
    c = classify(lines)
    outcome = F.coalesce(F.col("reason"), F.when(F.col("zero_id"), F.lit("zero_id")).otherwise(F.lit("segment")))
    counts = c.select("file_id", outcome.alias("_o")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.sum(F.when(F.col("_o") == r, 1).otherwise(0)).cast("bigint").alias(f"n_{r}")
          for r in ["empty", "short", "bad_number", "fractional_id", "zero_id"]],
        F.sum(F.when(F.col("_o") == "segment", 1).otherwise(0)).cast("bigint").alias("n_segments"),
    )
    files = manifest.select("file_id", "path", "declared_lines")
    joined = files.join(counts, "file_id", "full")
    zero = F.lit(0).cast("bigint")
    names = ["n_lines", "n_empty", "n_short", "n_bad_number", "n_fractional_id", "n_zero_id", "n_segments"]
    return joined.select(
        "file_id", "path", "declared_lines",
        *[F.coalesce(F.col(n), zero).alias(n) for n in names],
        (F.col("declared_lines").isNotNull() & (F.col("declared_lines") != F.coalesce(F.col("n_lines"), zero)))
        .alias("count_mismatch"),
    )


# Reference SQL (DuckDB) over seg_lines / export_files.
_WS = "' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)"
_NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

READ_RAW_EXPORT_SQL = """
WITH f AS (SELECT file_id, line_no, string_split(line, chr(9)) AS f FROM seg_lines)
SELECT file_id, line_no, len(f)::INTEGER AS n_fields, """ + ", ".join(
    f"f[{i + 1}] AS c{i:02d}" for i in range(25)) + """,
       CASE WHEN len(f) > 25 THEN array_to_string(f[26:], chr(9)) END AS extra
FROM f"""

TAG_BY_FOLDER_SQL = """
SELECT l.file_id, l.line_no, string_split(m.path, '/')[-2] AS folder
FROM seg_lines l JOIN export_files m ON m.file_id = l.file_id"""

TRIM_EXPORT_SQL = f"""
WITH f AS (SELECT file_id, line_no, string_split(line, chr(9)) AS f FROM seg_lines)
SELECT file_id, line_no,
       array_to_string(f[1:3] || f[5:9] || f[11:13] || f[19:22] || f[26:] || [f[25]], chr(9)) AS prepared
FROM f
WHERE len(f) >= 25 AND regexp_full_match(trim(f[1], {_WS}), {_NUM})
  AND TRY_CAST(trim(f[1], {_WS}) AS DOUBLE) <> 0"""

# Per line: split fields, trimmed fields and the validity class.
CLASSIFIED_CTE = f"""
WITH f AS (
  SELECT file_id, line_no, line, string_split(line, chr(9)) AS raw,
         list_transform(string_split(line, chr(9)), lambda x: trim(x, {_WS})) AS t
  FROM seg_lines
), c AS (
  SELECT *,
    CASE
      WHEN trim(line, {_WS}) = '' THEN 'empty'
      WHEN len(raw) < 25 THEN 'short'
      WHEN NOT list_bool_and(list_transform([1, 2, 3, 5, 6, 7, 8, 9, 11, 12, 13, 19, 20, 21, 22, 25],
                                            lambda i: regexp_full_match(t[i], {_NUM}))) THEN 'bad_number'
      WHEN NOT list_bool_and(list_transform([1, 19, 20, 21, 22],
                                            lambda i: TRY_CAST(t[i] AS DECIMAL(38, 18)) IS NOT NULL
                                                 AND TRY_CAST(t[i] AS DECIMAL(38, 18)) = floor(TRY_CAST(t[i] AS DECIMAL(38, 18)))
                                                 AND TRY_CAST(t[i] AS DOUBLE) = floor(TRY_CAST(t[i] AS DOUBLE)))) THEN 'fractional_id'
    END AS reason
  FROM f
), v AS (
  SELECT *, reason IS NULL AND TRY_CAST(t[1] AS DECIMAL(38, 18)) = 0 AS zero_id FROM c
)
"""

_Z = "CASE WHEN x = 0 THEN 0.0::FLOAT ELSE x END"


def _typed(i: int, whole: bool) -> str:
    if whole:
        return f"CAST(CAST(t[{i + 1}] AS DECIMAL(38, 18)) AS BIGINT)"
    return _Z.replace("x", f"CAST(t[{i + 1}] AS FLOAT)")


_TYPED = ", ".join(
    f"{_typed(pos, name in ('id', 'd1', 'd2', 'd3', 'd4'))} AS {name}"
    for name, pos in [("id", 0), ("a1", 1), ("ord", 2), ("a3", 4), ("a4", 5), ("sx", 6), ("sy", 7), ("sz", 8),
                      ("ex", 10), ("ey", 11), ("ez", 12), ("d1", 18), ("d2", 19), ("d3", 20), ("d4", 21),
                      ("tail", 24)])

INGEST_EXPORT_SQL = CLASSIFIED_CTE + f"""
SELECT file_id, line_no, {_TYPED} FROM v WHERE reason IS NULL AND NOT zero_id"""

QUARANTINED_LINES_SQL = CLASSIFIED_CTE + """
SELECT file_id, line_no, line, reason FROM v WHERE reason IS NOT NULL"""

FILE_AUDIT_SQL = CLASSIFIED_CTE + """, o AS (
  SELECT file_id, COALESCE(reason, CASE WHEN zero_id THEN 'zero_id' ELSE 'segment' END) AS o FROM v
), per AS (
  SELECT file_id, COUNT(*) AS n_lines, SUM((o = 'empty')::INT) AS n_empty, SUM((o = 'short')::INT) AS n_short,
         SUM((o = 'bad_number')::INT) AS n_bad_number, SUM((o = 'fractional_id')::INT) AS n_fractional_id,
         SUM((o = 'zero_id')::INT) AS n_zero_id, SUM((o = 'segment')::INT) AS n_segments
  FROM o GROUP BY file_id
)
SELECT COALESCE(m.file_id, per.file_id) AS file_id, m.path, m.declared_lines,
       COALESCE(n_lines, 0)::BIGINT AS n_lines, COALESCE(n_empty, 0)::BIGINT AS n_empty,
       COALESCE(n_short, 0)::BIGINT AS n_short, COALESCE(n_bad_number, 0)::BIGINT AS n_bad_number,
       COALESCE(n_fractional_id, 0)::BIGINT AS n_fractional_id, COALESCE(n_zero_id, 0)::BIGINT AS n_zero_id,
       COALESCE(n_segments, 0)::BIGINT AS n_segments,
       (m.declared_lines IS NOT NULL AND m.declared_lines <> COALESCE(n_lines, 0)) AS count_mismatch
FROM export_files m FULL JOIN per ON per.file_id = m.file_id"""

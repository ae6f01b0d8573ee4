"""Daughter references: exploding, validating, packing and repairing slots.

A segment lists up to four daughter ids in d1..d4; 0 (or null) is an empty
slot. References can dangle (name no segment), repeat, point at the segment
itself, or leave gaps. These operators turn slots into (id, daughter) pairs,
keep the pairs whose daughter exists, and pack them back into slots.

Validation is a semi-join of the pairs against the segment ids. Only these two
narrow sides are shuffled, in a way that lets adaptive execution divide the
partition of a daughter that very many segments name, and turn the join into a
broadcast when the id side is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ramify.functions.slots import padded, slot, slot_array
from ramify.operators.joins import split_join
from ramify.operators.segments import SEGMENT_SET_SQL
from ramify.schemas import SEGMENT_COLUMNS, SLOT_COLUMNS


def daughter_slots(segments: DataFrame, slots: int = 3) -> DataFrame:
    """The id and the first ``slots`` daughter slots, nulls as 0."""
    return segments.select("id", *[slot(c).alias(c) for c in SLOT_COLUMNS[:slots]])


def explode_slots(segments: DataFrame, slots: int = 4) -> DataFrame:
    """One (id, slot, daughter) row per nonzero value in the first ``slots`` slots; slot is 1-based."""
    return (
        segments.select("id", F.posexplode(slot_array(slots)).alias("pos", "daughter"))
        .where(F.col("daughter") != 0)
        .select("id", (F.col("pos") + 1).cast("int").alias("slot"), "daughter")
    )


def explode_daughters(segments: DataFrame, slots: int = 3) -> DataFrame:
    """One (id, daughter) pair per nonzero slot value; repeats and self references kept."""
    return explode_slots(segments, slots).select("id", "daughter")


def _ids_as(segments: DataFrame, name: str) -> DataFrame:
    return segments.select(F.col("id").alias(name))


def valid_edges(segments: DataFrame, slots: int = 3) -> DataFrame:
    """Pairs whose daughter is a segment id, plus one (id, 0) marker per segment."""
    pairs = explode_daughters(segments, slots)
    kept = split_join(pairs, _ids_as(segments, "daughter"), "daughter", "left_semi").select("id", "daughter")
    markers = segments.select("id", F.lit(0).cast("bigint").alias("daughter"))
    return kept.unionByName(markers)


def valid_edges_narrow(slot_rows: DataFrame) -> DataFrame:
    """:func:`valid_edges` on the narrow (id, d1, d2, d3) layout."""
    width = len([c for c in slot_rows.columns if c in SLOT_COLUMNS])
    return valid_edges(slot_rows, slots=width)


def _refuse(bad: Column, message: str) -> Column:
    """A filter that keeps every row and stops the job with ``message`` and the id at a ``bad`` one."""
    stop = F.raise_error(F.concat(F.lit(f"{message}: "), F.col("id").cast("string"))).cast("boolean")
    return F.when(bad, stop).otherwise(True)


def pack_daughters(edges: DataFrame, width: int = 4, on_overflow: str = "drop") -> DataFrame:
    """Pack (id, daughter) rows, markers included, into ``width`` sorted zero-padded slots.

    An id with more than ``width`` rows is dropped, or stops the job when
    ``on_overflow`` is "error". Group sizes are counted
    first with a map-side-combined aggregation, so only ids that fit are ever
    collected, and each collected list holds at most ``width`` values.
    """
    if on_overflow not in ("drop", "error"):
        raise ValueError("on_overflow must be 'drop' or 'error'")
    sizes = edges.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    if on_overflow == "error":
        sizes = sizes.where(_refuse(F.col("_n") > width, "more daughters than slots for id"))
    fits = sizes.where(F.col("_n") <= width).select("id")
    kept = edges.join(fits, "id", "left_semi")
    packed = kept.groupBy("id").agg(
        F.array_sort(F.filter(F.collect_list("daughter"), lambda d: d != 0)).alias("_kids")
    )
    return packed.select("id", *padded(F.col("_kids"), width))


def _one_row_per_id(rows: DataFrame) -> DataFrame:
    """``rows``, unless an id occurs twice; the sort by id also serves a join on it."""
    counted = rows.withColumn("_n", F.count("id").over(Window.partitionBy("id")))
    return counted.where(_refuse(F.col("_n") > 1, "more than one row for id")).drop("_n")


def replace_daughters(segments: DataFrame, packed: DataFrame) -> DataFrame:
    """Full outer join on id: slots from ``packed``, every other column from ``segments``.

    The result has one row per id, so an id that either side gives twice stops the job.
    """
    others = [c for c in segments.columns if c not in SLOT_COLUMNS]
    left = _one_row_per_id(segments.select(*others))
    right = _one_row_per_id(packed.select("id", *SLOT_COLUMNS))
    joined = left.join(right, "id", "full")
    return joined.select(*[c for c in SEGMENT_COLUMNS if c in joined.columns],
                         *[c for c in joined.columns if c not in SEGMENT_COLUMNS])


def clean_daughters(segments: DataFrame, slots: int = 3, known: DataFrame | None = None) -> DataFrame:
    """Keep only daughters that are segment ids, sorted ascending and padded into d1..d4.

    Only the first ``slots`` slots are read, so with the default 3 a valid
    daughter in slot 4 is lost; pass ``slots=4`` to keep it. Repeats and
    self references are kept. Every other column is unchanged. ``known`` holds the
    valid ids if ``segments`` is only a part of the network.
    """
    pairs = explode_daughters(segments, slots)
    kept = split_join(pairs, _ids_as(segments if known is None else known, "daughter"), "daughter", "left_semi")
    packed = kept.groupBy("id").agg(F.array_sort(F.collect_list("daughter")).alias("_kids"))
    others = [c for c in segments.columns if c not in SLOT_COLUMNS]
    joined = segments.select(*others).join(packed, "id", "left")
    return joined.select(*_ordered(others, padded(F.col("_kids"), 4)))


def _ordered(others, slot_cols):
    by_name = {c: F.col(c) for c in others}
    by_name.update({c: sc for c, sc in zip(SLOT_COLUMNS, slot_cols)})
    names = [c for c in SEGMENT_COLUMNS if c in by_name] + [c for c in others if c not in SEGMENT_COLUMNS]
    return [by_name[c] for c in names]


def dangling_references(segments: DataFrame) -> DataFrame:
    """Every (id, slot, daughter) whose nonzero daughter is not a segment id."""
    return split_join(explode_slots(segments, 4), _ids_as(segments, "daughter"), "daughter", "left_anti").select(
        "id", "slot", "daughter"
    )


def reference_anomalies(segments: DataFrame) -> DataFrame:
    """Segments with self references, repeated values, gaps or dangling slots.

    The first three flags are row-local expressions over the four slots; the
    dangling count is an anti-join aggregated per id and joined back by id.
    """
    s = [slot(c) for c in SLOT_COLUMNS]
    self_ref = (s[0] == F.col("id")) | (s[1] == F.col("id")) | (s[2] == F.col("id")) | (s[3] == F.col("id"))
    repeated = None
    for i in range(4):
        for j in range(i + 1, 4):
            term = (s[i] != 0) & (s[i] == s[j])
            repeated = term if repeated is None else repeated | term
    gap = None
    for i in range(4):
        for j in range(i + 1, 4):
            term = (s[i] == 0) & (s[j] != 0)
            gap = term if gap is None else gap | term
    dangling = dangling_references(segments).groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("_nd"))
    flagged = segments.select("id", self_ref.alias("self_ref"), repeated.alias("repeated"), gap.alias("gap"))
    out = flagged.join(dangling, "id", "left").select(
        "id", "self_ref", "repeated", "gap", F.coalesce(F.col("_nd"), F.lit(0)).alias("n_dangling")
    )
    return out.where(F.col("self_ref") | F.col("repeated") | F.col("gap") | (F.col("n_dangling") > 0))


def daughter_links(segments: DataFrame, include_self: bool = False) -> DataFrame:
    """Distinct directed links (src, dst) from a segment to each daughter that is a segment id.

    All four slots are read. Self references are links only when ``include_self``.
    """
    pairs = explode_slots(segments, 4).select(F.col("id").alias("src"), F.col("daughter").alias("dst"))
    if not include_self:
        pairs = pairs.where(F.col("src") != F.col("dst"))
    return split_join(pairs, _ids_as(segments, "dst"), "dst", "left_semi").select("src", "dst").distinct()


# Reference SQL (DuckDB) over the segment set `s`; null slots read as 0.
_SLOTS = """, sl AS (
  SELECT id, COALESCE(d1, 0) AS d1, COALESCE(d2, 0) AS d2, COALESCE(d3, 0) AS d3, COALESCE(d4, 0) AS d4 FROM s
), refs AS (
  SELECT id, k AS slot, [d1, d2, d3, d4][k] AS daughter FROM sl, range(1, 5) AS t(k)
  WHERE [d1, d2, d3, d4][k] <> 0
)
"""

DAUGHTER_SLOTS_SQL = SEGMENT_SET_SQL + _SLOTS + "SELECT id, d1, d2, d3 FROM sl"

EXPLODE_DAUGHTERS_SQL = SEGMENT_SET_SQL + _SLOTS + "SELECT id, daughter FROM refs WHERE slot <= 3"

VALID_EDGES_SQL = SEGMENT_SET_SQL + _SLOTS + """
SELECT id, daughter FROM refs WHERE slot <= 3 AND daughter IN (SELECT id FROM s)
UNION ALL SELECT id, 0::BIGINT AS daughter FROM s"""

PACK_DAUGHTERS_SQL = SEGMENT_SET_SQL + _SLOTS + """, edges AS (
  SELECT id, daughter FROM refs WHERE daughter IN (SELECT id FROM s)
  UNION ALL SELECT id, 0::BIGINT FROM s
), g AS (
  SELECT id, COUNT(*) AS n, list_sort(list(daughter) FILTER (WHERE daughter <> 0)) AS kids FROM edges GROUP BY id
)
SELECT id, COALESCE(kids[1], 0)::BIGINT AS d1, COALESCE(kids[2], 0)::BIGINT AS d2,
       COALESCE(kids[3], 0)::BIGINT AS d3, COALESCE(kids[4], 0)::BIGINT AS d4
FROM g WHERE n <= 4"""

DANGLING_REFERENCES_SQL = SEGMENT_SET_SQL + _SLOTS + """
SELECT id, slot::INTEGER AS slot, daughter FROM refs WHERE daughter NOT IN (SELECT id FROM s)"""

REFERENCE_ANOMALIES_SQL = SEGMENT_SET_SQL + _SLOTS + """, dn AS (
  SELECT id, COUNT(*) AS nd FROM refs WHERE daughter NOT IN (SELECT id FROM s) GROUP BY id
), f AS (
  SELECT sl.id,
         (d1 = sl.id OR d2 = sl.id OR d3 = sl.id OR d4 = sl.id) AS self_ref,
         ((d1 <> 0 AND (d1 = d2 OR d1 = d3 OR d1 = d4)) OR (d2 <> 0 AND (d2 = d3 OR d2 = d4))
           OR (d3 <> 0 AND d3 = d4)) AS repeated,
         ((d1 = 0 AND (d2 <> 0 OR d3 <> 0 OR d4 <> 0)) OR (d2 = 0 AND (d3 <> 0 OR d4 <> 0))
           OR (d3 = 0 AND d4 <> 0)) AS gap,
         COALESCE(dn.nd, 0)::INTEGER AS n_dangling
  FROM sl LEFT JOIN dn ON dn.id = sl.id
)
SELECT * FROM f WHERE self_ref OR repeated OR gap OR n_dangling > 0"""

# Cleaned daughters with the default three slots, as a CTE `cleaned` of the 16 columns.
CLEANED_CTE = _SLOTS + """, kids AS (
  SELECT id, list_sort(list(daughter)) AS k FROM refs WHERE slot <= 3 AND daughter IN (SELECT id FROM s) GROUP BY id
), cleaned AS (
  SELECT s.id, a1, ord, a3, a4, sx, sy, sz, ex, ey, ez,
         COALESCE(k[1], 0)::BIGINT AS d1, COALESCE(k[2], 0)::BIGINT AS d2, COALESCE(k[3], 0)::BIGINT AS d3,
         COALESCE(k[4], 0)::BIGINT AS d4, tail
  FROM s LEFT JOIN kids ON kids.id = s.id
)
"""

CLEAN_NETWORK_SQL = SEGMENT_SET_SQL + CLEANED_CTE + "SELECT * FROM cleaned ORDER BY id"

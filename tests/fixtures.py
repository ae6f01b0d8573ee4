"""Small hand-written networks with known answers."""

from pyspark.sql import types as T

from ramify.schemas import SEGMENT_SCHEMA

# The eight-segment network: two roots (1, 12), two dangling references
# (98, 99), a three-way branch (2), a daughter in slot 4 (3 -> 7) and an id
# (10) that sorts differently as text.
TINY = [
    # id, a1, ord, a3, a4, sx, sy, sz, ex, ey, ez, d1, d2, d3, d4, tail
    (10, 1, 1, 0.5, 8, 2, 1, 0, 10, 0, 0, 0, 0, 0, 0, 110),
    (2, 1, 2, 1.5, 2, 1, 0, 0, 2, 1, 0, 10, 4, 5, 0, 102),
    (1, 1, 3, 2.5, 1, 0, 0, 0, 1, 0, 0, 2, 99, 3, 0, 101),
    (12, 2, 1, 0.5, 1, 5, 5, 5, 6, 5, 5, 0, 0, 0, 0, 112),
    (3, 1, 2, 1.5, 2, 1, 0, 0, 2, -1, 0, 0, 0, 0, 7, 103),
    (7, 1, 1, 0.5, 2, 2, -1, 0, 3, -2, 0, 0, 0, 0, 0, 107),
    (5, 1, 1, 0.5, 1, 2, 1, 0, 3, 1, 0.5, 98, 0, 0, 0, 105),
    (4, 1, 1, 0.5, 2, 2, 1, 0, 3, 2, 0, 0, 0, 0, 0, 104),
]


def typed(rows):
    kinds = [int if f.dataType == T.LongType() else float for f in SEGMENT_SCHEMA.fields]
    return [tuple(None if v is None else kind(v) for v, kind in zip(r, kinds)) for r in rows]


def frame(spark, rows=TINY):
    return spark.createDataFrame(typed(rows), SEGMENT_SCHEMA)

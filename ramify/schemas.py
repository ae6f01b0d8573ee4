"""Column names and Spark types of the segment tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a prepared segment row, in file order.
SEGMENT_COLUMNS = [
    "id", "a1", "ord", "a3", "a4",
    "sx", "sy", "sz", "ex", "ey", "ez",
    "d1", "d2", "d3", "d4", "tail",
]
SLOT_COLUMNS = ["d1", "d2", "d3", "d4"]
START_COLUMNS = ["sx", "sy", "sz"]
END_COLUMNS = ["ex", "ey", "ez"]
FLOAT_COLUMNS = ["a1", "ord", "a3", "a4", "sx", "sy", "sz", "ex", "ey", "ez", "tail"]
# Every column but the id: what makes one version of a segment.
VALUE_COLUMNS = [c for c in SEGMENT_COLUMNS if c != "id"]

# Positions (0-based) of the raw export fields that become the prepared columns.
RAW_FIELD_OF_COLUMN = {
    "id": 0, "a1": 1, "ord": 2, "a3": 4, "a4": 5,
    "sx": 6, "sy": 7, "sz": 8, "ex": 10, "ey": 11, "ez": 12,
    "d1": 18, "d2": 19, "d3": 20, "d4": 21, "tail": 24,
}
RAW_FIELD_COUNT = 25
# Raw fields that must hold whole numbers: the id and the four daughter slots.
WHOLE_FIELDS = [0, 18, 19, 20, 21]
# Raw fields that are read and therefore validated.
CHECKED_FIELDS = sorted(RAW_FIELD_OF_COLUMN.values())

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "id" or c in SLOT_COLUMNS else T.FloatType())
        for c in SEGMENT_COLUMNS
    ]
)

POINT_SCHEMA = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("x", T.FloatType()),
        T.StructField("y", T.FloatType()),
        T.StructField("z", T.FloatType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_lines", T.LongType()),
    ]
)

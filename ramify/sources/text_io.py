"""Tab-separated text in and out, and numbered output snapshots.

Outputs are written as numbered snapshots under a target folder
(``<folder>/v000001``, ``v000002``, ...). A new run writes the next number and
readers take the newest complete one (it has Spark's ``_SUCCESS`` marker), so
replacing output never deletes anything and a failed run leaves the previous
snapshot in place. Removing old snapshots is left to the storage's retention
rules.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ramify.functions.text import float32_text, is_decimal, is_whole, split_fields, whole_value
from ramify.operators.ingest import folder_of
from ramify.schemas import SEGMENT_COLUMNS, SEGMENT_SCHEMA
from ramify.session import materialize

#: Folders that are renamed at the same time; each waits for the file system.
RENAMES_AT_ONCE = 8

_SNAPSHOT = re.compile(r"^v(\d{6})(?:-[0-9a-f]+)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _snapshots(spark: SparkSession, folder: str) -> list[tuple[int, str, bool]]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _SNAPSHOT.match(name)
        if st.isDirectory() and m:
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), st.getPath().toString(), done))
    return sorted(out)


def new_snapshot_path(spark: SparkSession, folder: str) -> str:
    """A fresh snapshot folder under ``folder``, numbered after every existing one."""
    existing = _snapshots(spark, folder)
    number = existing[-1][0] + 1 if existing else 1
    return f"{folder.rstrip('/')}/v{number:06d}-{uuid.uuid4().hex[:8]}"


def latest_snapshot_path(spark: SparkSession, folder: str) -> str | None:
    """The newest complete snapshot under ``folder``, or None."""
    done = [path for _, path, ok in _snapshots(spark, folder) if ok]
    return done[-1] if done else None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker of a snapshot made of several sub-folders."""
    fs, p = _fs(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"), False).close()


def segment_line(df: DataFrame, columns: list[str] | None = None) -> F.Column:
    """One tab-separated line per row: integers plain, floats in shortest float32 spelling, null empty."""
    columns = columns or SEGMENT_COLUMNS
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    parts = []
    for c in columns:
        text = float32_text(c) if types[c] in ("float", "double") else F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws("\t", *parts)


def segment_lines(segments: DataFrame) -> DataFrame:
    """(line) for every row of a 16-column segment table."""
    return segments.select(segment_line(segments).alias("line"))


def table_lines(df: DataFrame) -> DataFrame:
    """(line) for every row of any table: floats in shortest float32 spelling, integers and
    text as they are, lists joined by tabs, nulls as empty fields. Row order is kept."""
    parts = []
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        if kind in ("float", "double"):
            text = float32_text(f.name)
        elif kind == "array":
            text = F.array_join(F.transform(F.col(f.name), lambda x: x.cast("string")), "\t")
        else:
            text = F.col(f.name).cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return df.select(F.concat_ws("\t", *parts).alias("line"))


def write_table_text(df: DataFrame, folder: str) -> str:
    """Write any table as headerless tab-separated text (a new snapshot); sorted input stays sorted."""
    return write_lines(table_lines(df), folder)


def write_table(df: DataFrame, folder: str) -> str:
    """Write a table as parquet (a new snapshot); returns the snapshot path."""
    path = new_snapshot_path(df.sparkSession, folder)
    df.write.parquet(path)
    return path


def write_lines(lines: DataFrame, folder: str, column: str = "line") -> str:
    """Write one text column as a new snapshot of ``folder``; returns the snapshot path."""
    path = new_snapshot_path(lines.sparkSession, folder)
    lines.select(column).write.text(path)
    return path


def write_segments_tsv(segments: DataFrame, folder: str) -> str:
    """Write the segment table as headerless tab-separated text (a new snapshot)."""
    return write_lines(segment_lines(segments), folder)


def sorted_shards(segments: DataFrame, n: int = 8) -> DataFrame:
    """(shard, id, line): ``n`` id ranges, each sorted by id.

    ``repartitionByRange`` samples id bounds so the ranges hold similar row
    counts; partition i holds only ids below those of partition i+1, and a
    local sort orders each one.
    """
    ranged = segments.repartitionByRange(n, "id").sortWithinPartitions("id")
    return ranged.select(F.spark_partition_id().alias("shard"), "id", segment_line(segments).alias("line"))


def write_sorted_shards(segments: DataFrame, folder: str, n: int = 8) -> str:
    """Write ``n`` part files whose names sort in shard order and whose ids ascend across files."""
    path = new_snapshot_path(segments.sparkSession, folder)
    sorted_shards(segments, n).select("line").write.text(path)
    return path


def network_folder(a1) -> F.Column:
    """'net_' and a1 as a seven-digit zero-padded integer (fraction cut off), or 'net_null'."""
    c = F.col(a1) if isinstance(a1, str) else a1
    return F.when(c.isNull(), F.lit("net_null")).otherwise(F.format_string("net_%07d", c.cast("bigint")))


def network_by_folder(network: DataFrame) -> DataFrame:
    """(folder, id, line): each built-network row as one tab-separated line of its 18 columns."""
    cols = SEGMENT_COLUMNS + ["start_node", "end_node"]
    return network.select(network_folder("a1").alias("folder"), "id", segment_line(network, cols).alias("line"))


def write_network_by_folder(network: DataFrame, folder: str) -> str:
    """Write one text folder per network (``net_0000007``) as a new snapshot; returns the snapshot path.

    Spark's partitioned writer names folders ``folder=net_0000007``, so it writes
    to a staging folder from which each network's folder is renamed into place.
    Every task moves its own files out of its scratch folder: nobody reads the staging
    folder before the marker is there, so the files need not appear all at once. The
    renames, one per network, run side by side.
    """
    spark = network.sparkSession
    path = new_snapshot_path(spark, folder)
    staging = f"{path}/_staging"
    network_by_folder(network).select("folder", "line").write.partitionBy("folder").option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2").text(staging)
    fs, staged = _fs(spark, staging)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(source) -> None:
        name = source.getName()
        if name.startswith("folder=") and not fs.rename(source, hadoop_path(path, name.removeprefix("folder="))):
            raise OSError(f"cannot move {name} to {path}")

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        for _ in pool.map(move, (status.getPath() for status in fs.listStatus(staged))):
            pass
    mark_complete(spark, path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(part, line): every line of a folder of part files, with the number of its file."""
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    return spark.read.option("lineSep", "\n").text(path).select(part.alias("part"), F.col("value").alias("line"))


def _file_path() -> F.Column:
    """The path of the file that a row comes from, as plain text. Spark gives an address, in which a plus sign stands for itself."""
    address = F.regexp_replace(F.col("_metadata.file_path"), "^[A-Za-z0-9+.-]+:(//[^/]*)?", "")
    return F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))


def read_tagged(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(folder, line): lines of every file under ``paths`` in one scan, tagged with the file's folder name."""
    text = spark.read.option("recursiveFileLookup", "true").text(paths)
    return text.select(folder_of(_file_path()).alias("folder"), F.col("value").alias("line"))


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, line_no, line): every line of every text file below ``folder``, however deep.

    ``path`` is relative to ``folder`` and ``line_no`` counts from 1 in each file,
    empty lines included. Only a line feed ends a line. Large files are read in
    blocks by several tasks: a line's number is its place in its block plus the
    lines of the blocks before it. The lines are stored once in the session's
    checkpoint folder, so both see the same blocks.
    """
    fs, p = _fs(spark, folder)
    root = fs.makeQualified(p).toUri().getPath().rstrip("/") + "/"
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    lines = materialize(text.select(
        F.substr(_file_path(), F.lit(len(root) + 1)).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line")))
    blocks = lines.groupBy("path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1)
                           .alias("_shift"))
    return lines.join(starts, ["path", "_block"]).select("path", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


_SPECIAL_FLOATS = ("NaN", "Infinity", "-Infinity")
_WHOLE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _typed_field(field: F.Column, kind: T.DataType) -> F.Column:
    """The value of one field; null if the text does not fit ``kind``."""
    if isinstance(kind, T.StringType):
        return field
    if isinstance(kind, _WHOLE_TYPES):
        return F.when(is_decimal(field) & is_whole(field), whole_value(field).try_cast(kind))
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.when(is_decimal(field) | field.isin(*_SPECIAL_FLOATS), field.try_cast(kind))
    return field.try_cast(kind)


def parse_table_lines(lines: DataFrame, layout: T.StructType | str, column: str = "line") -> DataFrame:
    """Typed columns from tab-separated text, one row per line.

    ``layout`` gives the fields' names and types in order, as a schema or as text
    (``"tag string, id long, x float"``). Every tab separates two fields; nothing is
    quoted or trimmed. An empty field is null, except in a text column, where it is
    empty text. Whole numbers may be spelled ``12`` or ``12.0``. A list column must come
    last and takes all fields that are left, none of them when there is a single empty one.

    A line with another number of fields, or with a value that does not fit its type,
    stops the job, also when the column in question is not used afterwards.
    """
    layout = T.StructType.fromDDL(layout) if isinstance(layout, str) else layout
    fields, n = layout.fields, len(layout.fields)
    listed = isinstance(fields[-1].dataType, T.ArrayType)
    if any(isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in fields[:n - listed]):
        raise ValueError("only the last field of a layout can be a list, and no field a map or a struct")
    # The fields come out of a generator, so that each line is split once.
    split = lines.select(F.col(column).alias("_line"), F.inline(F.array(F.struct(split_fields(column).alias("_f")))))
    fits = F.size("_f") >= n if listed else F.size("_f") == n
    columns = []
    for i, field in enumerate(fields):
        text = F.get("_f", F.lit(i))
        if listed and i == n - 1:
            rest = F.slice("_f", n, F.greatest(F.size("_f") - (n - 1), F.lit(0)))
            rest = F.when((F.size(rest) == 1) & (F.get(rest, 0) == ""), F.slice(rest, 1, 0)).otherwise(rest)
            value = F.transform(rest, lambda x: _typed_field(x, fields[-1].dataType.elementType))
            fits = fits & ~F.exists(value, lambda x: x.isNull())
        else:
            value = _typed_field(text, field.dataType)
            fits = fits & ((text == "") | value.isNotNull())
        columns.append(value.alias(field.name))
    stop = F.raise_error(F.concat(F.lit(f"expected {n} fields of {layout.simpleString()} in line: "), F.col("_line")))
    return split.where(F.when(fits, True).otherwise(stop.cast("boolean"))).select(*columns)


def read_table_text(spark: SparkSession, path: str, layout: T.StructType | str) -> DataFrame:
    """Read a folder of headerless tab-separated text as typed columns; see :func:`parse_table_lines`.

    ``path`` is a folder of text files or one that holds snapshots, of which the
    newest complete one is read. Only a line feed ends a line.
    """
    lines = spark.read.option("lineSep", "\n").text(latest_snapshot_path(spark, path) or path)
    return parse_table_lines(lines, layout, "value")


def read_segments_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read 16-field prepared text, as :func:`write_segments_tsv` writes it, into typed segment columns."""
    return read_table_text(spark, path, SEGMENT_SCHEMA)

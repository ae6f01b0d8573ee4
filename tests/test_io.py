"""Text round trips, ordered shards, per-network folders and snapshots."""

import glob
import os

import pytest

from fixtures import frame
from ramify.operators import segments
from ramify.plans import jobs
from ramify.schemas import SEGMENT_COLUMNS, SLOT_COLUMNS
from ramify.sources import tables, text_io


def read_lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_segments_round_trip(spark, data_root, scratch_dir):
    prepared = tables.prepared(spark, os.path.join(data_root, "sf0.001"))
    lines = sorted(r.line for r in text_io.segment_lines(prepared).collect())
    path = text_io.write_segments_tsv(prepared, scratch_dir)
    assert sorted(read_lines(path)) == lines
    back = text_io.read_segments_tsv(spark, path)
    assert back.count() == prepared.count()
    # A second write replaces the current output without deleting the first snapshot.
    again = text_io.write_segments_tsv(prepared.limit(3), scratch_dir)
    assert text_io.latest_snapshot_path(spark, scratch_dir).endswith(os.path.basename(again))
    assert os.path.isdir(path)


def test_line_spelling(spark):
    lines = [r.line for r in text_io.segment_lines(frame(spark)).collect()]
    assert "1\t1.0\t3.0\t2.5\t1.0\t0.0\t0.0\t0.0\t1.0\t0.0\t0.0\t2\t99\t3\t0\t101.0" in lines


def test_sorted_shards(spark, data_root, scratch_dir):
    s = segments.segment_set(tables.prepared(spark, os.path.join(data_root, "sf0.001")))
    path = text_io.write_sorted_shards(s, scratch_dir, n=5)
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(files) == 5
    ids = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            shard = [int(line.split("\t")[0]) for line in fh.read().splitlines()]
        assert shard, "no shard may be empty"
        assert shard == sorted(shard)
        ids.extend(shard)
    assert ids == sorted(ids) and len(ids) == s.count()


def test_read_tagged(spark, scratch_dir):
    for name, text in (("net_0000001", "a\nb\n"), ("net_0000002", "c\n")):
        os.makedirs(os.path.join(scratch_dir, name))
        with open(os.path.join(scratch_dir, name, "seg.tsv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = sorted(tuple(r) for r in text_io.read_tagged(
        spark, [os.path.join(scratch_dir, "net_0000001"), os.path.join(scratch_dir, "net_0000002")]).collect())
    assert got == [("net_0000001", "a"), ("net_0000001", "b"), ("net_0000002", "c")]


def test_malformed_prepared_text_raises(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0"), "w", encoding="utf-8") as fh:
        fh.write("abc\t1\n")
    with pytest.raises(Exception):
        text_io.read_segments_tsv(spark, path).collect()


def test_table_text_spells_every_type(spark, scratch_dir):
    df = spark.createDataFrame([(1, 16777217.0, [2, 3], None), (2, 0.25, [], "x")],
                               "id bigint, v float, parents array<bigint>, note string")
    path = text_io.write_table_text(df.orderBy("id"), scratch_dir)
    assert read_lines(path) == ["1\t1.6777216E7\t2\t3\t", "2\t0.25\t\tx"]


def test_written_segments_read_back_with_their_nulls(spark, scratch_dir):
    kinds = {"id": "bigint", **{c: "bigint" for c in SLOT_COLUMNS}}
    row = [7, None, 1.5, None, -0.25, 1e-30, 2.0, 3.0, None, 5.0, 6.0, 1, None, 0, 9, 1e9]
    frame = spark.createDataFrame([tuple(row)], ", ".join(f"{c} {kinds.get(c, 'float')}" for c in SEGMENT_COLUMNS))
    folder = os.path.join(scratch_dir, "segments")
    text_io.write_segments_tsv(frame, folder)
    assert text_io.read_segments_tsv(spark, folder).collect() == frame.collect()
    short = os.path.join(scratch_dir, "short")
    spark.createDataFrame([("1\t2",)], "value string").write.text(short)
    with pytest.raises(Exception, match="expected 16 fields"):
        text_io.read_segments_tsv(spark, short).collect()


def test_landed_lines_keep_path_and_number(spark, scratch_dir):
    texts = {"a/one+two 3%.tsv": "x\r\n\ny", "a/b/a/deep.tsv": "".join(f"line {i}\n" for i in range(5000)), "top.tsv": "z\n",
             "empty.tsv": ""}
    folder = os.path.join(scratch_dir, "a", "landing ü")
    for path, text in texts.items():
        os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
        with open(os.path.join(folder, path), "w", newline="") as out:
            out.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")  # several blocks per file
    try:
        got = sorted(tuple(r) for r in text_io.read_landed_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(path, i, line) for path, text in texts.items()
            for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text]
    assert got == sorted(want)


def test_text_exports_return_what_they_wrote(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    want = sorted(r.line for r in text_io.segment_lines(tables.prepared(spark, folder)).collect())
    target = os.path.join(scratch_dir, "segments")
    assert sorted(r.line for r in jobs.write_segments_tsv(spark, folder, target).collect()) == want
    assert sorted(r.value for r in spark.read.text(text_io.latest_snapshot_path(spark, target)).collect()) == want

    s = segments.segment_set(tables.prepared(spark, folder))
    shards = jobs.write_sorted_shards(spark, folder, 4).collect()
    assert sorted((r.id, r.line) for r in shards) == sorted(
        (r.id, r.line) for r in s.select("id", text_io.segment_line(s).alias("line")).collect())
    assert {r.shard for r in shards} == {0, 1, 2, 3}
    assert [r.id for r in sorted(shards, key=lambda r: (r.shard, r.id))] == sorted(r.id for r in shards)

    networks = jobs.export_network_by_folder(spark, folder)
    assert sorted(tuple(r) for r in networks.collect()) == sorted(
        tuple(r) for r in text_io.network_by_folder(jobs.build_network(spark, folder)).collect())

"""Streaming restarts and incremental merges give the same rows as one batch run."""

import os

from pyspark.sql import functions as F

from ramify.operators import ingest, versions
from ramify.plans.incremental import apply_export_updates, read_latest_table
from ramify.schemas import VALUE_COLUMNS
from ramify.sources import tables
from ramify.sources.text_io import latest_snapshot_path
from ramify.streaming import jobs as streams


def split_lines(spark, src, folder, parts=3):
    lines = tables.lines(spark, src).withColumn("_p", F.col("file_id") % parts)
    for p in range(parts):
        lines.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"batch{p}"))
    return [os.path.join(folder, f"batch{p}") for p in range(parts)]


def test_stream_ingest_restarts_without_loss_or_repeats(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    staged = split_lines(spark, src, os.path.join(scratch_dir, "staged"))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, bad, ck = (os.path.join(scratch_dir, n) for n in ("prepared", "quarantine", "ck"))
    for i, part in enumerate(staged):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(landing, f"part{i}.parquet"))
        for q in streams.start_ingest(spark, landing, out, bad, ck, available_now=True):
            q.awaitTermination()
    got = spark.read.parquet(out)
    want = ingest.ingest_export(tables.lines(spark, src))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(bad).count() == ingest.quarantined_lines(tables.lines(spark, src)).count()


def test_incremental_merge_matches_one_run(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.01")
    lines = tables.lines(spark, src)
    manifest = tables.manifest(spark, src)
    table_dir = os.path.join(scratch_dir, "latest")
    first = manifest.where(F.col("file_id") % 2 == 0)
    apply_export_updates(spark, lines, first, table_dir)
    apply_export_updates(spark, lines, manifest, table_dir)
    apply_export_updates(spark, lines, manifest, table_dir)      # nothing new: unchanged
    got = read_latest_table(spark, table_dir).drop("run")
    want = versions.merge_export_updates(ingest.ingest_export(lines), manifest)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_arrival_counts_restart(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.01")
    manifest = tables.manifest(spark, src)
    landing = os.path.join(scratch_dir, "manifest")
    out, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck")
    for p in range(2):
        manifest.where(F.col("file_id") % 2 == p).coalesce(1).write.mode("append").parquet(landing)
        streams.start_arrival_counts(spark, landing, out, ck, available_now=True).awaitTermination()
    from ramify.sources.text_io import latest_snapshot_path
    got = spark.read.parquet(latest_snapshot_path(spark, out))
    want = streams.arrival_counts(manifest)
    assert sorted(got.collect()) == sorted(want.collect())


def test_order_histogram_stream_restart(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    staged = split_lines(spark, src, os.path.join(scratch_dir, "staged"), parts=2)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    manifest_path = os.path.join(src, "export_files.parquet")
    out, ck = os.path.join(scratch_dir, "histogram"), os.path.join(scratch_dir, "ck")
    for i, part in enumerate(staged):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(landing, f"part{i}.parquet"))
        streams.start_order_histogram(spark, landing, manifest_path, out, ck, available_now=True).awaitTermination()
    from ramify.sources.text_io import latest_snapshot_path
    got = sorted(tuple(r) for r in spark.read.parquet(latest_snapshot_path(spark, out)).collect())
    latest = versions.merge_export_updates(ingest.ingest_export(tables.lines(spark, src)), tables.manifest(spark, src))
    want = sorted(tuple(r) for r in latest.groupBy("ord").count().collect())
    assert got == want


def test_late_lines_and_late_listings_are_merged(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    lines, manifest = tables.lines(spark, src), tables.manifest(spark, src)
    table_dir = os.path.join(scratch_dir, "latest")
    apply_export_updates(spark, lines.where("line_no % 2 = 1"), manifest.where("file_id % 3 != 0"), table_dir)
    apply_export_updates(spark, lines, manifest, table_dir)
    second = {tuple(r) for r in read_latest_table(spark, table_dir).collect()}
    apply_export_updates(spark, lines, manifest, table_dir)
    got = read_latest_table(spark, table_dir)
    assert {tuple(r) for r in got.collect()} == second and {r[-1] for r in second} == {1, 2}
    want = versions.merge_export_updates(ingest.ingest_export(lines), manifest)
    assert got.drop("run").exceptAll(want).count() == 0 and got.count() == want.count()


def test_streams_read_tables_of_several_files_and_late_listings(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch_dir, "tables")
    lines, manifest = tables.lines(spark, src), tables.manifest(spark, src)
    lines.repartition(3).write.parquet(os.path.join(folder, "seg_lines.parquet"))
    manifest.repartition(2).write.parquet(os.path.join(folder, "export_files.parquet"))
    for job in (streams.ingest_export_stream, streams.order_histogram_stream, streams.arrival_counts_stream):
        assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, job(spark, src).collect()))
    listed, out, ck = (os.path.join(scratch_dir, n) for n in ("listed", "histogram", "ck"))
    manifest.where("file_id % 2 = 0").write.parquet(listed)
    landing = os.path.join(folder, "seg_lines.parquet")
    streams.start_order_histogram(spark, landing, listed, out, ck, available_now=True).awaitTermination()
    manifest.where("file_id % 2 = 1").write.mode("append").parquet(listed)
    lines.limit(0).repartition(1).write.mode("append").parquet(landing)  # any new file starts another batch
    streams.start_order_histogram(spark, landing, listed, out, ck, available_now=True).awaitTermination()
    got = {r.ord: r.n for r in spark.read.parquet(latest_snapshot_path(spark, out)).collect()}
    assert got == {r.ord: r.n for r in streams.order_histogram_stream(spark, src).collect()}


def test_history_and_orphans_of_known_rows(spark):
    columns = "id bigint, file_id bigint, line_no bigint, a1 float, d1 bigint"
    rows = [(5, 1, 1, 1.0, 9), (5, 2, 1, 2.0, 9), (5, 3, 1, 2.0, 6), (5, 3, 2, 2.0, 9), (5, 4, 1, 1.0, 9), (6, 1, 2, None, 5)]
    prepared = spark.createDataFrame(rows, columns)
    for name in [c for c in VALUE_COLUMNS if c not in ("a1", "d1")]:
        prepared = prepared.withColumn(name, F.lit(0).cast("bigint" if name.startswith("d") else "float"))
    manifest = spark.sql("select id as file_id, concat('p', id) as path, timestamp_seconds(id * 100) as received_at from range(1, 5)")
    spans = {(r.id, r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(), r.a1)
             for r in versions.segment_history(prepared, manifest).collect()}
    assert spans == {(5, 100, 200, 1.0), (5, 200, 400, 2.0), (5, 400, None, 1.0), (6, 100, None, None)}
    orphans = {r.file_id: (r.path, r.n_references, r.daughters)
               for r in versions.orphan_daughters_by_file(prepared, manifest).collect()}
    assert orphans == {k: (f"p{k}", 1, [9]) for k in (1, 2, 3, 4)}

"""Numbering, deliveries and the writing runs, with answers worked out by hand."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from fixtures import frame
from ramify.operators import ingest, numbering, segments, versions
from ramify.plans.incremental import apply_export_updates, read_latest_table, read_quarantine


def day(n):
    return datetime.datetime(2026, 1, n)


def line(segment, x=0, daughter=0):
    """A raw 25-field line, made up for the tests: from (0, 0, 0) to (x, 0, 0)."""
    fields = ["0"] * 25
    fields[0], fields[10], fields[18] = str(segment), str(x), str(daughter)
    return "\t".join(fields)


FILES = [(1, "in/net_1/a.tsv", None, day(1), 3), (2, "in/net 2/b.tsv", None, day(2), None), (3, "in/net_1/a.tsv", None, day(5), 3),
         (4, "c.tsv", None, day(6), 1)]
LINES = [(1, 1, line(7, 1)), (1, 2, line(8, 1)), (1, 3, "short"), (3, 1, line(7, 1)), (3, 2, line(8, 1)), (3, 3, "short"),
         (2, 1, line(7, 2)), (2, 1, line(7, 2)), (2, 2, line(0)), (2, 3, line("7.5")), (9, 1, ""), (9, 2, line("x"))]


@pytest.fixture(scope="module")
def landed(spark):
    return (spark.createDataFrame(LINES, "file_id long, line_no long, line string").cache(),
            spark.createDataFrame(FILES, "file_id long, path string, exported_at timestamp, received_at timestamp, "
                                         "declared_lines long").cache())


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_end_nodes_count_up_with_the_ids(spark):
    network = frame(spark)
    ends = {1: (1.0, 0.0, 0.0, 2), 2: (2.0, 1.0, 0.0, 3), 3: (2.0, -1.0, 0.0, 4), 4: (3.0, 2.0, 0.0, 5),
            5: (3.0, 1.0, 0.5, 6), 7: (3.0, -2.0, 0.0, 7), 10: (10.0, 0.0, 0.0, 8), 12: (6.0, 5.0, 5.0, 9)}
    assert rows(numbering.number_end_nodes(network)) == sorted(ends.values(), key=repr)
    appended = [(r.id, r.end_node) for r in numbering.append_end_node(network).collect()]
    assert appended == [(i, ends[i][3]) for i in sorted(ends)]
    started = numbering.attach_start_node(network, numbering.number_end_nodes(network))
    assert {r.id: r.start_node for r in started.collect()} == {1: 1, 2: 2, 3: 2, 4: 3, 5: 3, 7: 4, 10: 3, 12: 1}


def test_a_shared_end_point_gives_the_largest_node(spark):
    ends = spark.createDataFrame([(0.0, 0.0, 0.0, 5), (-0.0, 0.0, 0.0, 9), (None, 0.0, 0.0, 11)],
                                 "ex float, ey float, ez float, node long")
    starts = spark.createDataFrame([(1, 0.0, 0.0, 0.0), (2, None, 0.0, 0.0)], "id long, sx float, sy float, sz float")
    assert {r.id: r.start_node for r in numbering.attach_start_node(starts, ends, root=1).collect()} == {1: 9, 2: 1}


def test_files_are_tagged_and_audited(landed):
    lines, files = landed
    tagged = ingest.tag_by_folder(lines, files)
    assert {(r.file_id, r.folder) for r in tagged.collect()} == {(1, "net_1"), (2, "net 2"), (3, "net_1")}
    assert tagged.count() == 10
    audit = {r.file_id: r.asDict() for r in ingest.file_audit(files, lines).collect()}
    assert set(audit) == {1, 2, 3, 4, 9}
    counts = ("n_lines", "n_empty", "n_short", "n_bad_number", "n_fractional_id", "n_zero_id", "n_segments")
    assert [audit[1][c] for c in counts] == [3, 0, 1, 0, 0, 0, 2]
    assert [audit[2][c] for c in counts] == [4, 0, 0, 0, 1, 1, 2]
    assert [audit[9][c] for c in counts] == [2, 1, 0, 1, 0, 0, 0]


def test_repeated_deliveries_and_versions(landed):
    lines, files = landed
    assert rows(versions.duplicate_deliveries(files, lines)) == [("in/net_1/a.tsv", 2, 1, 3, True)]
    prepared = ingest.ingest_export(lines)
    assert rows(versions.segment_version_history(prepared, files)) == [(7, 4, 2, day(1), day(5))]


def test_a_merge_keeps_the_invalid_lines_of_all_its_files(spark, landed, scratch_dir):
    lines, files = landed
    apply_export_updates(spark, lines.where("line_no < 3"), files.where("file_id < 3"), scratch_dir)
    assert rows(read_quarantine(spark, scratch_dir)) == []
    for _ in range(2):
        apply_export_updates(spark, lines, files, scratch_dir)
    bad = rows(read_quarantine(spark, scratch_dir).select("file_id", "line_no", "reason"))
    assert bad == [(1, 3, "short"), (2, 3, "fractional_id"), (3, 3, "short")]
    assert {r.id: (r.file_id, r.ex) for r in read_latest_table(spark, scratch_dir).collect()} == {7: (3, 1.0), 8: (3, 1.0)}


def test_a_very_common_id_is_sorted_by_several_tasks(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    table = spark.range(0, 30_000, 1, 8).select(F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") % 1000).alias("id"))
    with_hot_id = segments.sort_by_id(table)
    parts = [[r.id for r in p] for p in with_hot_id.rdd.glom().collect()]
    spark.conf.unset(merging)
    assert [i for p in parts for i in p] == sorted(r.id for r in table.collect())
    assert max(map(len, parts)) < 10_000

"""Plan shape: no Python row functions, no cartesian products, no full-table single partition."""

import os

import pytest

from ramify.plans import jobs

JOBS = ["build_network", "number_network", "clean_network", "parent_table", "network_summary", "ingest_export",
        "merge_export_updates", "node_dictionary", "topology_mismatch", "file_audit"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_build_network_moves_wide_rows_twice(spark, data_root):
    df = jobs.build_network(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    # One range exchange for the final sort; every single-partition exchange feeds the window over
    # per-bucket counts (one row per numbering bucket), never a full table.
    assert text.count("rangepartitioning(id") == 1
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "keys=[_bucket" in lines[i + 1], lines[i + 1]


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.tag_by_folder(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint>" in text

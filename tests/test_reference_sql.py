"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from ramify.operators import  points, segments
from ramify.plans import jobs
from ramify.sources import tables
FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ["seg_prepared", "seg_lines", "seg_points", "export_files"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_approximate_counts_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = jobs.distinct_end_points(spark, folder).count()
    est = jobs.approx_distinct_end_points(spark, folder).first().n_points
    assert abs(est - exact) <= 0.02 * exact
    s = segments.segment_set(tables.prepared(spark, folder))
    truth = {r.a1: r.n for r in s.where("ex is not null and ey is not null and ez is not null")
             .selectExpr("a1", "ex + 0.0 as x", "ey + 0.0 as y", "ez + 0.0 as z").distinct()
             .groupBy("a1").count().withColumnRenamed("count", "n").collect()}
    per = {r.a1: r.n_points for r in jobs.approx_points_per_network(spark, folder).collect()}
    assert set(per) == {r.a1 for r in s.select("a1").distinct().collect()}
    for a1, n in per.items():
        assert abs(n - truth.get(a1, 0)) <= 0.05 * truth.get(a1, 0)

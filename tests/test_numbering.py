"""Gap-free numbering equals a plain global window, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ramify.operators.numbering import bucket_of, gap_free_rank, key_bounds


@pytest.mark.parametrize("parts,buckets", [(1, 2), (3, 8), (7, 64)])
def test_rank_matches_window(spark, parts, buckets):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k")).repartition(parts)
    bounds = key_bounds(df, "k", buckets)
    got = {r.k: r.rank for r in gap_free_rank(df, "k", bounds).collect()}
    want = {r.k: r.rank for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("rank")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 5001))


def test_text_keys(spark):
    words = [f"w{(i * 37) % 997:04d}-{i}" for i in range(800)]
    df = spark.createDataFrame([(w,) for w in words], "k string")
    got = {r.k: r.rank for r in gap_free_rank(df, "k", key_bounds(df, "k", 16)).collect()}
    assert [w for w, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(words)


def test_bounds_from_other_table_still_exact(spark):
    df = spark.range(0, 3000).select((F.col("id") * 3).alias("k"))
    bounds = [10, 500, 501, 7000]          # poor bounds only cost balance, never correctness
    got = sorted(r.rank for r in gap_free_rank(df, "k", bounds).collect())
    assert got == list(range(1, 3001))


def test_bucket_tree(spark):
    bounds = [10, 20, 30]
    df = spark.createDataFrame([(v,) for v in [-5, 10, 15, 20, 29, 30, 99]], "v long")
    got = [r[0] for r in df.select(bucket_of("v", bounds)).collect()]
    assert got == [0, 1, 1, 2, 2, 3, 3]

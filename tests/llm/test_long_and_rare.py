"""Short lines, rare languages, tiny documents and texts with very many matches."""

import random

from pyspark.sql import functions as F

from ramify.llm import language_id, line_dedup, packing, preferences, queries, secret_scan
from rows import documents, sentence


def test_short_lines_need_more_sites(spark):
    rng = random.Random(41)
    texts = [f"{sentence(rng)}\nSee all posts.\nYes\n\n{sentence(rng)}" for _ in range(40)]
    docs = documents(spark, texts, source=[f"s{i % 20}" for i in range(40)])
    out = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs).collect()}
    assert out[0].text == texts[0]
    assert all(out[i].text == texts[i].replace("See all posts.\n", "") for i in range(1, 40))


def test_sites_needed_fall_with_the_length(spark):
    lengths = [0, 1, 5, 14, 19, 20, 100, 101, 200, 250, 10_000]
    lines = spark.createDataFrame([(n, " " + "x" * n) for n in lengths], "n long, line string")
    needed = {r.n: r.k for r in lines.select("n", line_dedup.sites_needed(F.col("line"), 10, 20, 4).alias("k")).collect()}
    assert needed == {0: None, 1: 895, 5: 80, 14: 18, 19: 11, 20: 10, 100: 10, 101: 10, 200: 5, 250: 4, 10_000: 4}


def test_a_rare_language_is_learned(spark):
    rng = random.Random(42)
    common = [sentence(rng, 40) for _ in range(600)]
    rare = ["".join(rng.choice("klmnopqrst ") for _ in range(200)) for _ in range(6)]
    net = language_id.fit(documents(spark, common + rare, lang=["aa"] * 600 + ["bb"] * 6), max_documents=60)
    assert net.languages == ["aa", "bb"]
    found = language_id.identify_language(documents(spark, [*rare, *common[:50]]), net).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)] == ["bb"] * 6 + ["aa"] * 50


def test_tiny_documents_fill_whole_sequences(spark):
    docs = documents(spark, ["a b c"] * 3000).coalesce(1)
    pieces = packing.pack(docs, queries.ranks_file(), limits=packing.Limits(segments=1024))
    used = sorted(r.n for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect())
    assert sum(used) == 12_000 and len(used) == 12


def test_very_many_matches_in_one_text(spark):
    # Made-up credentials, the same one over and over.
    n = 100_000
    found = secret_scan.scan_secrets(documents(spark, ["token=abcdef " * n]), keep=("doc_id",)).select(
        F.size("base").alias("n"), F.element_at("base", -1)["end"].alias("end")).first()
    assert tuple(found) == (n, 13 * n - 1)


def test_kept_columns_may_have_any_name(spark):
    docs = documents(spark, ["token=abcdef"]).selectExpr("*", "1 as owner", "2 as _row", "3 as found", "4 as repository")
    row = secret_scan.scan_secrets(docs, keep=("owner", "_row", "found", "repository")).first()
    assert (row.owner, row["_row"], row.found, row.repository, len(row.base)) == (1, 2, 3, 4, 1)


def test_very_long_conversations(spark):
    # Turns made up for the test.
    n = 40_000
    turns = spark.range(2 * n).select(
        F.lit(1).alias("pair_id"), F.when(F.col("id") < n, "chosen").otherwise("rejected").alias("side"),
        (F.col("id") % n).alias("turn"), F.lit("assistant").alias("role"),
        F.when((F.col("id") % n == 0) & (F.col("id") >= n), "no").otherwise("yes").alias("text"))
    row = preferences.format_pairs(turns).first()
    assert (row.n_prompt_turns, len(row.chosen_loss), len(row.rejected_loss)) == (0, n, n)
    assert row.chosen[row.chosen_loss[-1].start:row.chosen_loss[-1].end] == "yes\n<|end|>\n"

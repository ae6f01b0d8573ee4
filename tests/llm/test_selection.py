"""Resampling, the filter audit and corpus-wide BPE against plain versions of the same."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ramify.llm import byte_bpe, filter_audit, importance, queries
from rows import COLUMNS, ODD_TEXTS, documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# Importance resampling -------------------------------------------------------------------------

def expected_sample(texts, target, keys=None, longest=1, buckets=10_000, least=20, percent=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                       for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in some for b in runs(text)[1]) for some in (texts, target))
    s_all, t_all = sum(s.values()), sum(t.values())
    rows = []
    for i, text in zip(keys or itertools.count(), texts):
        words, found = runs(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets)))) for b in found]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))),
                     None, len(words)])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_sort_of_all_scores(spark, longest):
    rng = random.Random(31)
    texts = [*ODD_TEXTS, *[sentence(rng, rng.randint(5, 60)).title() for _ in range(300)]]
    target = [None, *[sentence(rng, 40) for _ in range(20)], texts[-1]]
    docs = documents(spark, texts).withColumn("score", F.lit("clash")).withColumn("_place", F.lit(1))
    out = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest,
                              percent=30)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, out.collect())) == expected_sample(texts, target, longest=longest, percent=30)


def test_radix_rank_sorts_ties_nulls_and_the_whole_integer_range(spark):
    rng = random.Random(32)
    rows = [(rng.choice([-5, 0, 7, None]), rng.choice([-2 ** 63, 2 ** 63 - 1, 0, 1, rng.getrandbits(62)])) for _ in range(500)]
    frame = spark.createDataFrame(rows, "a int, b long").withColumn("rank", F.lit("old")).repartition(7)
    out = sorted((r["rank"], r.a, r.b) for r in importance.radix_rank(frame, ["a", "b"]).collect())
    assert [r[0] for r in out] == list(range(1, 501))
    assert [(-5 if a is None else a, b) for _, a, b in out] == sorted((-5 if a is None else a, b) for a, b in rows)
    same = importance.radix_rank(spark.range(50).select(F.lit(3).alias("a")), ["a"])
    assert sorted(r["rank"] for r in same.collect()) == list(range(1, 51))
    assert importance.radix_rank(frame.limit(0), ["a", "b"]).count() == 0


def test_resampling_of_an_empty_table(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert importance.resample(empty, empty).count() == 0


# Filter audit -------------------------------------------------------------------------------------

def fails(texts, i):
    text = texts[i] or ""
    words = WORD.findall(text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text for t in texts[:i])}


def test_audit_equals_running_every_order(spark):
    rng = random.Random(33)
    long = [sentence(rng, 220) for _ in range(12)]
    texts = [*ODD_TEXTS, *long, long[0], long[0], long[1].upper(), long[2] + " #", long[3].title() + "$", " ".join(["a b"] * 150)]
    sites = [rng.choice(["x", "y", "", None]) for _ in texts]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    docs = documents(spark, texts, source=sites).withColumn("failed", F.lit("clash"))
    out = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in out.collect()}

    good, toxic = ({i for i, *flags in labels if flags[k] == 1} for k in (0, 1))
    failed = [fails(texts, i) for i in range(len(texts))]
    expected, shapley = {}, Counter()
    for part in {s or "" for s in sites}:
        members = [i for i, s in enumerate(sites) if (s or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                shapley[part, f] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(failed[i][f] for i in members) - len(gone),
                    sum(failed[i][f] and sum(failed[i].values()) == 1 for i in members),
                    len(good & set(gone)), len(toxic & set(gone)))
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_bit_counts_equal_plain_counts():
    rng = np.random.default_rng(34)
    for size in (0, 1, 2, 3, 4, 100, 1001):
        words = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def test_audit_without_documents_or_keys(spark):
    empty, labels = spark.createDataFrame([], COLUMNS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(empty, labels).count() == 0
    twice = documents(spark, ["same", "same", "same"], doc_id=[None, 4, 9])
    assert {r.key: r.failed >> 4 for r in filter_audit.judge(twice).collect()} == {None: 1, 4: 0, 9: 1}


# Byte-level BPE --------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def ranks():
    return queries.ranks_file(queries.MULTILINGUAL_RANKS)


def test_ids_equal_those_of_the_tokenizer_library(spark, ranks):
    rng = random.Random(35)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    texts = [*ODD_TEXTS, "it's 'sabc ''s <|endoftext|> I'LL we'll", "   \n\n  x\r\n\x1c\x85 y", "9٣²Ⅷ" * 50, "a" * 100_000,
             *["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD800), rng.randrange(0xE000, 0x110000)]))
                       for _ in range(200)) for _ in range(100)]]
    docs = documents(spark, texts).repartition(3).withColumn("ids", F.lit("clash"))
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(out) == len(texts)
    for row in out:
        assert row.ids == plain.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_runs_of_white_space_and_repeated_rows_survive(spark, ranks):
    texts = [" " * 1_200_000 + "x", "same", "same"]
    docs = documents(spark, texts, doc_id=[None, 1, 1])
    out = byte_bpe.decode(byte_bpe.encode(docs.union(docs), ranks), ranks).collect()
    assert sorted(bytes(r.decoded).decode() for r in out) == sorted(texts * 2)
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_small_blocks_give_the_same_ids(spark, ranks, monkeypatch):
    docs = documents(spark, [sentence(random.Random(i), 30) for i in range(40)]).coalesce(1)
    whole = sorted(map(tuple, byte_bpe.encode(docs, ranks).collect()))
    monkeypatch.setattr(byte_bpe, "BLOCK_WORDS", 64)
    monkeypatch.setattr(byte_bpe, "LONG_TEXT", 50)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 5)
    assert sorted(map(tuple, byte_bpe.encode(docs, ranks).collect())) == whole


# Registered results ------------------------------------------------------------------------------------

def test_results_over_a_folder_of_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    bench = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    sample = sorted(map(tuple, queries.resampled_documents(spark, folder).collect()))
    assert sample == sorted(expected_sample([r.text for r in docs.values()], bench, list(docs)))
    audit = queries.filter_interactions(spark, folder)
    assert audit.count() == 600 * len({r.source or "" for r in docs.values()})
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(queries.ranks_file(queries.MULTILINGUAL_RANKS)))
    for row in queries.document_tokens(spark, folder).collect():
        text = docs[row.doc_id].text or ""
        ids = plain.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())

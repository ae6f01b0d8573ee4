import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ramify.llm import simhash
from rows import COLUMNS, ODD_TEXTS, documents, sentence


def brute_components(codes: list[int], distance: int) -> dict[int, int]:
    """Smallest code reachable over links of at most ``distance`` bits."""
    label = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if bin(a ^ b).count("1") <= distance and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance):
    rng = random.Random(distance)
    codes = set()
    for _ in range(6):  # chains of codes a few bits apart, and one crowded neighbourhood
        code = rng.getrandbits(63)
        for _ in range(6):
            codes.add(code)
            code ^= 1 << rng.randrange(63)
            code ^= 1 << rng.randrange(63)
    centre = rng.getrandbits(63)
    codes |= {centre ^ (1 << b) for b in range(30)}
    codes = sorted(codes)
    frame = spark.createDataFrame([(c,) for c in codes], "code long")
    found = {(r.src, r.dst) for r in simhash.links(frame, distance).collect()}
    assert all(bin(a ^ b).count("1") <= 2 * distance for a, b in found)
    label = {c: c for c in codes}
    for _ in codes:
        for a, b in found:
            label[a] = label[b] = min(label[a], label[b])
    assert label == brute_components(codes, distance)


def test_fingerprint_of_few_words_and_none():
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0
    assert simhash.fingerprint(b"Two words", 3) == simhash.fingerprint(b"two\twords", 3) != 0


def test_tolerances_satisfy_the_pigeonhole_sum():
    rng = np.random.default_rng(0)
    bits = rng.random((500, 64)) < np.linspace(0.05, 0.5, 64)
    both = bits.T.astype(float) @ bits
    groups = simhash.group_bits(500, both, 4)
    assert sorted(b for g in groups for b in g) == list(range(64))
    assert sum(simhash.choose_tolerances(500, both, groups, 2)) == 2 - 4 + 1


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    text = sentence(rng, 200)
    docs = documents(spark, [sentence(rng, 50), text, text, text.upper(), *ODD_TEXTS]).withColumn("simhash", F.lit("x"))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [0, 1, 4, 7, 8, 10, 11]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], COLUMNS)).count() == 0

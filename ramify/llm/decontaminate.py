"""Benchmark decontamination by size-partitioned MinHash containment search.

An item is leaked when a document contains at least ``threshold`` of its word
shingles. Items are short and documents long, so comparing two MinHash
signatures would drown the item; instead the item alone is sketched and the
document's whole shingle set is searched for the sketch. Items are partitioned
by size, which sets the sketch length: an item of n shingles may miss at most
m of them, so of its m + 1 smallest hashes a leaking document has at least one.
The search therefore misses nothing. The size class also tells how many
shingles a document needs, so short documents skip the classes of long items.

Documents that hit a sketch are verified by exact containment over all the
item's shingles. What travels to the tasks is a table of fixed size, whatever
the number of items; the items themselves meet their candidates in a join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ramify.llm.batches import append_columns
from ramify.session import materialize

#: Slots of the search table; more items fill it up, which costs time but no result.
SLOTS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def shingle_hashes(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; case and ASCII punctuation don't count."""
    words = (text or "").lower().encode().translate(_PUNCTUATION).split()
    runs = len(words) - length + 1
    if runs < 1:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.full(runs, length, np.uint64)
    for j in range(length):
        mixed = (mixed ^ each[j:j + runs]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def item_shingles(items: DataFrame, item_id: str, text: str, shingle: int, threshold: float) -> DataFrame:
    """(item_id, words, size, needed, hash, sketched): every distinct shingle of every item.

    An item with fewer words than ``shingle`` is one shingle of all its words
    (``words`` long); one without words has none.
    """
    grams = T.StructType([
        T.StructField("words", T.IntegerType()), T.StructField("size", T.IntegerType()),
        T.StructField("needed", T.IntegerType()), T.StructField("hashes", T.ArrayType(T.LongType()))])

    def compute(batch: pa.RecordBatch) -> list:
        rows = []
        for value in batch.column(batch.schema.get_field_index(text)).to_pylist():
            count = len((value or "").lower().encode().translate(_PUNCTUATION).split())
            length = min(shingle, count)
            found = shingle_hashes(value, length) if length else np.empty(0, np.uint64)
            rows.append((length, len(found), math.ceil(threshold * len(found) - 1e-9), found.view(np.int64).tolist()))
        columns = list(zip(*rows)) or [[], [], [], []]
        return [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
                pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.list_(pa.int64()))]

    sized = append_columns(items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")), grams, compute,
                           without=("text",))
    return sized.select("item_id", "words", "size", "needed", F.posexplode("hashes").alias("pos", "hash")).select(
        "item_id", "words", "size", "needed", "hash", (F.col("pos") <= F.col("size") - F.col("needed")).alias("sketched"))


def search_table(grams: DataFrame) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Per slot: the smallest size class + 1 of a sketch hash there (0: none), and whether any shingle is there.

    The class of an item is the bit length of ``needed``. The third value lists
    the shingle lengths that occur (at most ``shingle``).
    """
    slots = grams.groupBy(F.pmod("hash", F.lit(SLOTS)).alias("slot")).agg(
        F.min(F.when(F.col("sketched"), F.length(F.bin("needed")))).alias("least"))
    found = slots.toArrow()  # at most SLOTS rows
    least, present = np.zeros(SLOTS, np.uint8), np.zeros(SLOTS, bool)
    at = found["slot"].to_numpy()
    least[at] = found["least"].fill_null(0).to_numpy()
    present[at] = True
    return least, present, sorted(r[0] for r in grams.select("words").distinct().collect())


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """(key, item_id, n_shingles, n_found, containment): every document that contains an item.

    Null and empty texts contain nothing, and items without words are in
    nothing. Rows that repeat a key count as one document.
    """
    grams = materialize(item_shingles(items, item_id, item_text, shingle, threshold))
    least, present, lengths = search_table(grams)
    tables = docs.sparkSession.sparkContext.broadcast((least, present))

    def compute(batch: pa.RecordBatch) -> list:
        least, present = tables.value
        result = []
        for value in batch.column(batch.schema.get_field_index(text)).to_pylist():
            hits, candidate = [], False
            for length in lengths:
                hashes = shingle_hashes(value, length)
                slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
                classes = least[slots]
                # A document with fewer shingles than 2 ** (class - 1) can't have enough of such an item.
                candidate |= bool(((classes > 0) & (classes <= len(hashes).bit_length())).any())
                hits.append(hashes[present[slots]])
            result.append(np.concatenate(hits).view(np.int64).tolist() if candidate else None)
        return [pa.array(result, pa.list_(pa.int64()))]

    probed = append_columns(docs.select(F.col(key).alias("key"), F.col(text).alias(text)),
                            T.StructType([T.StructField("hashes", T.ArrayType(T.LongType()))]), compute, without=(text,))
    hits = probed.where(F.col("hashes").isNotNull()).select("key", F.explode("hashes").alias("hash")).distinct()
    together = hits.join(grams, "hash").groupBy("key", "item_id").agg(
        F.first("size").alias("n_shingles"), F.first("needed").alias("needed"),
        F.count_distinct("hash").alias("n_found"), F.max("sketched").alias("candidate"))
    return together.where(F.col("candidate") & (F.col("n_found") >= F.col("needed"))).select(
        F.col("key").alias(key), "item_id", "n_shingles", "n_found",
        (F.col("n_found") / F.col("n_shingles")).alias("containment"))


def remove_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that contain no item of the benchmark; rows with a null key stay."""
    leaks = materialize(find_leaks(docs, items, key, text, **options).select(key).distinct())
    return docs.join(leaks, key, "left_anti").select(*[f"`{c}`" for c in docs.columns])

"""Importance resampling of a corpus towards the word distribution of a target.

Runs of words are hashed into a fixed number of buckets and counted over the
whole corpus and the whole target. A bucket's gain is the logarithm of how much
more frequent it is in the target, and a document weighs the mean gain of its
runs. Gumbel noise drawn from the document's key turns "the highest scores" into
a sample without replacement whose odds follow the weights.

The highest scores come from a distributed radix sort. Each pass orders all rows
by one digit of the composite key and keeps the order of the passes before it:
digits are counted per block of rows, running sums over these counts tell where
each block's rows with a digit begin, and a row's place there follows from its
order in the block. No task sees more than its blocks, and after the last pass a
row's place is its rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ramify.llm.batches import append_columns, free_name, texts_as_bytes
from ramify.session import materialize, shuffle_partitions

#: Bits of a digit; a pass counts up to 2 ** DIGIT_BITS values per block.
DIGIT_BITS = 12
#: Lower-cases A-Z and turns every other ASCII character except a-z and 0-9 into a space.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def run_buckets(text: bytes | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words of a text, and its number of words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    hashes = [np.fromiter(map(zlib.crc32, words), np.uint32, len(words))]
    for length in range(2, min(longest, len(words)) + 1):
        runs = (b" ".join(words[i:i + length]) for i in range(len(words) - length + 1))
        hashes.append(np.fromiter(map(zlib.crc32, runs), np.uint32))
    return np.concatenate(hashes) % np.uint32(buckets), len(words)


def count_buckets(rows: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in texts_as_bytes(batch.column(0)):
                total += np.bincount(run_buckets(value, longest, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counted = rows.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow()  # at most one row per bucket
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, target to corpus, rounded down."""
    buckets, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * (s_all + buckets) / (float(s + 1) * (t_all + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(key, seed: int) -> int:
    """Thousandths of a standard Gumbel draw that depends on the key alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, key: str, text: str, longest: int, seed: int) -> DataFrame:
    """The columns of ``docs`` except ``text``, plus n_features, n_words, weight and score."""
    added = T.StructType([T.StructField(c, T.LongType()) for c in ("n_features", "n_words", "weight", "score")])

    def compute(batch: pa.RecordBatch) -> list:
        rows = []
        keys = batch.column(batch.schema.get_field_index(key)).to_pylist()
        for name, value in zip(keys, texts_as_bytes(batch.column(batch.schema.get_field_index(text)))):
            runs, words = run_buckets(value, longest, len(gains))
            weight = int(gains[runs].sum()) // len(runs) if len(runs) else 0
            rows.append((len(runs), words, weight, weight + gumbel_noise(name, seed)))
        return [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]

    return append_columns(docs, added, compute, without=(text,))


def radix_rank(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """``rows`` plus ``name``: 1..N in ascending order of the integer columns ``keys``, the first one counting most.

    Equal rows get consecutive ranks, and a null ranks with the smallest value. An
    existing column ``name`` is replaced. The number of passes follows from the
    range of the values, and each pass is stored in the session's checkpoint folder.
    """
    rows = materialize(rows.drop(name))
    place, block, digit, before, first = (free_name(rows, c) for c in ("_place", "_block", "_digit", "_before", "_first"))
    ends = rows.agg(F.count(F.lit(1)), *[f(k).cast("long") for k in keys for f in (F.min, F.max)]).first()
    size = max(1, -(-ends[0] // (4 * shuffle_partitions(rows.sparkSession))))
    state = rows.withColumn(place, F.monotonically_increasing_id()).withColumn(block, F.spark_partition_id().cast("long"))
    for i, key in reversed(list(enumerate(keys))):
        low, high = (0 if end is None else end for end in ends[1 + 2 * i:3 + 2 * i])
        value = F.coalesce(F.col(key).cast("long"), F.lit(low))
        # Values too far apart for a difference are compared by their bits, the sign turned round.
        value = value - F.lit(low) if high - low < 1 << 63 else value.bitwiseXOR(F.lit(-1 << 63))
        # The last key gets a pass even if all its values are equal, since only a pass gives places without gaps.
        for shift in range(0, max((high - low).bit_length(), i == 0), DIGIT_BITS):
            now = state.withColumn(digit, F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
            counts = now.groupBy(digit, block).agg(F.count(F.lit(1)).alias("_n"))
            earlier = Window.unboundedPreceding, -1
            in_digit = counts.select(digit, block, F.coalesce(F.sum("_n").over(
                Window.partitionBy(digit).orderBy(block).rowsBetween(*earlier)), F.lit(0)).alias(before))
            # One row per digit, so this window stays small however many rows there are.
            starts = counts.groupBy(digit).agg(F.sum("_n").alias("_n")).select(digit, F.coalesce(F.sum("_n").over(
                Window.orderBy(digit).rowsBetween(*earlier)), F.lit(0)).alias(first))
            offsets = in_digit.join(F.broadcast(starts), digit)
            in_block = F.row_number().over(Window.partitionBy(digit, block).orderBy(place))
            moved = now.withColumn(place, in_block.cast("long")).join(offsets, [digit, block]).withColumn(
                place, F.col(first) + F.col(before) + F.col(place) - 1)
            state = materialize(moved.withColumn(block, F.floor(F.col(place) / size)).select(*rows.columns, place, block))
    return state.select(*rows.columns, (F.col(place) + 1).alias(name))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, *keep, n_features, weight, score, rank) for every row of ``docs``.

    ``percent`` of the documents with at least ``min_words`` words are drawn, those with
    the highest scores; ``rank`` counts them from 1, ties going to the smaller key, and
    is null for all others. ``key`` holds integers. Null and empty texts have no
    features and weight 0. Repeated rows get the same score and take part one by one.
    """
    gains = bucket_gains(count_buckets(docs, text, longest, buckets), count_buckets(target, target_text, longest, buckets))
    columns = list(dict.fromkeys([key, *keep]))
    scored = materialize(weigh(docs.select(*[F.col(f"`{c}`") for c in columns], F.col(text).alias("_text")), gains, key,
                               "_text", longest, seed))
    able = scored.where(F.col("n_words") >= min_words)
    most = able.count() * percent // 100
    ranked = radix_rank(able.withColumn("_last", -F.col("score")), ["_last", key])
    out = [*columns, "n_features", "weight", "score"]
    return ranked.select(*out, F.when(F.col("rank") <= most, F.col("rank")).alias("rank")).unionByName(
        scored.where(F.col("n_words") < min_words).select(*out, F.lit(None).cast("long").alias("rank")))

"""How a chain of document filters interacts, in every order the filters could run.

Five filters have 32 subsets. A document survives a subset when it fails none of
its filters, which makes its fate one 32-bit word: bit s is set when it survives
subset s. Adding up each bit over all documents gives the survivors of every
subset, per part of the corpus and per label. From these 32 numbers follows what
any order of the filters keeps and removes at each step; no order is ever run.

The bits are added up for many words at once by carry-save addition: three words
become a sum and a carry word with a few bitwise operations.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ramify.llm.batches import append_columns

#: Names of the filters, in the order of their bits.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: Parts of the corpus that a task counts before it hands them on.
PARTS = 4096
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
#: The word of a document by the bits of the filters that it fails.
WORDS = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)],
                 np.uint32)


def failed_filters(text: str) -> int:
    """Bits of the filters A to D that a text fails.

    A: under 200 words. B: fewer than half of its words are distinct. C: over 2% of
    its characters are A-Z. D: it holds one of the symbols ``#$%&*|``.
    """
    body = text.encode()
    words = body.split()
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(body) - len(body.translate(None, _UPPER))) > 2 * len(text)) << 2
            | (len(body.translate(None, _SYMBOLS)) < len(body)) << 3)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(key, part, failed): the bits of the filters that each row of ``docs`` fails.

    Filter E fails a text that a row with a smaller key has as well, whether or not that
    row survives. A null text counts as empty, a null part as an empty string, and a
    null key as larger than all others.
    """
    added = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("failed", T.IntegerType())])

    def compute(batch: pa.RecordBatch) -> list:
        texts = [value or "" for value in batch.column(2).to_pylist()]
        return [pa.array([xxhash.xxh3_128_digest(value) for value in texts], pa.binary()),
                pa.array(map(failed_filters, texts), pa.int32())]

    judged = append_columns(docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias(
        "part"), F.col(text).alias("text")), added, compute, without=("text",))
    # The first row of each text is looked up by its key, so many copies of one text don't meet in one task.
    firsts = judged.groupBy("digest").agg(F.min("key").alias("_key")).withColumnRenamed("digest", "_digest")
    joined = judged.join(firsts, F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_digest")), "left")
    repeated = F.when(F.col("_digest").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return joined.select("key", "part", F.col("failed").bitwiseOR(repeated).alias("failed"))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carried = []
        while len(words) > 2:
            a, b, c = np.pad(words, (0, -len(words) % 3)).reshape(3, -1)
            carried.append(a & b | c & (a ^ b))
            words = a ^ b ^ c
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words, weight = np.concatenate(carried) if carried else words[:0], 2 * weight
    return counts


def count_survivors(judged: DataFrame) -> DataFrame:
    """(part, subset, n, good, toxic): documents that survive each subset of the filters.

    ``judged`` has part, failed and the booleans good and toxic.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict = defaultdict(lambda: np.zeros((3, SUBSETS), np.int64))

        def counted() -> pa.RecordBatch:
            names = np.repeat(np.array(list(found), object), SUBSETS)
            columns = np.stack(list(found.values()), axis=1).reshape(3, -1)
            subsets = np.tile(np.arange(SUBSETS, dtype=np.int32), len(found))
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(subsets), *map(pa.array, columns)],
                                              names=["part", "subset", "n", "good", "toxic"])

        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            group = parts.indices.to_numpy()
            order = np.argsort(group, kind="stable")
            words = WORDS[batch.column(1).to_numpy()[order]]
            good, toxic = (batch.column(i).to_numpy(zero_copy_only=False)[order] for i in (2, 3))
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
            for name, start, end in zip(parts.dictionary.take(pa.array(group[order][cuts[:-1]])).to_pylist(), cuts, cuts[1:]):
                rows = slice(start, end)
                found[name] += [bit_counts(words[rows]), bit_counts(words[rows][good[rows]]),
                                bit_counts(words[rows][toxic[rows]])]
                if len(found) >= PARTS:
                    yield counted()
        if found:
            yield counted()

    counts = judged.select("part", "failed", "good", "toxic").mapInArrow(
        count, "part string, subset int, n long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def order_report(n: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """One row per order of the filters and step, from the survivors of every subset."""
    size, everything = len(FILTERS), SUBSETS - 1
    shapley = [sum(math.factorial(s.bit_count()) * math.factorial(size - 1 - s.bit_count()) * (n[s] - n[s | 1 << f])
                   for s in range(SUBSETS) if not s >> f & 1) for f in range(size)]
    for order in itertools.permutations(range(size)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed = n[before] - n[after]
            yield ("".join(FILTERS[i] for i in order), step, n[after], removed, n[0] - n[1 << f] - removed,
                   n[everything ^ 1 << f] - n[everything], good[before] - good[after], toxic[before] - toxic[after],
                   shapley[f])
            before = after


def audit(judged: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with documents kept, removed and lost there.

    ``judged`` has part, failed and the booleans good and toxic (null: false).
    ``redundant`` counts documents that fail the step's filter but went earlier,
    ``unique_fails`` those that fail no other filter, and ``shapley`` sums what the
    filter removes over all orders. An empty table has no parts and gives no rows.
    """
    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = T.StructType([T.StructField("part", T.StringType()), T.StructField("filter_order", T.StringType()),
                           T.StructField("step", T.IntegerType()), *[T.StructField(c, T.LongType()) for c in numbers]])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(numbers)]
        for batch in batches:
            for row in batch.to_pylist():
                counts = [[s[c] for s in row["survivors"]] for c in ("n", "good", "toxic")]
                columns = zip(*((row["part"], *line) for line in order_report(*counts)))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")]
    survivors = count_survivors(judged.select("part", "failed", *flags))
    per_part = survivors.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias(
        "survivors"))
    return per_part.mapInArrow(report, schema)


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """:func:`audit` of the standard filters on ``docs``; ``labels`` has the key, quality and toxic (1 counts).

    A document with several labels is good or toxic when one of them says so.
    """
    known = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                        F.max(F.col("toxic") == 1).alias("toxic"))
    return audit(judge(docs, key, text, part).join(known, "key", "left"))

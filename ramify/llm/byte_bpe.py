"""Byte-level BPE over a whole corpus, with every distinct word encoded once.

BPE never merges across the pieces that the split pattern cuts a text into, so a
piece ("word" here) has the same ids wherever it occurs. Texts are split in
their own tasks. Blocks of documents share a word table; a document is kept as
the numbers of its words, in order. The words go to the task that their hash
names, where those of all blocks meet and each distinct one is encoded once. Their
ids then return to the blocks, and each document is put together by position.

A word that holds a large share of all text is one entry per block, so no task
gets more of it than there are blocks. Word numbers are small for frequent words
and travel compressed, at about a third of the size of the text.
"""

from __future__ import annotations

import base64
import itertools
import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ramify.llm.batches import append_columns
from ramify.llm.packing import SPLIT
from ramify.session import shuffle_partitions

#: Words after which a block of documents ends; bounds the memory of a task.
BLOCK_WORDS = 1 << 22
#: Texts of more characters are split word by word instead of into one list.
LONG_TEXT = 1 << 22
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED = 1 << 20
#: Between two words in a row of words; no byte of a UTF-8 text has this value.
_BETWEEN = b"\xff"


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordEncoder:
    """Ids of single words. Their pattern takes any text whole, so nothing is split a second time."""

    def __init__(self, ranks_file: str):
        ranks = read_ranks(ranks_file)
        self.whole, self.runs = (tiktoken.Encoding(os.path.basename(ranks_file), pat_str=pattern, mergeable_ranks=ranks,
                                                   special_tokens={}) for pattern in (r"(?s:.+)", SPLIT))

    def ids(self, word: str) -> list[int]:
        return (self.runs if has_unassigned(word) else self.whole).encode_ordinary(word)


def has_unassigned(text: str) -> bool:
    """True if a character is newer than Python's Unicode tables; other libraries may take it for a letter or not."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


def split_words(text: str, pattern: regex.Pattern) -> Iterable[str]:
    """The pieces of a text. A run without white space that ``has_unassigned`` stays whole and is left to ``tiktoken``."""
    if has_unassigned(text):
        runs = regex.findall(r" ?\S+|\s+(?!\S)|\s+", text)
        return itertools.chain.from_iterable([run] if has_unassigned(run) else pattern.findall(run) for run in runs)
    return pattern.findall(text) if len(text) < LONG_TEXT else (m.group() for m in pattern.finditer(text))


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, first all their lowest bytes, then all the next ones, compressed."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)]


class Block:
    """Documents that share a word table. ``rows`` gives them and their words as plain lists of column values."""

    def __init__(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self.keys: list = []
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, key, text: str | None, pattern: regex.Pattern) -> None:
        self.keys.append(key)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, split_words(text or "", pattern)), np.uint32))
        self.size += len(self.texts[-1])

    def rows(self, buckets: int) -> Iterator[tuple]:
        """(target, block, keys, numbers, lengths, body): first the documents, then the words of each bucket."""
        codes = np.concatenate(self.texts)
        # Frequent words get the small numbers, which compress best.
        order = np.argsort(-np.bincount(codes, minlength=len(self.numbers)), kind="stable")
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(len(order), dtype=np.uint32)
        codes = pack(number[codes])
        lengths = pack(np.array([len(t) for t in self.texts]))
        # The name follows from the content, so a repeated task gives the same one.
        block = np.uint64(xxhash.xxh3_64_intdigest(codes + lengths + repr(self.keys).encode())).astype(np.int64).item()
        yield block, block, self.keys, codes, lengths, None
        words = [word.encode() for word in self.numbers]
        words = [words[i] for i in order]
        bucket = np.fromiter((zlib.crc32(word) % buckets for word in words), np.int64, len(words))
        grouped = np.argsort(bucket, kind="stable")
        for some in np.split(grouped, np.flatnonzero(np.diff(bucket[grouped])) + 1) if words else []:
            body = zstandard.compress(_BETWEEN.join([words[i] for i in some]), 3)
            yield int(bucket[some[0]]), block, None, pack(np.diff(some, prepend=0)), None, body


def encode(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids): the token ids of every row's whole text, as ``tiktoken`` gives them without special tokens.

    A null text counts as empty and has no ids. Repeated rows and null keys come
    back as often as they went in; other columns are not read.
    """
    inputs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    buckets = 2 * shuffle_partitions(docs.sparkSession)
    kind = inputs.schema["key"].dataType
    schema = T.StructType([
        T.StructField("target", T.LongType()), T.StructField("block", T.LongType()),
        T.StructField("keys", T.ArrayType(kind)), T.StructField("numbers", T.BinaryType()),
        T.StructField("lengths", T.BinaryType()), T.StructField("body", T.BinaryType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern, block, key_type = regex.compile(SPLIT), Block(), None

        def finished() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.list_(key_type), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block.rows(buckets)), types)],
                                              names=schema.names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            texts = batch.column(1)
            for i, name in enumerate(batch.column(0).to_pylist()):
                block.add(name, texts[i].as_py(), pattern)
                if block.size >= BLOCK_WORDS:
                    yield finished()
                    block = Block()
        if block.keys:
            yield finished()

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = WordEncoder(ranks_file), {}
        for batch in batches:
            lengths, bodies = batch.column("lengths").to_pylist(), batch.column("body").to_pylist()
            for i, body in enumerate(bodies):
                if body is None:
                    continue
                ids = []
                for word in zstandard.decompress(body).split(_BETWEEN):
                    found = known.get(word)
                    if found is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        found = known[word] = encoder.ids(word.decode())
                    ids.append(found)
                lengths[i] = pack(np.array([len(x) for x in ids]))
                bodies[i] = pack(np.fromiter(itertools.chain.from_iterable(ids), np.uint32))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in schema.names[:4]], pa.array(lengths, pa.binary()),
                                              pa.array(bodies, pa.binary())], names=schema.names)

    def assemble(rows: pa.Table) -> pa.Table:
        known = [(np.cumsum(unpack(r["numbers"])), unpack(r["lengths"]), unpack(r["body"]))
                 for r in rows.filter(pa.compute.is_valid(rows["body"])).drop_columns("keys").to_pylist()]
        most = max((int(numbers[-1]) + 1 for numbers, _, _ in known), default=0)
        starts, lengths, at = np.zeros(most, np.int64), np.zeros(most, np.int64), 0
        for numbers, sizes, ids in known:
            starts[numbers] = at + np.cumsum(sizes) - sizes
            lengths[numbers] = sizes
            at += len(ids)
        values = np.concatenate([ids for _, _, ids in known]) if known else np.empty(0, np.uint32)
        parts = []
        documents = rows.filter(pa.compute.is_null(rows["body"]))
        for i in range(len(documents)):
            words, counts = (unpack(documents[c][i].as_py()) for c in ("numbers", "lengths"))
            if len(words) and (int(words.max()) >= most or not lengths[words].all()):
                raise RuntimeError("words of a block are missing: the input gave other rows when it was read again")
            ids = gather(values, starts[words], lengths[words]).astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(lengths[words])])[np.cumsum(counts)]
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            parts.append(pa.table([documents["keys"][i].values, pa.ListArray.from_arrays(offsets, pa.array(ids))],
                                  names=["key", "ids"]))
        return pa.concat_tables(parts)

    result = T.StructType([T.StructField("key", kind), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    encoded = inputs.mapInArrow(split, schema).repartition("target").mapInArrow(encode_words, schema)
    return encoded.groupBy("block").applyInArrow(assemble, result).withColumnRenamed("key", key)


def decode(tokens: DataFrame, ranks_file: str, ids: str = "ids") -> DataFrame:
    """``tokens`` plus ``decoded``, the bytes of its ids; an existing column of this name is replaced.

    Ids meet the table of token bytes, which every task holds whole: it has one
    entry per token of the vocabulary. Null ids give null, no ids give no bytes,
    and an id outside the vocabulary stops the job.
    """
    def compute(batch: pa.RecordBatch) -> list:
        table = dict(map(reversed, read_ranks(ranks_file).items())) if not tables else tables[0]
        tables[:] = [table]
        column = batch.column(batch.schema.get_field_index(ids))
        return [pa.array([None if not row.is_valid else b"".join(map(table.__getitem__, row.values.to_pylist()))
                          for row in column], pa.binary())]

    tables: list[dict] = []
    return append_columns(tokens, T.StructType([T.StructField("decoded", T.BinaryType())]), compute)

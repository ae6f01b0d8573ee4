"""Packing of tokenized examples into fixed-length training sequences.

Sequences have three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens. Each sequence is filled by the dot-product heuristic for
vector bin packing: of the waiting examples that fit, the one whose demands
point most in the direction of the room left goes in next. When none fits
whole, one is cut to fill the rest, so that only the last sequence of a
partition carries padding. Partitions pack on their own, in one pass and with a
bounded pool of waiting examples; there is no shuffle, and a task that runs
again gives the same sequences.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How byte-level BPE with this vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Texts with a white-space run of this many characters are encoded by ``tokenizers``.
LONG_RUN = 500_000
#: Examples that wait for a place at once; more only while they don't fill a sequence.
POOL = 128


def load_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file; the id after the last rank is the end-of-text mark."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def has_long_run(text: str) -> bool:
    return len(text) >= LONG_RUN and any(m.end() - m.start() >= LONG_RUN for m in re.finditer(r"\s+", text))


class TextEncoder:
    """Token ids of texts.

    ``tiktoken`` is fast but fails on a run of about a million white-space
    characters. Texts with a long run go to ``tokenizers``, which gives the same
    ids from the JSON file of the same name beside the rank file.
    """

    def __init__(self, ranks_file: str):
        self.fast = load_tokenizer(ranks_file)
        self.json_file = os.path.splitext(ranks_file)[0] + ".json"
        self.robust = None

    def ids(self, text: str | None) -> list[int]:
        """Null counts as empty, and the end-of-text mark in a text gets its own id."""
        if not text:
            return []
        if has_long_run(text):
            if self.robust is None:
                from tokenizers import Tokenizer

                self.robust = Tokenizer.from_file(self.json_file)
            return self.robust.encode(text, add_special_tokens=False).ids
        if END_OF_TEXT in text:
            return self.fast.encode(text, allowed_special="all")
        return self.fast.encode_ordinary(text)


@dataclass
class Limits:
    """Most tokens, segments and loss-bearing tokens of one sequence; each at least 1."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit of a sequence must be at least 1")


class Packer:
    """Fills sequences from a stream of examples; ``add`` and ``finish`` yield those that are full.

    A sequence is a list of (example, start, length). ``add`` takes an example's
    number of tokens and how many of the first of them bear no loss.
    """

    def __init__(self, limits: Limits, pool: int = POOL):
        self.limits, self.pool = limits, pool
        self.examples: list = []
        self.left = np.zeros((0, 3), np.int64)  # next token, tokens, tokens without loss

    def add(self, example, tokens: int, without_loss: int = 0) -> Iterator[list]:
        start = 0
        # Where loss has no limit of its own, a long example fills whole sequences alone.
        while tokens - start > self.limits.tokens and self.limits.loss_tokens >= self.limits.tokens:
            yield [(example, start, self.limits.tokens)]
            start += self.limits.tokens
        self.examples.append(example)
        self.left = np.vstack([self.left, [start, tokens, without_loss]])
        while len(self.examples) >= self.pool and self._fills_one():
            yield self._fill()

    def finish(self) -> Iterator[list]:
        while self.examples:
            yield self._fill()

    def _fills_one(self) -> bool:
        """Whether the waiting examples reach one of the limits of a sequence together."""
        start, tokens, free = self.left.T
        return bool((tokens - start).sum() >= self.limits.tokens or len(start) >= self.limits.segments
                    or np.maximum(tokens - np.maximum(start, free), 0).sum() >= self.limits.loss_tokens)

    def _fill(self) -> list:
        limits = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        room, sequence = limits.copy(), []
        while self.examples and room[0] > 0 and room[1] > 0:
            start, tokens, free = self.left.T
            demand = np.stack([tokens - start, np.ones_like(start), tokens - np.maximum(start, free)], axis=1)
            demand[:, 2] = np.maximum(demand[:, 2], 0)
            fits = (demand <= room).all(axis=1)
            if fits.any():
                score = (demand / limits) @ (room / limits)
                best = int(np.where(fits, score, -1).argmax())
                length = int(demand[best, 0])
            else:
                cuts = np.minimum(np.minimum(tokens - start, room[0]), np.maximum(0, free - start) + room[2])
                best = int(cuts.argmax())
                length = int(cuts[best])
                if length == 0:
                    break
            at = int(start[best])
            sequence.append((self.examples[best], at, length))
            room -= [length, 1, max(0, at + length - max(at, int(free[best])))]
            if at + length == tokens[best]:
                self.examples.pop(best)
                self.left = np.delete(self.left, best, axis=0)
            else:
                self.left[best, 0] += length
        return sequence


def pack(examples: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", prompt: str | None = None,
         limits: Limits = Limits(), end_id: int = 0) -> DataFrame:
    """One row per piece of an example: where it lies in the example and in its sequence, and its token ids.

    Columns: ``key``, start, length, doc_tokens, sequence_id, offset, loss_tokens
    and ids (little-endian unsigned 32-bit). An example is its prompt, its text
    and ``end_id``; tokens of the ``prompt`` column bear no loss. A null text or
    prompt counts as empty, so each row has at least the token ``end_id``.
    """
    columns = [key, text, *([prompt] if prompt else [])]
    inputs = examples.select(*columns)
    schema = T.StructType([
        T.StructField(key, inputs.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("loss_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks_file)
        packer, rows, held, key_type = Packer(limits), [], 0, None
        next_id = TaskContext.get().partitionId() << 33

        def place(sequences: Iterator[list]) -> None:
            nonlocal next_id, held
            for sequence in sequences:
                offset = 0
                for (name, ids, free), start, length in sequence:
                    rows.append((name, start, length, len(ids), next_id, offset,
                                 max(0, start + length - max(start, free)), ids[start:start + length].tobytes()))
                    offset += length
                next_id += 1
                held += offset

        def release() -> pa.RecordBatch:
            nonlocal held
            types = [key_type, *[pa.int64()] * 6, pa.binary()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)
            rows.clear()
            held = 0
            return batch

        for batch in batches:
            key_type = batch.schema.field(0).type
            texts = batch.column(1)
            prompts = batch.column(2) if prompt else None
            for i, name in enumerate(batch.column(0).to_pylist()):
                first = encoder.ids(prompts[i].as_py()) if prompts is not None else []
                ids = np.array([*first, *encoder.ids(texts[i].as_py()), end_id], "<u4")
                place(packer.add((name, ids, len(first)), len(ids), len(first)))
                if held >= 1 << 20:
                    yield release()
        place(packer.finish())
        if rows:
            yield release()

    return inputs.mapInArrow(run, schema)

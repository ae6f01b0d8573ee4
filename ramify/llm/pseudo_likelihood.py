"""Document scores from a masked language model that sees both sides of each word.

Every word is predicted from the two words before and the two after it; the sum
of the conditional log-probabilities is the document's pseudo-log-likelihood.

Every distinct word of the corpus is counted. The commonest words are classes of
their own. The others are grouped by their ending and divided into cells within
the group. The network (an embedding per neighbour position and cell, one tanh
layer) predicts the class, then the cell within its group, and the word's exact
share of its cell completes the probability. Classes and cells become more as the
vocabulary grows.

Word counts stay in a Spark table with a row per distinct word. Documents meet it
in blocks: each distinct word of a block is looked up once, however often it occurs.

Training covers the whole corpus: every word is masked once. The documents are
shuffled, and each partition trains on its own from the same start, on half of
the positions. The average of the partitions' weights starts the second half.
What the driver holds is one network and the list of the commonest words.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ramify.llm.batches import append_columns, texts_as_bytes
from ramify.llm.byte_bpe import pack, unpack
from ramify.session import materialize

HIDDEN = 16
#: Words on each side that a prediction sees.
REACH = 2
#: Bits of a word's id that come from the word; those above them come from its ending.
WORD_BITS = 48
#: Words after which a block of documents ends; bounds the memory of a task.
BLOCK_WORDS = 1 << 22
#: Training examples that are mixed and held at once.
BLOCK = 1 << 16
#: Words that are scored at once.
STEP = 1024
#: Networks that are averaged together before the driver sees them.
LANES = 16

_BEFORE_AND_AFTER = [k for k in range(-REACH, REACH + 1) if k]


def word_id(word: bytes) -> int:
    """Signed 64-bit id of a word; words with the same last two bytes agree in the upper bits."""
    upper = xxhash.xxh3_64_intdigest(word[-2:]) >> WORD_BITS
    unsigned = upper << WORD_BITS | xxhash.xxh3_64_intdigest(word) & ((1 << WORD_BITS) - 1)
    return unsigned - (1 << 64) if unsigned >> 63 else unsigned


@dataclass(frozen=True)
class Layout:
    """Numbers of common words, of groups for all others, and of cells in each group."""

    common: int
    groups: int
    inner: int

    @classmethod
    def for_vocabulary(cls, distinct_words: int) -> Layout:
        """All three grow with the logarithm of the vocabulary."""
        bits = max(1, distinct_words.bit_length())
        return cls(6 * bits, 2 * bits, 4 * bits)

    @property
    def cells(self) -> int:
        return self.common + self.groups * self.inner


def split_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per block of documents; words are split at ASCII white space and A-Z is lower-cased.

    ``codes`` and ``lengths`` give the documents as numbers of the block's words,
    ``words`` and ``counts`` the words' ids and how often the block has them.
    """
    inputs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([T.StructField("block", T.LongType()),
                           T.StructField("keys", T.ArrayType(inputs.schema["key"].dataType)),
                           *[T.StructField(name, T.BinaryType()) for name in ("codes", "lengths", "words", "counts")]])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            codes, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
            packed, sizes = pack(codes), pack(lengths)
            # The name follows from the content, so a repeated task gives the same one.
            name = xxhash.xxh3_64_intdigest(packed + sizes + repr(keys).encode()) >> 1
            words = np.fromiter(map(word_id, numbers), "<i8", len(numbers)).tobytes()
            counts = pack(np.bincount(codes, minlength=len(numbers)))
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([keys], pa.list_(key_type)),
                                               *[pa.array([c]) for c in (packed, sizes, words, counts)]], names=schema.names)

        numbers, keys, texts, size = defaultdict(itertools.count().__next__), [], [], 0
        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, words in zip(batch.column(0).to_pylist(), texts_as_bytes(batch.column(1))):
                keys.append(name)
                texts.append(np.fromiter(map(numbers.__getitem__, (words or b"").lower().split()), np.uint32))
                size += len(texts[-1])
                if size >= BLOCK_WORDS:
                    yield finished()
                    numbers, keys, texts, size = defaultdict(itertools.count().__next__), [], [], 0
        if keys:
            yield finished()

    return inputs.mapInArrow(split, schema)


def words_of_blocks(blocks: DataFrame) -> DataFrame:
    """(block, word, code, n): a row for every distinct word of every block."""
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*[c.to_pylist() for c in batch.columns]):
                ids = np.frombuffer(words, "<i8")
                yield pa.RecordBatch.from_pydict({"block": np.full(len(ids), block), "word": ids,
                                                  "code": np.arange(len(ids), dtype=np.int32),
                                                  "n": unpack(counts).astype(np.int64)})

    return blocks.select("block", "words", "counts").mapInArrow(unfold, "block long, word long, code int, n long")


def place_words(counts: DataFrame) -> tuple[DataFrame, Layout]:
    """(word, n, cell): ``counts`` with the cell of every word."""
    layout = Layout.for_vocabulary(counts.count())
    commonest = counts.orderBy(F.desc("n"), "word").limit(layout.common).select("word").collect()
    common = counts.sparkSession.createDataFrame([(r.word, i) for i, r in enumerate(commonest)], "word long, place int")
    group = F.shiftrightunsigned("word", WORD_BITS) % layout.groups
    inner = F.col("word").bitwiseAND((1 << WORD_BITS) - 1) % layout.inner
    cell = F.coalesce("place", layout.common + group * layout.inner + inner).cast("int")
    return counts.join(F.broadcast(common), "word", "left").select("word", "n", cell.alias("cell")), layout


def tokenize(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, Layout]:
    """(key, cells, share): every document's words as little-endian 16-bit cells, and the sum of their log shares."""
    blocks = materialize(split_blocks(docs, key, text))
    words = words_of_blocks(blocks)
    placed, layout = place_words(materialize(words.groupBy("word").agg(F.sum("n").alias("n"))))
    totals = np.ones(layout.cells)
    for r in placed.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # as many rows as the layout has cells
        totals[r.cell] = r.n
    found = words.drop("n").join(placed, "word").select(F.col("block").alias("home"), "code", "cell", "n")

    def assemble(documents: pa.Table, known: pa.Table) -> pa.Table:
        codes = known["code"].to_numpy()
        cell, share = np.zeros(codes.max(initial=-1) + 1, "<u2"), np.zeros(codes.max(initial=-1) + 1)
        cell[codes] = known["cell"].to_numpy()
        share[codes] = np.log(known["n"].to_numpy() / totals[known["cell"].to_numpy()])
        parts = []
        for i in range(len(documents)):
            ends = np.cumsum(unpack(documents["lengths"][i].as_py()), dtype=np.int64)
            own = np.split(unpack(documents["codes"][i].as_py()), ends[:-1])
            parts.append(pa.table([documents["keys"][i].values, pa.array([cell[c].tobytes() for c in own], pa.binary()),
                                   pa.array([share[c].sum() for c in own], pa.float64())], names=["key", "cells", "share"]))
        return pa.concat_tables(parts)

    result = T.StructType([T.StructField("key", docs.select(key).schema[0].dataType), T.StructField("cells", T.BinaryType()),
                           T.StructField("share", T.DoubleType())])
    documents = blocks.select("block", "keys", "codes", "lengths")
    tokens = documents.groupBy("block").cogroup(found.groupBy("home")).applyInArrow(assemble, result)
    return tokens.withColumnRenamed("key", key), layout


def log_chances(z: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-chance of the chosen row in each column of scores, which are overwritten.

    Scores have a column per target, so that steps over all classes run along the memory.
    """
    z -= z.max(axis=0)
    own = z[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(z, out=z).sum(axis=0))


def errors(z: np.ndarray, chosen: np.ndarray, examples: int) -> np.ndarray:
    """Chance of every row minus 1 for the chosen one, as a share of ``examples``; the scores are overwritten."""
    z -= z.max(axis=0)
    np.exp(z, out=z)
    z *= 1 / (examples * z.sum(axis=0))
    z[chosen, np.arange(len(chosen))] -= np.float32(1 / examples)
    return z


class WindowNetwork:
    """``embed`` has a table per neighbour position; the cell after the last one stands for the edge of the text.

    ``outer`` leads to the classes and ``inner`` to the cells of a group. Their last rows are the biases:
    one row for all classes, and one for each group.
    """

    def __init__(self, layout: Layout, weights: np.ndarray | None = None):
        self.layout = layout
        shapes = [(2 * REACH * (layout.cells + 1), HIDDEN), (HIDDEN + 1, layout.common + layout.groups),
                  (HIDDEN + layout.groups, layout.inner)]
        ends = np.cumsum([0, *[int(np.prod(s)) for s in shapes]])
        if weights is None:
            weights = np.random.default_rng(3).normal(0, 0.1, ends[-1])
        self.weights = [weights[a:b].reshape(s).astype(np.float32) for a, b, s in zip(ends, ends[1:], shapes)]
        self.embed, self.outer, self.inner = self.weights

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def rows(self, context: np.ndarray) -> np.ndarray:
        """Row of ``embed`` for each neighbour."""
        return context + np.arange(2 * REACH) * (self.layout.cells + 1)

    def hidden(self, rows: np.ndarray) -> np.ndarray:
        total = self.embed.take(rows[:, 0], axis=0)
        for k in range(1, 2 * REACH):
            total += self.embed.take(rows[:, k], axis=0)
        return np.tanh(total, out=total)

    def inputs(self, hidden: np.ndarray, target: np.ndarray) -> tuple:
        """Inputs of ``outer`` and the target's class, which targets are grouped, and inputs of ``inner`` and the cell of those."""
        grouped = np.flatnonzero(target >= self.layout.common)
        group, cell = np.divmod(target[grouped] - self.layout.common, self.layout.inner)
        known = target.copy()
        known[grouped] = self.layout.common + group
        member = (group[:, None] == np.arange(self.layout.groups)).astype(np.float32)
        return (np.concatenate([hidden, np.ones((len(hidden), 1), np.float32)], axis=1), known, grouped,
                np.concatenate([hidden.take(grouped, axis=0), member], axis=1), cell)

    def log_chance(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target cell."""
        seen, known, grouped, seen_inside, cell = self.inputs(self.hidden(self.rows(context)), target)
        chance = log_chances(self.outer.T @ seen.T, known)
        chance[grouped] += log_chances(self.inner.T @ seen_inside.T, cell)
        return chance

    def learn(self, examples: np.ndarray, memory: list[np.ndarray], rate: float = 0.1, batch: int = 1024) -> None:
        """One pass of Adagrad over rows of (neighbours, target); ``memory`` holds the squared gradients."""
        for start in range(0, len(examples), batch):
            part = examples[start:start + batch]
            rows = self.rows(part[:, :-1])
            hidden = self.hidden(rows)
            seen, known, grouped, seen_inside, cell = self.inputs(hidden, part[:, -1])
            outer = errors(self.outer.T @ seen.T, known, len(part))
            inner = errors(self.inner.T @ seen_inside.T, cell, len(part))
            back = outer.T @ self.outer[:HIDDEN].T
            back[grouped] += inner.T @ self.inner[:HIDDEN].T
            back *= 1 - hidden * hidden
            grads = [(outer @ seen).T, (inner @ seen_inside).T]
            # Only the embeddings of this batch's neighbours change.
            order = np.argsort(rows, axis=None)
            sorted_rows = rows.ravel()[order]
            starts = np.flatnonzero(np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1]]))
            touched, by_row = sorted_rows[starts], back.take(order // (2 * REACH), axis=0)
            # As complex numbers, two columns are added at a time.
            grad = np.add.reduceat(by_row.view(np.complex64), starts).view(np.float32)
            squares = memory[0].take(touched, axis=0) + grad * grad
            memory[0][touched] = squares
            self.embed[touched] = self.embed.take(touched, axis=0) - rate * grad / np.sqrt(squares + 1e-8)
            for weights, grad, squares in zip(self.weights[1:], grads, memory[1:]):
                squares += grad * grad
                weights -= rate * grad / np.sqrt(squares + 1e-8)

    def log_likelihoods(self, documents: list[np.ndarray]) -> np.ndarray:
        """Summed log-probability of the cells of each document."""
        # Edges between the documents keep them apart, so that short ones share the steps.
        edge = np.full(REACH, self.layout.cells, "<u2")
        joined = np.concatenate([edge, *[part for own in documents for part in (own, edge)]])
        words, owners = np.flatnonzero(joined != self.layout.cells), np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        totals = np.zeros(len(documents))
        for start in range(0, len(words), STEP):
            rows = neighbours(joined, words[start:start + STEP], self.layout.cells)
            own = owners[start:start + STEP]
            totals[own[0]:own[-1] + 1] += np.bincount(own - own[0], self.log_chance(rows[:, :-1], rows[:, -1]))
        return totals


def neighbours(cells: np.ndarray, positions: np.ndarray, edge: int) -> np.ndarray:
    """Cells of the words around each position, then the position's own; ``edge`` lies beyond both ends."""
    around = positions[:, None] + np.array([*_BEFORE_AND_AFTER, 0])
    inside = (around >= 0) & (around < len(cells))
    return np.where(inside, cells.take(around, mode="clip").astype(np.int64), edge)


def mixed(tokens: DataFrame) -> DataFrame:
    """``tokens``, shuffled so that each partition has documents of all kinds."""
    # Copies of a text have equal hashes; the partition they come from spreads them.
    marked = tokens.select("*", F.xxhash64("cells").alias("_mix"), F.spark_partition_id().alias("_origin"))
    return marked.repartition("_mix", "_origin").drop("_mix", "_origin")


def targets(documents: Iterable[bytes], edge: int, turn: int, turns: int) -> Iterator[np.ndarray]:
    """Neighbours and target of every ``turns``-th position from ``turn`` on, in blocks of bounded size."""
    held, size = [], 0
    for document in documents:
        own = np.frombuffer(document, "<u2")
        for start in range(turn, len(own), turns * BLOCK):
            held.append(neighbours(own, np.arange(start, min(start + turns * BLOCK, len(own)), turns), edge))
            size += len(held[-1])
            if size >= BLOCK:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def train(documents: DataFrame, layout: Layout, turns: int = 2) -> WindowNetwork:
    """Train in every partition of ``documents``, rows of cells, and average, weighted by examples, after each turn.

    Each turn masks its own share of the positions, so all turns together mask every word once.
    """
    network = WindowNetwork(layout)
    for turn in range(turns):
        start = network.flat()

        def learn(batches, start=start, turn=turn):
            own, seen = WindowNetwork(layout, start), 0
            memory = [np.zeros_like(w) for w in own.weights]
            rows = (cells.as_py() for batch in batches for cells in batch.column(0))
            for part in targets(rows, layout.cells, turn, turns):
                own.learn(np.random.default_rng(1).permutation(part), memory)
                seen += len(part)
            if seen:
                yield pa.RecordBatch.from_pydict({"n": [seen], "weights": [(own.flat() * float(seen)).tobytes()]})

        def add_up(batches):
            total, seen = 0, 0
            for batch in batches:
                for n, weights in zip(*[c.to_pylist() for c in batch.columns]):
                    total, seen = total + np.frombuffer(weights, np.float32).astype(np.float64), seen + n
            if seen:
                yield pa.RecordBatch.from_pydict({"n": [seen], "weights": [total.tobytes()]})

        trained = materialize(documents.mapInArrow(learn, "n long, weights binary"))
        sums = trained.coalesce(LANES).mapInArrow(add_up, "n long, weights binary").collect()
        if sums:
            network = WindowNetwork(layout, sum(np.frombuffer(r.weights, np.float64) for r in sums) / sum(r.n for r in sums))
    return network


def score(tokens: DataFrame, network: WindowNetwork) -> DataFrame:
    """``tokens`` without cells and share, plus log_likelihood, mean_log_likelihood and n_words."""
    added = T.StructType([T.StructField("log_likelihood", T.DoubleType()),
                          T.StructField("mean_log_likelihood", T.DoubleType()), T.StructField("n_words", T.LongType())])

    def compute(batch: pa.RecordBatch) -> list:
        documents = [np.frombuffer(c, "<u2") for c in batch.column(batch.schema.get_field_index("cells")).to_pylist()]
        lengths = np.array([len(d) for d in documents], np.int64)
        totals = batch.column(batch.schema.get_field_index("share")).to_numpy() + network.log_likelihoods(documents)
        mean = pa.array(totals / np.maximum(lengths, 1), mask=lengths == 0)
        return [pa.array(totals), mean, pa.array(lengths)]

    return append_columns(tokens, added, compute, without=("cells", "share"))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, log_likelihood, mean_log_likelihood, n_words) for every row of ``docs``.

    The network is trained on the same table. A null text and one without words
    have 0 words, log-likelihood 0 and a null mean.
    """
    tokens, layout = tokenize(docs, key, text)
    tokens = materialize(mixed(tokens))
    return score(tokens, train(tokens.select("cells"), layout))

"""Language identification with a small byte convolutional network.

A text is read as UTF-8 bytes in windows of fixed length. Filters of several
widths slide over each window, max pooling keeps each filter's strongest
response and a softmax layer turns these into language probabilities. A
document's prediction averages the log-probabilities of all its windows, so the
whole text counts. The first layer works on one-hot bytes, which makes a filter
a table lookup per position. The network is trained in numpy on a bounded
sample of labelled documents and travels to the tasks as a few hundred kB.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ramify.llm.batches import append_columns, texts_as_bytes

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows that one numpy step works on; bounds a worker's memory for texts of any length.
STEP = 512


@dataclass
class ByteConvNet:
    """``tables[w][j]`` is the response (256 bytes x filters) of width ``w`` at offset ``j``."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def pool(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response and its position for each window and filter."""
        best, where = [], []
        for width in WIDTHS:
            span = windows.shape[1] - width + 1
            seen = self.tables[width][0].take(windows[:, :span], axis=0)
            for j in range(1, width):
                seen += self.tables[width][j].take(windows[:, j:j + span], axis=0)
            at = seen.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(seen, at[:, None, :], axis=1)[:, 0])
        return np.hstack(best) + self.bias, np.hstack(where)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """Strongest responses only; the plain maximum is cheaper than its position."""
        best = []
        for width in WIDTHS:
            span = windows.shape[1] - width + 1
            seen = self.tables[width][0].take(windows[:, :span], axis=0)
            for j in range(1, width):
                seen += self.tables[width][j].take(windows[:, j:j + span], axis=0)
            best.append(seen.max(axis=1))
        return np.hstack(best) + self.bias

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.dense + self.offset
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def to_windows(text: bytes) -> np.ndarray:
    """The text in rows of ``WINDOW`` bytes, the last one filled up with spaces."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


def train(windows: list[np.ndarray], labels: list[str], epochs: int = 4, seed: int = 7) -> ByteConvNet:
    """Fit the network with Adam; ``windows`` holds those of one text for each label."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    x = np.vstack(windows)
    y = np.repeat([languages.index(label) for label in labels], [len(w) for w in windows])
    total = FILTERS * len(WIDTHS)
    params = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    params |= {"bias": np.zeros(total, np.float32), "offset": np.zeros(len(languages), np.float32),
               "dense": rng.normal(0, 0.2, (total, len(languages))).astype(np.float32)}
    first = {k: np.zeros_like(v) for k, v in params.items()}
    second = {k: np.zeros_like(v) for k, v in params.items()}
    # Rare languages weigh as much as common ones.
    counts = np.bincount(y, minlength=len(languages))
    weight = (len(y) / (len(languages) * np.maximum(counts, 1))).astype(np.float32)
    net, step = _network(languages, params), 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(order), 64):
            rows = order[start:start + 64]
            xb, yb = x[rows], y[rows]
            pooled, where = net.pool(xb)
            error = np.exp(net.log_probabilities(pooled))
            error[np.arange(len(yb)), yb] -= 1
            error *= (weight[yb] / len(yb))[:, None]
            back = (error @ params["dense"].T) * (pooled > 0)
            grads = {"dense": np.maximum(pooled, 0).T @ error, "offset": error.sum(0), "bias": back.sum(0)}
            for k, width in enumerate(WIDTHS):
                cols = slice(k * FILTERS, (k + 1) * FILTERS)
                grad = np.zeros_like(params[width])
                for j in range(width):
                    seen = np.take_along_axis(xb, where[:, cols] + j, axis=1)
                    np.add.at(grad[j], (seen, np.arange(FILTERS)[None, :]), back[:, cols])
                grads[width] = grad
            step += 1
            for k, grad in grads.items():
                first[k] += 0.1 * (grad - first[k])
                second[k] += 0.001 * (grad * grad - second[k])
                params[k] -= 0.01 * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return net


def _network(languages: list[str], params: dict) -> ByteConvNet:
    return ByteConvNet(languages, {w: params[w] for w in WIDTHS}, params["bias"], params["dense"], params["offset"])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        max_documents: int = 3000) -> ByteConvNet | None:
    """Train on about ``max_documents`` rows of ``labelled``; None if no row has a text and a label.

    Every language gets an equal share of the sample, and all its rows if it has fewer,
    so a rare language is learned from a table of any size. Rows are drawn by a hash
    of their key: the sample is the same in every run. The whole text of each drawn row
    counts; tasks cut it into windows.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).cast("string").alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}  # one per language
    if not rows:
        return None
    quota, whole = max(1, max_documents // len(rows)), 1 << 40
    # A language with up to twice its share is used whole, so that chance can't leave it out.
    limits = F.create_map(*[F.lit(x) for name, n in rows.items() for x in (
        name, whole if n <= 2 * quota else whole * quota // n + 1)])
    sample = known.where(F.pmod(F.xxhash64("key", F.lit(11)), F.lit(whole)) < limits[F.col("lang")])

    def cut(batch: pa.RecordBatch) -> list:
        return [pa.array([to_windows(t).tobytes() for t in texts_as_bytes(batch.column(1))], pa.binary())]

    pieces = append_columns(sample.select("lang", "text"),
                            T.StructType([T.StructField("windows", T.BinaryType())]), cut, without=("text",))
    picked = sorted((r["lang"], bytes(r["windows"])) for r in pieces.collect())
    if not picked:
        return None
    return train([np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for _, w in picked], [name for name, _ in picked])


def identify_language(docs: DataFrame, net: ByteConvNet | None, text: str = "text",
                      without: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (the mean window's probability, 0 to 1).

    A null text, a text without any letter, and every text when ``net`` is None
    get ``und`` with score 0. Equal probabilities go to the first language in
    alphabetical order. Existing columns of these two names are replaced, and
    those named in ``without`` are left out of the result.
    """
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def compute(batch: pa.RecordBatch) -> list:
        letter = regex.compile(r"\p{L}")
        column = batch.column(batch.schema.get_field_index(text))
        names, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
        if net is None:
            return [pa.array(names, pa.string()), pa.array(scores)]
        total, owners, waiting, held = np.zeros((len(column), len(net.languages))), [], [], 0
        count = np.zeros(len(column))

        def flush() -> None:
            rows, owner = np.vstack(waiting), np.repeat(owners, [len(w) for w in waiting])
            for start in range(0, len(rows), STEP):
                part = slice(start, start + STEP)
                np.add.at(total, owner[part], net.log_probabilities(net.strongest(rows[part])))
            waiting.clear()
            owners.clear()

        for i, value in enumerate(texts_as_bytes(column)):
            if value is None or not letter.search(value.decode("utf-8", "replace")):
                continue
            waiting.append(to_windows(value))
            owners.append(i)
            count[i] = len(waiting[-1])
            held += len(waiting[-1])
            if held >= STEP:
                flush()
                held = 0
        if waiting:
            flush()
        mean = np.exp(total / np.maximum(count, 1)[:, None])
        mean /= mean.sum(axis=1, keepdims=True)
        for i in np.flatnonzero(count):
            best = int(mean[i].argmax())
            names[i], scores[i] = net.languages[best], mean[i, best]
        return [pa.array(names, pa.string()), pa.array(scores)]

    return append_columns(docs, added, compute, without)


def held_out(key: str = "doc_id") -> Column:
    """True for the third of all keys that training never sees; a null key counts as an empty one."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1

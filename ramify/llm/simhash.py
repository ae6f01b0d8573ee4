"""SimHash near-duplicate groups by the general pigeonhole principle.

A document's fingerprint sums the hash bits of its word shingles. Two
documents are linked when their fingerprints differ in at most ``max_distance``
bits, and groups are the connected components of these links.

Finding the links follows the general pigeonhole principle. The 64 bits are
grouped into parts so that correlated bits share one part. If part ``i``
tolerates ``t_i`` differing bits and the tolerances sum to
``max_distance - parts + 1``, every linked pair agrees within ``t_i`` in at
least one part (a tolerance of -1 means that the part is not probed at all).
Dynamic programming picks the tolerances with the fewest expected candidates,
estimated from bit statistics of all fingerprints. Fingerprints that meet in a
probe are then verified.

Verification never compares all pairs of a bucket. Two codes are within
distance 2r exactly when some code lies within r of both, so each member emits
the codes around itself and members that emit the same one are linked to the
smallest. Work and output stay proportional to the number of fingerprints, also
for thousands of near copies.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ramify.llm.batches import append_columns, texts_as_bytes
from ramify.operators.graph import connected_components
from ramify.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text: bit b is 1 if it is set in over half of all shingle hashes.

    Words are split at ASCII white space and A-Z is lower-cased. A text with
    fewer words than ``shingle`` is one shingle; without words it gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    count, ones = 0, np.zeros(BITS, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64)
    for start in range(0, len(hashes), 8192):
        part = hashes[start:start + 8192]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(part)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` without the text, plus ``simhash``, the 64-bit fingerprint as a signed long; null texts count as empty."""
    def compute(batch: pa.RecordBatch) -> list:
        column = batch.column(batch.schema.get_field_index(text))
        codes = np.fromiter((fingerprint(t, shingle) for t in texts_as_bytes(column)), np.uint64, len(column))
        return [pa.array(codes.view(np.int64))]

    return append_columns(docs, T.StructType([T.StructField("simhash", T.LongType())]), compute, without=(text,))


def bit_statistics(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of codes and how many have bits i and j both set, over all rows (64 x 64 counts)."""
    def count(batches):
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint8)
                                 .reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_pydict({"n": [rows], "both": [total.ravel().astype(np.int64).tolist()]},
                                         schema=pa.schema([("n", pa.int64()), ("both", pa.list_(pa.int64()))]))

    parts = codes.select("code").mapInArrow(count, "n long, both array<long>")
    cells = parts.select("n", F.posexplode("both")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("c"))
    found = cells.collect()  # 4,096 rows at any input size
    both = np.zeros(BITS * BITS)
    for row in found:
        both[row.pos] = row.c
    return (found[0].n if found else 0), both.reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of nearly equal size; each group grows by the bit most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(free, key=lambda b: (related[b, sorted(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def choose_tolerances(n: int, both: np.ndarray, groups: list[list[int]], max_distance: int) -> list[int]:
    """Tolerances per group that sum to ``max_distance - groups + 1`` with the fewest expected candidates.

    Two random codes differ in bit b with probability 2p(1-p); the chance that
    they differ in at most t bits of a group follows by convolution.
    """
    share = np.diag(both) / max(n, 1)
    costs = []
    for group in groups:
        chance = np.array([1.0])
        for b in group:
            differ = 2 * share[b] * (1 - share[b])
            chance = np.convolve(chance, [1 - differ, differ])
        within = np.cumsum(chance)
        # A wider tolerance also sends more probes per code.
        probes = np.cumsum([_choose(len(group), t) for t in range(max_distance + 1)])
        costs.append([0.0] + [n * within[min(t, len(group))] + probes[t] for t in range(max_distance + 1)])
    best = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, picked) in best.items():
            for t in range(-1, max_distance + 1):
                option = (spent + cost[t + 1], [*picked, t])
                if used + t not in following or option < following[used + t]:
                    following[used + t] = option
        best = following
    return best[max_distance - len(groups) + 1][1]


def _choose(n: int, k: int) -> int:
    return len(list(combinations(range(n), k)))


def _flips(bits: list[int], most: int) -> np.ndarray:
    """Masks that flip up to ``most`` of the given bits."""
    return np.array([sum(1 << b for b in some) for k in range(most + 1) for some in combinations(bits, k)], np.uint64)


def candidate_buckets(codes: DataFrame, groups: list[list[int]], tolerances: list[int]) -> DataFrame:
    """(part, value, code): every code under the part values within the part's tolerance."""
    probes = [(k, np.uint64(sum(1 << b for b in group)), _flips(group, t))
              for k, (group, t) in enumerate(zip(groups, tolerances)) if t >= 0]
    schema = pa.schema([("part", pa.int32()), ("value", pa.int64()), ("code", pa.int64())])

    def emit(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for k, mask, flips in probes:
                value = ((own & mask)[:, None] ^ flips[None, :]).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(value), k, np.int32)), pa.array(value.view(np.int64)),
                     pa.array(np.repeat(own, len(flips)).view(np.int64))], schema=schema)

    return codes.select("code").mapInArrow(emit, "part int, value long, code long")


def shared_centres(codes: DataFrame, max_distance: int) -> DataFrame:
    """(centre, side, code): rows of two codes meet in a (centre, side) exactly if they are within the distance.

    For an even distance the centres are the codes within half of it. For an odd
    one they are the edges of the code cube next to those, named by their lower
    end and the bit they flip.
    """
    flips = _flips(list(range(BITS)), max_distance // 2)
    sides = [None] if max_distance % 2 == 0 else list(range(BITS))
    schema = pa.schema([("centre", pa.int64()), ("side", pa.int32()), ("code", pa.int64())])

    def emit(batches):
        for batch in batches:
            whole = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for start in range(0, len(whole), 4096):
                own = whole[start:start + 4096]
                near = (own[:, None] ^ flips[None, :]).ravel()
                code = pa.array(np.repeat(own, len(flips)).view(np.int64))
                for side in sides:
                    centre = near if side is None else near & ~np.uint64(1 << side)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(centre.view(np.int64)),
                         pa.array(np.full(len(near), -1 if side is None else side, np.int32)), code], schema=schema)

    return codes.select("code").mapInArrow(emit, "centre long, side int, code long")


def links(codes: DataFrame, max_distance: int = 2, parts: int = 3) -> DataFrame:
    """(src, dst): links between distinct codes whose components equal those of all pairs within the distance."""
    n, both = bit_statistics(codes)
    groups = group_bits(n, both, parts)
    tolerances = choose_tolerances(n, both, groups, max_distance)
    buckets = candidate_buckets(codes, groups, tolerances).groupBy("part", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("code").alias("src"), F.max("code").alias("dst"))
    met = materialize(buckets.where(F.col("n") > 1))
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    pairs = met.where((F.col("n") == 2) & (apart <= max_distance)).select("src", "dst")
    crowded = met.where(F.col("n") > 2).select("part", "value")
    members = candidate_buckets(codes, groups, tolerances).join(crowded, ["part", "value"], "left_semi") \
        .select("code").distinct()
    # A centre has few codes around it (65 within one bit), so these lists are short for any input.
    stars = shared_centres(members, max_distance).groupBy("centre", "side").agg(
        F.min("code").alias("src"), F.collect_list("code").alias("around")).where(F.size("around") > 1)
    spokes = stars.select("src", F.explode("around").alias("dst")).where("src != dst")
    return pairs.unionByName(spokes).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """(key, simhash, component_id): each row's fingerprint and the smallest key in its group.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows
    that repeat a key are returned each. An empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs.select(key, text), text, shingle))
    codes = materialize(marked.groupBy(F.col("simhash").alias("code")).agg(F.min(key).alias("first")))
    ends = links(codes, max_distance)
    grouped = connected_components(ends.select(F.col("src").alias("id")).union(ends.select("dst")).distinct(), ends)
    rooted = codes.join(grouped.withColumnRenamed("id", "code"), "code", "left").select(
        "code", "first", F.coalesce("component", "code").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("code", "root").join(smallest, "root").select(F.col("code").alias("simhash"), "component_id")
    return marked.join(materialize(named), "simhash").select(key, "simhash", "component_id")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each group keeps the row with its smallest key.

    Keys are expected to be unique. Rows with a null key stay.
    """
    groups = near_duplicates(docs, key, text, **options)
    extra = materialize(groups.where(F.col(key) != F.col("component_id")).select(key).distinct())
    return docs.join(extra, key, "left_anti").select(*[f"`{c}`" for c in docs.columns])

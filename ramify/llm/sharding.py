"""Contiguous shards whose largest one is as small as possible.

Rows with the same text form a group that is never divided. Groups are ordered
by their hash and cut into contiguous shards; a binary search finds the
smallest capacity for which greedy filling needs no more shards than there are.
Within that capacity each cut then goes where it leaves the shards most even, so
that the last one doesn't pay for the others.

Group sizes never come to the driver as a whole. The search runs on blocks of
neighbouring groups (a hash range and its total). Any cut's place is known to
within a few blocks, and only those are divided further, until every block that
could hold a cut is a single group. The capacity is then exactly the one that a
search over all groups would find, from a few thousand block totals per step.

A group at least as large as an average shard takes a shard for itself, and the
rest is cut into the remaining shards.
"""

from __future__ import annotations

import math
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ramify.session import materialize

#: Groups are ordered by this many bits of their hash.
HASH_BITS = 62
FIRST_BITS, NEXT_BITS = 12, 6
#: Rows that are numbered together within a shard.
ROWS_PER_SLICE = 50_000


def shards_needed(ends: list[int], capacity: int, done: int = 0) -> float:
    """Shards that greedy filling needs for the blocks from ``done`` on; infinite if a block is too large.

    ``ends`` are the running totals of the block sizes.
    """
    shards = 0
    while done < len(ends):
        until = bisect_right(ends, (ends[done - 1] if done else 0) + capacity)
        if until == done:
            return math.inf
        done, shards = until, shards + 1
    return shards


def even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Number of blocks before the second and each later shard.

    Each cut goes to the place nearest to an equal share of what is left if the
    rest still fits, and otherwise as far as the capacity allows.
    """
    cuts, done = [], 0
    for left in range(shards, 1, -1):
        filled = ends[done - 1] if done else 0
        reach = bisect_right(ends, filled + capacity)
        if reach == len(ends) and len(ends) - done <= 1:
            break
        share = filled + (ends[-1] - filled) / left
        near = bisect_right(ends, share)
        near = min((min(max(i, done + 1), reach) for i in (near, near + 1)), key=lambda i: abs(ends[i - 1] - share))
        done = near if shards_needed(ends, capacity, near) < left else reach
        if done == len(ends):
            break
        cuts.append(done)
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Smallest capacity for which greedy filling of undivided ``sizes`` needs at most ``shards`` shards."""
    ends = _running(sizes)
    low, high = max(sizes, default=0), ends[-1] if ends else 0
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _running(sizes: list[int]) -> list[int]:
    total, ends = 0, []
    for size in sizes:
        total += size
        ends.append(total)
    return ends


def _unsettled(blocks: list[tuple[int, int, int, int]], shards: int, largest: int) -> list[int]:
    """Positions of the blocks of several groups in which some cut may lie."""
    sizes = [b[2] for b in blocks]
    ends = _running(sizes)
    least = max(largest, -(-ends[-1] // shards))
    wide = [i for i, b in enumerate(blocks) if b[3] > 1 and b[2] > least]
    if wide:
        return wide
    most = smallest_capacity(sizes, shards)
    # The k-th cut lies between the block cuts at the least capacity and k full shards of the largest.
    open_blocks, done = set(), 0
    for k in range(1, shards):
        filled = ends[done - 1] if done else 0
        done = bisect_right(ends, filled + least)
        i = done
        while i < len(blocks) and ends[i] - sizes[i] <= k * most:
            if blocks[i][3] > 1:
                open_blocks.add(i)
            i += 1
    return sorted(open_blocks)


def find_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Order values at which the second and later shards begin. ``groups`` has (place, bytes), one row per group."""
    def totals(chosen: DataFrame, shift: int) -> list[tuple[int, int, int, int]]:
        found = chosen.groupBy(F.shiftright("place", shift).alias("block")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
        return sorted((r["block"] << shift, shift, r["bytes"], r["n"]) for r in found)

    blocks = totals(groups, HASH_BITS - FIRST_BITS)
    largest = groups.agg(F.max("bytes")).first()[0] or 0
    while blocks and (chosen := _unsettled(blocks, shards, largest)):
        # All chosen blocks are divided by one job for each width that they have.
        parts = []
        for shift in sorted({blocks[i][1] for i in chosen}):
            starts = [blocks[i][0] >> shift for i in chosen if blocks[i][1] == shift]
            parts += totals(groups.where(F.shiftright("place", shift).isin(starts)), max(0, shift - NEXT_BITS))
        taken = set(chosen)
        blocks = sorted([b for i, b in enumerate(blocks) if i not in taken] + parts)
    if not blocks:
        return []
    sizes = [b[2] for b in blocks]
    return [blocks[c][0] for c in even_cuts(_running(sizes), smallest_capacity(sizes, shards), shards)]


def oversized(groups: DataFrame, shards: int) -> list[int]:
    """Groups that are at least as large as the average of the shards left, largest first."""
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    alone = []
    for row in groups.orderBy(F.desc("bytes"), "place").limit(shards - 1).collect():
        if row["bytes"] * (shards - len(alone)) < total:
            break
        alone.append(row["place"])
        total -= row["bytes"]
    return alone


def text_place(text: Column) -> Column:
    """Place of a text's group in the order; equal texts share it."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - HASH_BITS)


def assign_shards(rows: DataFrame, shards: int, place: str = "place", size: str = "size") -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1). Shards may stay empty when there are few groups."""
    groups = materialize(rows.groupBy(F.col(place).alias("place")).agg(F.sum(size).alias("bytes")))
    alone = oversized(groups, shards)
    rest = groups.where(~F.col("place").isin(alone)) if alone else groups
    cuts = find_cuts(rest, shards - len(alone))
    number = F.lit(len(alone))
    for cut in cuts:
        number = number + (F.col(place) >= cut).cast("int")
    for k, group in enumerate(alone):
        number = F.when(F.col(place) == group, F.lit(k)).otherwise(number)
    return rows.withColumn("shard", number)


def number_slots(rows: DataFrame, key: str, slices: int) -> DataFrame:
    """``rows`` plus ``slot``: 0, 1, ... within each shard, numbered in ``slices`` parts per shard."""
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(key, "size"), F.lit(slices)).cast("int"))
    counts = sliced.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_slice").orderBy(key, "size", "text_crc32")
    return sliced.withColumn("_at", F.row_number().over(within)).join(offsets, ["shard", "_slice"]).withColumn(
        "slot", (F.col("_before") + F.col("_at") - 1).cast("long")).drop("_slice", "_at", "_before")


def shard_texts(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text",
                overhead: int = 8) -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus ``overhead``; a null text has
    length 0 and the checksum of an empty one. Equal texts share a shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(
        key, (F.octet_length(body) + overhead).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), text_place(body).alias("place")))
    slices = rows.count() // (shards * ROWS_PER_SLICE) + 8
    return number_slots(assign_shards(rows, shards), key, slices).select(key, "size", "text_crc32", "shard", "slot")

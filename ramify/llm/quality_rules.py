"""Quality rules as a short-circuit cascade.

Every rule names a reason to reject a text. A row leaves the cascade at the
first rule that rejects it, so the order decides the work, never the verdict.
``order_rules`` measures each rule on a sample, its time per row and the share
it rejects, and puts the rule with the most rejections per second first.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ramify.llm.batches import free_name

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for rows to reject; null counts as false."""

    name: str
    rejects: Column


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.coalesce(let(lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_))), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur at least twice in the text, the first time included."""
    def covered(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(runs: Column) -> Column:
            last = F.size(runs) - 1
            return F.filter(runs, lambda r, k: ((k > 0) & (runs[F.greatest(k - 1, F.lit(0))]["h"] == r["h"]))
                            | ((k < last) & (runs[F.least(k + 1, last)]["h"] == r["h"])))

        places = F.sort_array(F.transform(let(marked, repeats), lambda r: r["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda seen, i: F.struct(
            (seen["n"] + i + window - F.greatest(i, seen["end"])).alias("n"), (i + window).alias("end")),
            lambda seen: seen["n"])

    def count(all_: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(all_) - window),
                           lambda i: F.xxhash64(*[all_[i + j] for j in range(window)]))
        # Most texts repeat nothing, which the distinct hashes tell without sorting.
        return F.when(F.size(all_) < window, 0).otherwise(let(runs, lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))

    return let(words, count)


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long; 0 for null)."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in names])
    words = free_name(kept, "_words")
    split = kept.withColumn(words, words_of(F.col(text)))
    counts = (F.size(words), F.length(F.array_join(words, "")),
              F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)),
              duplicate_lines(F.col(text)), repeated_words(F.col(words)))
    return split.select(*[f"`{c}`" for c in kept.columns], *[c.cast("long").alias(n) for n, c in zip(names, counts)])


def base_rule() -> Rule:
    """Too few words, or over a fifth of them in repeated runs."""
    return Rule("short_or_repetitive", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def standard_rules(text: str = "text") -> list[Rule]:
    """Rules over the counts of ``measure_text`` and the text itself."""
    body = F.col(text)
    lines = F.size(F.split(body, "\n"))
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * F.col("n_words")),
        Rule("word_length", (F.col("word_chars") > 12 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words"))),
        Rule("duplicate_lines", F.col("n_dup_lines") > 0.5 * lines),
        Rule("few_letters", F.regexp_count(body, F.lit(r"\p{L}")) < 0.5 * F.col("word_chars")),
        Rule("unfinished_lines", F.regexp_count(body, F.lit(r"(?m)(\.\.\.|…)[ \t]*$")) > 0.3 * lines),
        Rule("bullets", F.regexp_count(body, F.lit(r"(?m)^[ \t]*[-*•]")) > 0.9 * lines),
    ]


def draw_sample(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """About ``rows`` rows, to measure rules on; all of them if there are no more."""
    return docs.sample(min(1.0, rows / max(docs.count(), 1)), seed=5)


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by measured rejections per second on ``sample``, best first.

    Ties and an empty sample keep the given order.
    """
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not sample.count():
            return list(rules)

        def run(condition: Column) -> tuple[float, int]:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            return time.perf_counter() - began, rejected

        idle = min(run(F.col(sample.columns[0]).isNull())[0] for _ in range(2))
        gain = {}
        for rule in rules:
            seconds, rejected = min(run(rule.rejects) for _ in range(2))
            gain[rule.name] = rejected / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` plus ``rejected_by``: the first rule in order that rejects the row, null for rows to keep."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return docs.withColumn("rejected_by", verdict)

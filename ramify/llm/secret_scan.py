"""Credentials in text, told apart from widely copied examples by who has them.

Patterns find candidates. The hash of each candidate's value is then counted
over the whole corpus by distinct repositories and owners: a value that many
owners have is a documentation example that people copy, while one that stays
with its owner looks live. Long mixed tokens without any keyword beside them are
too common to report by their looks alone, so they count as secrets only if
their ownership says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ramify.llm.quality_rules import let
from ramify.llm.spans import starts
from ramify.session import materialize

#: Per kind: the pattern, the group that holds the value, and the least length of that value.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Tokens of 20 and more characters with a digit, an upper-case and a lower-case letter.
MIXED = (r"(?<![A-Za-z0-9_-])(?=[a-z_-]*[A-Z0-9])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])"
         r"[A-Za-z0-9_-]{20,}", 0, 20)
_SPANS = "array<struct<start:int,kind:int,end:int,value:bigint>>"


def find_spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, hash of the value), in code points, end exclusive.

    The pieces between matches give each match's place. Matches whose value is
    shorter than ``least`` are left out.
    """
    def placed(hits: Column) -> Column:
        def walk(gaps: Column) -> Column:
            def span(pair: Column, at: Column) -> Column:
                value = F.regexp_extract(pair["hit"], pattern, group) if group else pair["hit"]
                start = at + pair["gap"]
                return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(pair["hit"])).alias("end"),
                                F.when(F.length(value) >= least, F.xxhash64(value)).alias("value"))

            pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits,
                               lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
            return let(pairs, lambda known: F.filter(F.zip_with(
                known, starts(F.transform(known, lambda pair: pair["gap"] + F.length(pair["hit"]))), span),
                lambda found: found["value"].isNotNull()))

        return F.when(F.size(hits) == 0, F.array().cast(_SPANS)).otherwise(let(F.split(text, pattern, -1), walk))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def ownership(candidates: DataFrame) -> DataFrame:
    """(value, n_repositories, n_owners) over the whole corpus."""
    pairs = candidates.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
    owners = pairs.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    return owners.groupBy("value").agg(F.sum("n").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners"))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text",
                 example_owners: int = 3, example_repositories: int = 50, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus ``base`` and ``spans``, for every row of ``docs``.

    ``base`` holds the matches of ``PATTERNS`` and ``spans`` those and the mixed
    tokens that belong to one owner, both in order of place and kind, as structs
    (start, kind, end, live). ``live`` is false for a value that at least
    ``example_owners`` owners or ``example_repositories`` repositories have. A
    null text counts as empty; null owners and repositories count as one each.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = [find_spans(body, k, *rule) for k, rule in enumerate([*PATTERNS.values(), MIXED])]
    rows = materialize(docs.select(
        F.struct(*keep).alias("kept"), F.xxhash64(F.col(repository)).alias("repository"),
        F.xxhash64(F.col(owner)).alias("owner"), F.concat(*found).alias("found")).withColumn(
        "_row", F.monotonically_increasing_id()))
    hits = rows.where(F.size("found") > 0).select("_row", "repository", "owner", F.inline("found"))
    known = materialize(ownership(hits))
    live = (F.col("n_owners") < example_owners) & (F.col("n_repositories") < example_repositories)
    judged = hits.join(known, "value").where((F.col("kind") < len(PATTERNS)) | live)
    spans = judged.groupBy("_row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end", live.alias("live")))).alias("spans"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>")
    joined = rows.select("_row", "kept").join(spans, "_row", "left").select("kept", F.coalesce("spans", empty).alias("all"))
    return joined.select(*[F.col("kept")[c].alias(c) for c in keep],
                         F.filter("all", lambda s: s["kind"] < len(PATTERNS)).alias("base"), F.col("all").alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in (*PATTERNS, "mixed")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of a kind in ``PATTERNS``."""
    number = list(PATTERNS).index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")

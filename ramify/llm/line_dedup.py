"""Removal of lines that many sites share.

A line is boilerplate when it appears on enough distinct sites. How many depends
on its length alone. A long passage does not recur by chance, so few sites are
enough, though more than a pair or triple of copied documents has. Short lines such as
single words do recur by chance and need many more. A first aggregation finds the lines that more than one site has; only those
get a HyperLogLog sketch of their sites. Sketches merge by aggregation, so a
line in a third of all documents costs one small sketch per task. Where the
estimate is too near the threshold to decide, the sites are counted exactly.

The document with the smallest key keeps its copy of each boilerplate line, so
the text itself is never lost from the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ramify.llm.batches import free_name
from ramify.operators.joins import split_join
from ramify.session import materialize

#: log2 of the sketch size; the estimate's standard error is about 1.04 / sqrt(2 ** bits).
SKETCH_BITS = 10
#: Estimates within this share of the threshold (four standard errors and more) are counted exactly.
NEAR = 0.15
#: Lines of up to this many characters need the full number of sites; longer ones fewer, in proportion.
USUAL_CHARS = 100


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def sites_needed(line: Column, min_sites: int, min_chars: int, long_sites: int) -> Column:
    """Distinct sites that make a line boilerplate; null for a blank line, which always stays.

    From ``min_chars`` to ``USUAL_CHARS`` characters it is ``min_sites``. A line that is k
    times shorter needs k ** 1.5 times as many sites, and one that is k times longer only
    1 / k of them, but ``long_sites`` at least.
    """
    length = F.length(F.btrim(line, F.lit(" \t\r")))
    shorter = F.ceil(min_sites * F.pow(min_chars / length, F.lit(1.5)))
    longer = F.greatest(F.ceil(min_sites * USUAL_CHARS / length), F.lit(min(long_sites, min_sites)))
    return F.when(length.between(1, min_chars - 1), shorter).when(length > USUAL_CHARS, longer).when(
        length > 0, F.lit(min_sites).cast("bigint"))


def _row(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def shared_lines(docs: DataFrame, key: str, text: str, site: str, needed: Callable[[Column], Column]) -> DataFrame:
    """(row, key, site, line, needed): occurrences of lines that at least two sites have, by hash."""
    split = docs.select(
        _row(key, text).alias("row"), F.col(key).alias("key"),
        F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit(""))).alias("site"),
        F.explode(F.split(text, "\n")).alias("_line"))
    lines = split.select("row", "key", "site", line_hash(F.col("_line")).alias("line"),
                         needed(F.col("_line")).alias("needed")).where(F.col("needed").isNotNull())
    spread = lines.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b")).where("a != b")
    return split_join(lines, spread.select("line"), "line", "left_semi")


def boilerplate(shared: DataFrame) -> DataFrame:
    """(line, needed, n_sites, first): lines on at least ``needed`` sites and the smallest key that has each."""
    sketched = shared.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("n_sites"),
        F.min("key").alias("first"), F.min("needed").alias("needed"))
    sketched = materialize(sketched.where(F.col("n_sites") >= F.col("needed") * (1 - NEAR) - 1))
    near = F.col("n_sites") <= F.col("needed") * (1 + NEAR) + 1
    exact = split_join(shared, sketched.where(near).select("line"), "line", "left_semi") \
        .select("line", "site").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n_sites"))
    counted = exact.join(sketched.select("line", "first", "needed"), "line").where("n_sites >= needed")
    return sketched.where(~near).unionByName(counted)


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                       min_sites: int = 10, min_chars: int = 20, long_sites: int = 4) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, plus ``n_removed`` (lines taken out).

    Lines are split at line feeds and compared without surrounding white space.
    :func:`sites_needed` tells from how many sites on a line is boilerplate; blank lines
    always stay. A null site counts as one site of its own. Null and empty texts, and texts without such lines, come back
    unchanged. Every row stays, also one whose text becomes empty. An existing
    column ``n_removed`` is replaced.
    """
    row, gone, kept = (free_name(docs, name) for name in ("_row", "_gone", "_kept"))
    shared = materialize(shared_lines(
        docs, key, text, site, lambda line: sites_needed(line, min_sites, min_chars, long_sites)))
    lines = boilerplate(shared)
    taken = split_join(shared, lines.select("line", "first"), "line").where(~F.col("key").eqNullSafe(F.col("first"))) \
        .groupBy(F.col("row").alias(row)).agg(F.collect_set("line").alias(gone))
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "n_removed")]
    marked = docs.withColumn(row, _row(key, text)).join(taken, row, "left")
    others = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(gone, line_hash(line)))
    cleaned = marked.withColumn(kept, F.when(F.col(gone).isNotNull(), others))
    result = cleaned.select(
        *columns, F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(text),
        F.when(F.col(gone).isNull(), 0).otherwise(F.size(F.split(text, "\n")) - F.size(kept)).alias("n_removed"))
    return result.select(*[f"`{c}`" for c in docs.columns if c.lower() != "n_removed"], "n_removed")

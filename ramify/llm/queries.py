"""The operators applied to a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ramify.llm import (byte_bpe, decontaminate, filter_audit, importance, language_id, line_dedup, packing,
                        pseudo_likelihood, quality_rules, secret_scan, sharding, simhash)
from ramify.sources.tables import load_table

#: Rank files of the tokenizers for English and for many languages, in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def ranks_file(name: str = RANKS) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model(docs: DataFrame) -> language_id.ByteConvNet | None:
    """Network trained on labelled documents outside the held-out third."""
    return language_id.fit(docs.where(~language_id.held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the language of every document."""
    docs = load_table(spark, folder, "documents")
    named = language_id.identify_language(docs.select("doc_id", "text"), language_model(docs), without=("text",))
    return named.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the lines removed that many sources share."""
    return line_dedup.remove_boilerplate(load_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): near-duplicate groups within two bits of SimHash."""
    groups = simhash.near_duplicates(load_table(spark, folder, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_found, containment): benchmark items inside documents."""
    return decontaminate.find_leaks(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per piece of a document in its training sequence, with a checksum of its token ids."""
    # As many segments as tokens: even sequences of one-token documents are filled.
    pieces = packing.pack(load_table(spark, folder, "documents"), ranks_file(), limits=packing.Limits(segments=1024))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24 of nearly equal bytes, and its slot there."""
    placed = sharding.shard_texts(load_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it passes the quality rules."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    base = quality_rules.base_rule()
    sample = quality_rules.measure_text(quality_rules.draw_sample(docs))
    rules = quality_rules.order_rules(sample, [base, *quality_rules.standard_rules()])
    measured = quality_rules.measure_text(docs)
    judged = quality_rules.apply_rules(measured.withColumn("base_failed", base.rejects), rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         F.col("rejected_by").isNull().alias("kept"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern matches and all spans."""
    found = secret_scan.scan_secrets(load_table(spark, folder, "documents"))
    counts = [secret_scan.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS]
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"), live)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, log_likelihood, mean_log_likelihood, n_words) of every document."""
    return pseudo_likelihood.score_documents(load_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): a tenth of the documents, drawn to resemble the benchmark texts."""
    return importance.resample(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters keep, remove and lose per source, in every order and at every step."""
    return filter_audit.audit_filters(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of every document's token ids and of the bytes they stand for."""
    ranks = ranks_file(MULTILINGUAL_RANKS)
    tokens = byte_bpe.decode(byte_bpe.encode(load_table(spark, folder, "documents"), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))

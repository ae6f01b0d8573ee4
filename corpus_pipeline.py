"""Prepares a document table for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last
return the columns of ``documents``. ``run`` writes every stage's result as
Parquet and reads it back for the next one, so a stage starts from files and no
plan grows with the number of stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ramify.llm import decontaminate, language_id, line_dedup, packing, simhash
from ramify.llm.queries import language_model, ranks_file
from ramify.session import checkpoint_dir
from ramify.sources.tables import load_table

#: Documents whose best language is less likely than this are rejected as noise.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the labelled languages; texts without letters and noise go.

    Without any labelled text there is nothing to tell languages by, and all documents stay.
    """
    model = language_model(docs)
    if model is None:
        return docs
    named = language_id.identify_language(docs, model)
    sure = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return named.where(sure).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources share; ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.remove_leaks(docs, load_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 1,024 tokens."""
    return packing.pack(docs, ranks_file(), limits=packing.Limits(segments=1024))


STAGES = [
    ("language", known_language),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's files stay in the session's checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

import os
import random

import corpus_pipeline
from rows import documents, sentence


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch_dir):
    rng = random.Random(10)
    clean = [sentence(rng, 120) for _ in range(40)]
    bench = sentence(rng, 30)
    texts = [*clean, clean[0], f"{sentence(rng, 60)} {bench} {sentence(rng, 60)}", "1234 5678", None]
    documents(spark, texts).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(
        os.path.join(scratch_dir, "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(range(40))


def test_documents_without_any_label_pass_the_language_stage(spark):
    docs = documents(spark, ["some text", None, "mehr Text"], lang=[None] * 3)
    assert corpus_pipeline.known_language(spark, docs, "").count() == 3


def test_stages_keep_extra_columns_and_take_empty_tables(spark, scratch_dir):
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(
        os.path.join(scratch_dir, "benchmark.parquet"))
    docs = documents(spark, [sentence(random.Random(i), 40) for i in range(6)]).selectExpr("*", "1 as score", "'x' as _row")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns, name
        assert stage(spark, docs, scratch_dir).count() == 6, name
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0, name

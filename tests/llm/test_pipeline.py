"""The pipeline's stages on the sample documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_feeds_the_next(spark, odd_dir):
    first = docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd_dir), "test")
        assert docs.columns == first.columns and docs.count() > 0, name
    name, pack = corpus_pipeline.STAGES[-1]
    pieces = pack(spark, docs, odd_dir)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_null_and_shared_ids_and_columns_of_the_same_names(spark, odd_dir):
    """Documents with one id, or none, are documents of their own, and keep their own columns."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("length(text) > 400").limit(300)
    docs = corpus_pipeline.materialize(docs, "test").withColumns(
        {
            "doc_id": F.when(F.col("doc_id") % 3 == 0, None).when(F.col("doc_id") % 3 == 1, 1).otherwise(F.col("doc_id")),
            **{name: F.concat(F.lit("own "), F.col("doc_id")) for name in ("score", "size", "copies", "targets", "lang_pred", "kept")},
        }
    )
    texts = {r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.materialize(stage(spark, docs, odd_dir), "test")
        assert docs.columns == before.columns
        assert docs.where("doc_id is null").count() > 20 and docs.where("doc_id = 1").count() > 20, name
        assert docs.where("size not like 'own %' or score not like 'own %'").count() == 0
        if name == "SimHash near-dedup":
            # Hardly any of these texts are near copies.
            assert docs.count() == docs.select("text").distinct().count() > 0.5 * len(texts)


def test_no_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0

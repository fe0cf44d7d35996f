"""The pipeline's stages keep their promises on a small corpus and on odd rows."""

import os

import corpus_pipeline


def test_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids", "n_tokens"]
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(docs, "doc_id")
    bad = {r.doc_id for r in labels.where("quality = 0").collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()
    assert len(ids & bad) <= 0.1 * len(bad)


def test_odd_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "odd")).count() > 0

"""Columns of the input survive, whatever they are called."""

import os

import corpus_pipeline
from tillslip.llm import bpe, leaks, near_duplicates, secret_scan

NAMES = ("text_hash", "row_hash", "known_spans", "random_spans", "encoded", "score", "_text", "_row")


def test_columns_are_kept(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.createDataFrame([(1, "some plain words here"), (2, None)], "doc_id long, text string")
    for name in NAMES:
        docs = docs.selectExpr("*", f"'{name}' as {name}")
    benchmark = spark.createDataFrame([(1, "quite another item of the test")], "item_id long, text string")
    for out in (leaks.without_leaks(docs, benchmark), near_duplicates.without_near_duplicates(docs),
                secret_scan.find_secrets(docs), bpe.encode_texts(docs), corpus_pipeline.keep_good(
                    spark, docs.unionByName(spark.read.parquet(f"{folder}/documents.parquet").select(
                        "doc_id", "text").selectExpr("*", *(f"'{n}' as {n}" for n in NAMES))),
                    folder)):
        assert out.columns[:len(docs.columns)] == docs.columns
        for row in out.collect():
            assert [row[n] for n in NAMES] == list(NAMES)

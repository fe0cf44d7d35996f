"""Fingerprint likeness equals that of the paragraph sets; edits follow the next document."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tillslip.llm import fingerprints
from tillslip.llm.fingerprints import compare_versions, fingerprint_edits


def likeness(a, b):
    a, b = ({p for p in t.split("\n") if p} for t in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def test_against_paragraph_sets(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame(
        [(10**9, None), (10**9 + 1, ""), (10**9 + 2, "one.\n" * 9_000), (10**9 + 3, "".join(f"{i}\n" for i in range(9_000)))],
        "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts)
    rows = {r.doc_id: r for r in fingerprint_edits(docs.repartition(3)).collect()}
    assert sorted(rows) == order
    for i, doc_id in enumerate(order):
        text, following, row = texts[doc_id], texts[order[(i + 1) % len(order)]], rows[doc_id]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == pytest.approx(likeness(text, edited)), doc_id
        assert row.near_next == pytest.approx(likeness(text, following)), doc_id
        assert (row.fingerprint == row.edited_fingerprint) == (likeness(text, edited) == 1)


def test_repeated_ids_and_few_rows(spark):
    rows = [(1, "a. b", "x"), (1, "a. b", "x"), (None, None, "y"), (1, "c. d", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, range string")
    assert fingerprint_edits(docs).count() == 4
    assert fingerprint_edits(docs.limit(1)).first().near_next == 1
    assert fingerprint_edits(docs.limit(0)).collect() == []
    assert compare_versions(docs, "text", "range", "same").count() == 4


def test_lines_that_share_all_cells(spark, monkeypatch):
    # Two lines whose hashes agree in every bit that picks a cell of up to 128.
    key = F.xxhash64("line")
    bits = [F.pmod(F.shiftright(key, 3 + 19 * row), F.lit(128)) for row in range(3)]
    one, other = spark.range(12_000).select(F.col("id").cast("string").alias("line")).groupBy(*bits).agg(
        F.collect_list("line").alias("lines")).where("size(lines) > 1").first().lines[:2]
    pairs = spark.createDataFrame([(f"{one}\n{other}", "x"), (f"{one}\n{other}\nx", "x")], "a string, b string")
    assert [r.near for r in compare_versions(pairs, "a", "b", "near").collect()] == [0, pytest.approx(1 / 3)]
    # With no larger table to try, the lines are counted.
    monkeypatch.setattr(fingerprints, "WIDTHS", (4,))
    assert [r.near for r in compare_versions(pairs, "a", "b", "near").collect()] == [0, pytest.approx(1 / 3)]

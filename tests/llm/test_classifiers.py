"""Quality and toxicity scores: held-out accuracy, odd rows, misspelled terms."""

import os

import numpy as np
import pytest

from tillslip.llm import quality, queries, toxicity


@pytest.mark.parametrize("score, label, least", [
    (queries.score_quality, "quality", 0.95), (queries.score_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_dir, score, label, least):
    folder = os.path.join(data_dir, "sf0.1")
    scored = score(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = scored.join(labels, "doc_id").where("held_out").toPandas()
    assert ((rows["score"] >= 0) & (rows["score"] <= 1)).all()
    assert (rows["predicted"] == rows[label]).mean() > least


def test_lexicon_allows_one_edit_in_long_terms():
    kind = toxicity.Lexicon({"idiot": False, "scum": False, "lowei": True}).kind
    assert [kind(w) for w in ("idiot", "scum", "lowei", "loweisch")] == [0, 0, 1, 1]
    assert [kind(w) for w in ("idot", "idiots", "idxot", "iidiot", "lowxisch")] == [2] * 5
    assert [kind(w) for w in ("scam", "idxxt", "xdixt", "", "low", "xcum")] == [-1] * 6
    assert [kind(w) for w in ("xdiot", "1diot", "xidiot", "powei")] == [3] * 4


def test_quoted_hits_are_told_apart():
    hits = toxicity.Finder(toxicity.Lexicon({"idiot": False})).hits
    assert hits("you idiot, you idoot").tolist() == [1, 0, 1, 0, 0, 0, 0, 0]
    assert hits("they wrote \"idiot\" there").tolist() == [0, 0, 0, 1, 0, 0, 0, 0]
    assert hits("you 1diot").tolist() == [0, 0, 0, 0, 0, 0, 1, 0]
    assert hits("they wrote \"1diot\" there").tolist() == [0, 0, 0, 0, 0, 0, 0, 1]


def test_short_words_are_terms_if_the_labels_support_them(spark):
    # Made-up counts of toxic and other documents.
    words = spark.createDataFrame([("kys", 40, 0), ("kysten", 0, 30), ("the", 40, 60), ("scum", 40, 0), ("xq", 2, 0)],
                                  "word string, toxic long, other long")
    assert toxicity.learn_terms(words, 40, 60) == {"kys": False, "scum": False}


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, "word " * 30_000, 5), (None, "a b", 5), (1, None, 5)],
        "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, None, 1), (3, 1, None), (3, 1, 0), (None, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    for frame in (docs, docs.limit(0)):
        n = frame.count()
        scored = quality.with_quality(frame, quality.fit_quality(frame, labels))
        scored = toxicity.with_toxicity(scored, toxicity.fit_toxicity(frame, labels)).collect()
        assert len(scored) == n
        assert all(np.isfinite(r.quality_score) and 0 <= r.toxicity_score <= 1 for r in scored)

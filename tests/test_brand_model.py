"""Brands predicted from descriptions, against naive Bayes worked out in plain Python."""

import math
from collections import Counter

import pytest

from tillslip.plans import learn as L


def test_common_words_are_weighed_in_blocks_with_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(L, "COMMON_BRANDS", 2)
    monkeypatch.setattr(L, "BLOCK_BRANDS", 3)
    monkeypatch.setattr(L, "BLOCK_PATTERNS", 2)
    known = [(f"{name} {thing} oz", name.upper()) for name in ("ab", "cd", "ef", "gh", "ij", "kl", "mn")
             for thing in ("soup", "soup", "tea tea", name + "s")] + [("soup soup oz", "CD"), ("tea", "MN")]
    asked = ["soup oz", "tea oz", "tea tea soup", "ab soup", "kls mn oz", "efs", "unheard", "oz oz unheard gh", ""]
    lines = lambda texts: spark.createDataFrame(
        [("r", i, *row) for i, row in enumerate(texts)], "receipt_id string, item_pos int, description string, label string")
    weights, brands = L.train_brand_model(lines(known))
    got = {r.item_pos: r for r in L.predict_brands(lines([(t, None) for t in asked]), weights, brands).collect()}

    counts, per_brand = {}, Counter(label for _, label in known)
    for text, label in known:
        counts.setdefault(label, Counter()).update(text.split())
    vocabulary = set().union(*counts.values())
    for i, text in enumerate(asked):
        words = [w for w in text.split() if w in vocabulary]
        scores = {b: math.log(per_brand[b] / len(known)) + sum(math.log(
            (c[w] + 1) / (sum(c.values()) + len(vocabulary))) for w in words)
            for b, c in counts.items() if any(w in c for w in words)}
        if not scores:
            assert (got[i].predicted_brand, got[i].score) == (None, 0.0)
            continue
        best = max(scores.values())
        assert got[i].predicted_brand == min(b for b, s in scores.items() if s > best - 1e-9), text
        assert got[i].score == pytest.approx(1 / sum(math.exp(s - best) for s in scores.values())), text

"""Aligned tokens against a plain comparison of every pair of tokens."""

import hashlib
import os
import tracemalloc
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillslip.llm import alignment
from tillslip.llm.bpe import byte_letters


def plain(rows):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()
    found, counts = [], Counter()
    for doc_id, text in rows:
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        spelt_a = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        spelt_b = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [two.id_to_piece(i)]]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == f" {text}".encode():
            found.append((doc_id, [], [], [], []))
            continue
        ends = [list(accumulate(map(len, s))) for s in (spelt_a, spelt_b)]
        borders = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in borders]
        for side, (ids, end) in enumerate(zip((a, b), ends)):
            for i, e in zip(ids, end):
                groups[bisect_left(borders, e)][side].append(i)
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links))
        found.append((doc_id, a, b, groups, links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    return [(doc_id, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
             sum(counts[p] for p in links), hashlib.sha256(";".join(
                 "|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else "")
            for doc_id, a, b, groups, links in found]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 200, 0])
def test_against_plain_loops(spark, data_dir, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "LISTED", 6)
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()][:60]
    # Odd texts, made up for the test; the ids are too large for a float.
    rows += [(2**60 + 1, None), (None, ""), (2**60 + 2, " "), (7, "a<|endoftext|>b <s> <0x41>"), (7, "é🙂　x\tz\n\n q"),
             (8, "▁under ▁ bar"), (None, "a\u0000b"), (9, "x" * 3000), (9, "=-" * 700 + " ende"), (10, "same"), (10, "same")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as pairs", "2 as number")
    got = [tuple(r) for r in alignment.align_tokens(frame).collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)


def test_no_rows(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_borders_of_a_long_text_take_little_memory():
    ends = np.full(200_000, 5), np.full(250_000, 4)
    tracemalloc.start()
    cuts = alignment.borders(*ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [cut.tolist() for cut in cuts] == [list(range(4, 200_001, 4)), list(range(5, 250_001, 5))]
    assert peak < 20e6

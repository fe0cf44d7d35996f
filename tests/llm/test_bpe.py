"""Encoding agrees with the tokenizers library on made-up and real texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillslip.llm import bpe

ODD = ["", " ", "a", "aaaa" * 40, "  two  spaces \n\n\t tab ", "don't we'll I'M", "é" * 9, "日本語 テスト",
       "x<|endoftext|> y <|endoftext|>", "<|endoftext|", "-" * 300, "  \x85\x1c\x1f\x0b z",
       "1234567 ½ ²", "🙂🙂 👩‍👩‍👧", "\x00\x01", "ﷺ​﻿", "a\r\n\r\nb"]


@pytest.fixture(scope="module")
def encoder():
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        return bpe.Encoder(bpe.Vocabulary(file.read()))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def check(encoder, library, texts):
    want = library.encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, encoder.encode(texts), want):
        assert ids.tolist() == expected.ids, repr(text[:80])


def test_odd_texts(encoder, library):
    check(encoder, library, ODD)


def test_random_letters_need_exact_merging(encoder, library):
    random.seed(5)
    letters = "aabcdeehilnorstttu  '-.,AÉéñß\n0123"
    check(encoder, library, ["".join(random.choices(letters, k=200)) for _ in range(500)])


def test_documents_round_trip(spark, data_dir, library):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    docs = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, ""), (-2, "x" * 100_000)], "doc_id long, text string"))
    encoded = bpe.encode_texts(docs, read_back=True)
    rows = encoded.withColumn("back", bpe.decoded_text(encoded)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        assert row.back == row.decoded == text
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)


def test_no_rows(spark):
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_words():
    # Made-up words of random letters, far longer than any in a text.
    random.seed(5)
    folder = os.environ["TOKENIZER_DIR"]
    encoder = bpe.Encoder(bpe.Vocabulary(open(f"{folder}/byte_bpe_50k.json", encoding="utf-8").read()))
    words = ["".join(random.choices("etaoinshr", k=n)) for n in (255, 257, 5000, 160_000)] + ["a" * 3001, "é" * 500]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for word, ids in zip(words, encoder.encode(words)):
        assert ids.tolist() == library.encode(word, add_special_tokens=False).ids

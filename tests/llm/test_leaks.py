"""Leaked benchmark items against a brute-force comparison of shingle sets."""

import os
import re

from tillslip.llm.leaks import find_leaks, without_leaks


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_against_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    long_text = "filler " * 20_000 + items.first().text + " more" * 20_000
    docs = docs.unionByName(spark.createDataFrame(
        [(-1, long_text), (-2, None), (-3, ""), (-4, "Two words"), (-4, "two, words"), (None, "two words")],
        "doc_id long, text string"))
    items = items.select("item_id", "text").unionByName(spark.createDataFrame(
        [(-7, "two words"), (-8, None), (-9, "")], "item_id long, text string"))
    item_sets = {r.item_id: shingles(r.text) for r in items.collect()}
    want = {}
    for row in docs.where("doc_id is not null").collect():
        own = shingles(row.text)
        for item, other in item_sets.items():
            if other and len(own & other) >= 0.8 * len(other):
                want[row.doc_id, item] = len(own & other) / len(other)
    got = {(r.doc_id, r.item_id): r.contained for r in find_leaks(docs, items).collect()}
    assert got == want and len(want) > 3
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    clean = [row for row in docs.collect() if not any(
        other and len(shingles(row.text) & other) >= 0.8 * len(other) for other in item_sets.values())]
    assert sorted(kept.collect(), key=str) == sorted(clean, key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(docs.limit(0), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == []


def test_items_at_the_limit(spark):
    # Made-up words; of every item exactly 80 % of the shingles stand in a text.
    rows, items = [], []
    for i, size in enumerate((15, 255, 10, 20)):
        for cut in ("first", "last"):
            item = [f"{cut}{size}w{k}" for k in range(size + 4)]
            held = item[:size * 4 // 5 + 4] if cut == "last" else item[size // 5:]
            items.append((len(items), " ".join(item)))
            rows.append((len(rows), "before it " + " ".join(held) + " and after"))
    items += [(100, "three odd words"), (101, "alone")]
    rows += [(100, "a long text " * 50 + "Three, odd words! " + "and more " * 50), (101, "alone"), (102, "not that one")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in (*range(8), 100, 101)]

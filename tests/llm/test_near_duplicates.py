"""Near-duplicate groups against a comparison of all pairs."""

import os
import random
import re
import tracemalloc

from tillslip.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from tillslip.llm.words import words_per_text


def brute_force(rows):
    sets = []
    for doc_id, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 80 * max(len(a), len(b)) <= 100 * min(len(a), len(b)):
                common = len(a & b)
                if 100 * common >= 80 * (len(a) + len(b) - common):
                    label[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted(((d, len(s), least.get(top(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def test_against_all_pairs(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    random.seed(3)
    base = [f"w{random.randrange(50)}" for _ in range(80)]
    # A chain of copies, each with one more word changed, and odd rows; made up for the test.
    for i in range(300):
        base[random.randrange(80)] = f"v{i}"
        rows.append((10_000 + i, " ".join(base)))
    rows += [(20_000, None), (20_001, ""), (20_002, " \t "), (20_003, "One two"), (20_004, "one TWO "),
             (None, "one two"), (None, None), (20_005, "É one"), (20_006, "é one"), (20_004, "one TWO "),
             (20_007, "x " * 50_000),
             (2**60 + 1, "large one here"), (2**60 + 2, "large one here"), (2**60 + 3, "large two here")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as name")
    got = sorted((tuple(r) for r in near_duplicate_groups(frame).collect()), key=str)
    want = brute_force(rows)
    assert got == want
    kept = without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert kept.count() == len({c for _, n, c in want if n}) + sum(n == 0 for _, n, _ in want)


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "quite another text"), (None, "A b c d e f"),
            (3, "twice the same"), (3, "twice the same"), (None, "no id here"), (None, "no id here"),
            (4, ""), (4, ""), (5, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row_hash", "2 as first")
    kept = [(r.doc_id, r.text) for r in without_near_duplicates(frame).collect()]
    assert sorted(kept, key=str) == sorted([
        (1, "a b c d e f"), (2, "quite another text"), (3, "twice the same"), (None, "no id here"),
        (4, ""), (4, ""), (5, None)], key=str)


def test_near_copies_without_an_id(spark):
    # Made-up texts that differ in their last word.
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, f"{text} a"), (None, f"{text} b"), (None, f"{text} b"), (None, "quite another text")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in without_near_duplicates(frame).collect()]
    assert len(kept) == 2 and "quite another text" in kept
    frame = frame.unionByName(spark.createDataFrame([(7, f"{text} c")], frame.schema))
    assert sorted((r.n_shingles, r.component_id) for r in near_duplicate_groups(frame).where(
        "n_shingles > 1").collect()) == [(57, 7)] * 4
    assert sorted(r.doc_id or 0 for r in without_near_duplicates(frame).collect()) == [0, 7]


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_hashing_many_texts_takes_little_memory():
    texts = ["some words of a text " * 50] * 4000
    tracemalloc.start()
    assert sum(map(len, words_per_text(texts))) == 4000 * 250
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6

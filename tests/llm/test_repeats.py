"""Repeated passages: planted ones are found at their exact places, clean texts are not."""

import random

from tillslip.llm import repeats
from tillslip.llm.repeats import repeated_passages


def words(n):
    return [f"w{random.randrange(10**6)}" for _ in range(n)]


def test_planted_passages(spark):
    random.seed(11)
    rows, want = [], {}
    for k, length in enumerate([50, 51, 60, 120, 400] * 4):
        shared = words(length)
        for copy in range(2 + k % 3):
            before = random.randrange(0, 90)
            doc_id = 100 * k + copy
            rows.append((doc_id, " ".join(words(before) + shared + words(40))))
            want[doc_id] = (before, before + length)
    short = words(49)
    rows += [(9000 + i, " ".join(words(30) + short + words(30))) for i in range(3)]
    own = words(60)
    rows += [(9100, " ".join(own + words(20) + own)), (9101, "same " * 20_000), (9102, None), (9103, ""),
             (None, rows[0][1]), (9104, " ".join(words(300)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start")
    found = repeated_passages(docs.repartition(7)).collect()
    assert {r.doc_id: (r.start, r.end) for r in found} == want
    assert len(found) == len(want)
    assert all(r.other_id // 100 == r.doc_id // 100 and r.other_id != r.doc_id for r in found)


def test_passages_whose_halves_are_common(spark):
    # Made-up texts: many hold the first or the last part of what only two share in full.
    random.seed(5)
    rows, want = [], {}
    for k in range(30):
        shared = words(60)
        for i in range(202):
            part = shared if i < 2 else shared[:42] if i % 2 else shared[-42:]
            rows.append((1000 * k + i, " ".join(words(20) + part + words(20))))
        want |= {1000 * k: (20, 80, 1000 * k + 1), 1000 * k + 1: (20, 80, 1000 * k)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs.repartition(7)).collect()
    assert {r.doc_id: (r.start, r.end, r.other_id) for r in found} == want
    assert len(found) == len(want)


def test_a_passage_repeated_over_many_partitions(spark):
    # Made-up texts: one repeats a passage so often that its places fill whole partitions.
    random.seed(7)
    shared = words(60)
    long = " ".join(" ".join(words(20) + shared) for _ in range(400))
    docs = spark.createDataFrame([(1, " ".join(shared)), (2, long)], "doc_id long, text string")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        found = repeated_passages(docs).where("doc_id = 2").collect()
    finally:
        spark.conf.set(name, before)
    assert sorted((r.start, r.end) for r in found) == [(80 * i + 20, 80 * i + 80) for i in range(400)]


def test_no_rows(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_all_pairs_agree_and_copies_are_not_sorted(spark, monkeypatch):
    # Made-up texts: copies of one another with single words changed, so that passages overlap in many ways.
    random.seed(3)
    texts = []
    for _ in range(6):
        base = words(400)
        for _ in range(5):
            copy = list(base)
            for place in random.sample(range(400), random.choice([0, 0, 2, 5])):
                copy[place] = words(1)[0]
            texts.append(copy[random.randrange(60):])
    holders = {}
    for doc_id, text in enumerate(texts):
        for i in range(len(text) - 49):
            holders.setdefault(tuple(text[i:i + 50]), set()).add(doc_id)
    want = []
    for doc_id, text in enumerate(texts):
        for i in range(len(text) - 49):
            if len(holders[tuple(text[i:i + 50])]) > 1:
                if want and want[-1][0] == doc_id and i <= want[-1][2]:
                    want[-1][2] = i + 50
                else:
                    want.append([doc_id, i, i + 50])
    compared, shared = [], repeats._shared

    def counted(places, side):
        compared.append(places.count())
        return shared(places, side)

    monkeypatch.setattr(repeats, "_shared", counted)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = repeated_passages(docs.repartition(7)).collect()
    assert sorted([r.doc_id, r.start, r.end] for r in found) == want
    assert compared[0] > 0

    compared.clear()
    copies = spark.createDataFrame([(i, " ".join(texts[0])) for i in range(50)], "doc_id long, text string")
    assert {(r.start, r.end) for r in repeated_passages(copies).collect()} == {(0, len(texts[0]))}
    assert compared == [0, 0]

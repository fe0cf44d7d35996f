"""The permutation is one-to-one and reversible; shards are even and gapless."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillslip.llm.sharding import RowPermutation, shuffled_shards


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation(n):
    permutation = RowPermutation(n, seed=7)
    rows = np.arange(n)
    positions = permutation.positions(rows)
    assert sorted(positions) == list(range(n))
    assert (permutation.row_numbers(positions) == rows).all()
    if n > 100:
        assert abs(np.corrcoef(rows, positions)[0, 1]) < 0.15


def test_shards(spark):
    data = [(i, "text é " * (i % 5)) for i in range(200)] + [(7, "again")] * 90 + [(None, None)] * 3
    docs = spark.createDataFrame(data, "doc_id long, text string").withColumnsRenamed({})
    rows = shuffled_shards(docs.selectExpr("*", "1 as shard", "2 as slot")).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in data)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffled_shards(docs.repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_no_rows(spark):
    assert shuffled_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""The manifest against a tree built node by node."""

import hashlib
import os
import zlib

import pytest

from tillslip.llm import queries


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The top of a list of nodes, and for each the (before, after) lists on its way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k in range(len(run)):
                for i in owners[at + k]:
                    paths[i].append((run[:k], run[k + 1:]))
            above.append(sha(*run))
            held.append(sum(owners[at:at + 3], []))
        nodes, owners = above, held
    return nodes[0], paths


def by_hand(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        parts.append((own, *climb([leaf_of(r) for r in own])))
    if not rows:
        return []
    root, above = climb([top for _, top, _ in parts])
    out = []
    for (own, top, paths), upper in zip(parts, above):
        for row, path in zip(own, paths):
            path = path + upper
            text = row[4]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf_of((*row[:4], text))
            for before, after in path:
                node = sha(*before, node, *after)
            out.append((row[0], leaf_of(row), top, root, sha(*(h for b, a in path for h in (*b, *a))),
                        node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{}, {"one": 1}, {None: 5, "": 1, "é": 28, "big": 800, "z": 27} | {
    f"s{i}": 1 + i % 4 for i in range(40)}])
def test_against_a_plain_tree(spark, tmp_path, sizes):
    rows, number = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            number += 1
            rows.append((number * 7 % 1009, source, None if number % 5 == 0 else "en", number,
                         [None, "", "one\ntwo", "é ünï\n", "a:b"][number % 5]))
    if rows:
        # A repeated row, one id with two texts, and a row without an id.
        rows += [rows[0], (*rows[0][:4], "another text"), (None, rows[0][1], None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    frame.selectExpr("*", "1 as part", "2 as path", "3 as row").write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in queries.verify_manifest(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(by_hand(rows), key=str)


def test_changed_texts_are_found(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.verify_manifest(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        changed = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (docs[r.doc_id] or "")
        assert r.verified != changed

"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Documents with equal shingle sets form one class.  Two different sets of similarity 0.8
share at least 1 + k of their rarest tokens (shingle hashes), a fifth of each set and k more,
whatever order ranks the tokens.  Classes that share fewer with all others together have no
near duplicate and go no further.  The order used puts tokens with a high count in a small table of
hashed counts last, so that passages common to many documents seldom matter.

The token-group matrix is built on these tokens.  Classes are partitioned into groups of
similar ones, which share their smallest common neighbour; a group's row holds the union of
its tokens.  A class is compared only with groups that hold enough of its tokens, and whose
sizes allow a link.
Opening a group compares sets exactly, in blocks of bounded size, and keeps only the links
that connect something new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.common import checkpointed, new_name, text_of
from tillslip.llm.words import in_rows, mixed, shingle_hashes, words_per_text
from tillslip.operators.components import component_labels

WORDS_IN_SHINGLE = 5
#: Similarity needed for a link, in hundredths.
LEAST_SIMILAR = 80
#: Counters of hashed tokens, kept in this many pieces of equal size.
COUNTERS, PIECES = 1 << 20, 16
#: One more rare token is kept for so many of a set.
MORE = 16
#: Sets of each side that are compared in one task at a time.
BLOCK = 256
BROADCAST_ROWS = 1_000_000


def token_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    return (np.unique(shingle_hashes(words, WORDS_IN_SHINGLE)) for words in words_per_text(texts))


def set_name(tokens: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    total = mixed(tokens ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(mixed(np.array([total], np.uint64)).astype(np.int64)[0])


def _described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document, then the task's counts of hashed tokens in pieces."""
    counts = np.zeros(COUNTERS, np.int64)
    for frame in in_rows(frames):
        rows = []
        for tokens in token_sets(frame["text"].tolist()):
            rows.append((len(tokens), set_name(tokens)))
            np.add.at(counts, (tokens & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        yield pd.DataFrame({"doc_id": frame["doc_id"], "row": frame["row"], "n": [r[0] for r in rows],
                            "name": [r[1] for r in rows], "piece": -1, "counts": None})
    pieces = counts.astype("<u4").reshape(PIECES, -1)
    yield pd.DataFrame({"doc_id": None, "row": 0, "n": 0, "name": 0, "piece": range(PIECES),
                        "counts": [p.tobytes() for p in pieces]})


def _added_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for frame in frames:
        for piece, counts in zip(frame["piece"], frame["counts"]):
            totals[piece] = totals.get(piece, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
    yield pd.DataFrame({"piece": list(totals), "counts": [t.tobytes() for t in totals.values()]})


def rare_tokens(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest tokens: one and a sixteenth of all more than a similar set can lack."""
    lacking = len(tokens) - -(-len(tokens) * LEAST_SIMILAR // 100)
    often = counts[(tokens & np.uint64(COUNTERS - 1)).astype(np.int64)]
    return tokens[np.lexsort((tokens, often))[:lacking + 1 + len(tokens) // MORE]]


def least_shared(n: str) -> Column:
    """How many of its rare tokens a set of ``n`` shares with any similar set."""
    return F.expr(f"1 + ({n} * {LEAST_SIMILAR} + 99) div 100 div {MORE}")


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Positions (i, j) of sets with enough in common.

    Counts common tokens by products of incidence matrices over a few thousand tokens at
    a time, which bounds the memory whatever the sets' sizes.
    """
    sides = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), list(map(len, side))) for side in (left, right)]
    common = np.intersect1d(*sides)
    places = [np.searchsorted(common, side) for side in sides]
    known = [p < len(common) for p in places]
    for k in (0, 1):
        known[k][known[k]] = common[places[k][known[k]]] == sides[k][known[k]]
        order = np.argsort(places[k][known[k]], kind="stable")
        places[k], owners[k] = places[k][known[k]][order], owners[k][known[k]][order]
    shared = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, len(common), width):
        parts = []
        for k, side in enumerate((left, right)):
            a, b = np.searchsorted(places[k], [start, start + width])
            part = np.zeros((len(side), width), np.float32)
            part[owners[k][a:b], places[k][a:b] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    sizes = np.add.outer(list(map(len, left)), list(map(len, right)))
    return np.argwhere(100 * shared >= LEAST_SIMILAR * (sizes - shared))


def _opened(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links between a block of a group's members and a block of classes that ask for it."""
    asking = rows.drop_duplicates("name")
    members = rows[rows["member"]].drop_duplicates("name")
    if not len(members) or len(asking) < 2:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets = [[np.frombuffer(t, np.uint64) for t in side["tokens"]] for side in (members, asking)]
    ids = [side["name"].to_numpy() for side in (members, asking)]
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    kept = []
    for i, j in linked_pairs(*sets):
        a, b = top(int(ids[0][i])), top(int(ids[1][j]))
        if a != b:
            above[max(a, b)] = min(a, b)
            kept.append((int(ids[0][i]), int(ids[1][j])))
    return pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def _similar(docs: DataFrame, described: DataFrame, counts: np.ndarray) -> DataFrame:
    """Pairs of classes that connect all similar ones."""
    shared_counts = docs.sparkSession.sparkContext.broadcast(counts)

    def rare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # One copy of each class is enough.
        for frame in in_rows(frames):
            sets = {name: t for t in token_sets(frame["text"].tolist())
                    if len(t) and (name := set_name(t)) not in seen}
            seen.update(sets)
            found = [rare_tokens(t, shared_counts.value) for t in sets.values()]
            if found:
                yield pd.DataFrame({
                    "token": np.concatenate(found).astype(np.int64),
                    "name": np.repeat(list(sets), list(map(len, found))),
                    "n": np.repeat(list(map(len, sets.values())), list(map(len, found)))})

    tokens = docs.select("text").mapInPandas(rare, "token long, name long, n int")
    # Written first, so that the join may split a token that many documents hold.
    common = checkpointed(tokens.groupBy("token").agg(
        F.min("name").alias("first"), F.max("name").alias("last")).where("first < last").select("token", "first"))
    held = checkpointed(tokens.join(common, "token").distinct())
    # The group of a class is named by the smallest class that shares a rare token with it.
    groups = checkpointed(held.groupBy("name").agg(
        F.min("first").alias("grp"), F.first("n").alias("n"), F.count(F.lit(1)).alias("shared")).where(
        F.col("shared") >= least_shared("n")).drop("shared"))
    sizes = groups.groupBy("grp").agg(F.min("n").alias("least"), F.max("n").alias("most"),
                                      F.count(F.lit(1)).alias("members"))
    held = held.join(groups.select("name", "grp"), "name").select("token", "name", "n", "grp")
    matrix = held.select("token", "grp").distinct()
    allowed = (F.col("n") * 100 >= F.col("least") * LEAST_SIMILAR) & (
        F.col("most") * 100 >= F.col("n") * LEAST_SIMILAR)
    asking = checkpointed(held.select("token", "name", "n").join(matrix, "token").select(
        "name", "n", "grp").groupBy("name", "n", "grp").agg(F.count(F.lit(1)).alias("shared")).where(
        F.col("shared") >= least_shared("n")).join(sizes, "grp").where(allowed).join(
        groups.select("name", F.col("grp").alias("own")), "name"))
    # Members of a group that fits in one block meet there without asking.
    asking = asking.where((F.col("grp") != F.col("own")) | (F.col("members") > BLOCK))
    numbers = asking.groupBy("grp").agg(F.count(F.lit(1)).alias("asking"))
    blocks = lambda rows: F.ceil(F.col(rows) / BLOCK).cast("int")
    own_block = lambda rows: F.pmod(F.hash("name"), blocks(rows))
    every = lambda rows: F.explode(F.sequence(F.lit(0), blocks(rows) - 1))
    alone = (F.col("members") == 1) & F.col("nobody")
    filled = sizes.join(numbers, "grp", "left").select(
        "grp", "members", F.col("asking").isNull().alias("nobody"), F.coalesce("asking", F.lit(1)).alias("asking"))
    sent = groups.join(filled.where(~alone), "grp").select(
        "name", "grp", F.lit(True).alias("member"), own_block("members").alias("mine"),
        every("asking").alias("theirs")).unionByName(asking.join(numbers, "grp").select(
            "name", "grp", F.lit(False).alias("member"), every("members").alias("mine"),
            own_block("asking").alias("theirs")))

    # The sets of these classes are made again from one text of each.
    firsts = checkpointed(described.join(groups.select("name"), "name").groupBy("name").agg(
        F.min("row").alias("row")).select("row"))
    firsts = F.broadcast(firsts) if firsts.count() <= BROADCAST_ROWS else firsts

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # Rows without an id may be repeated any number of times.
        for frame in in_rows(frames):
            sets = {name: t for t in token_sets(frame["text"].tolist()) if (name := set_name(t)) not in seen}
            seen.update(sets)
            yield pd.DataFrame({"name": list(sets), "tokens": [t.tobytes() for t in sets.values()]})

    sets = docs.join(firsts, "row", "left_semi").select("text").mapInPandas(whole, "name long, tokens binary")
    return sent.join(sets, "name").groupBy("grp", "mine", "theirs").applyInPandas(_opened, "a long, b long")


def _row_name() -> Column:
    """A hash of a document's id and text; equal for repeated rows only."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_of())


def _grouped(docs: DataFrame) -> DataFrame:
    """(doc_id, row, n, own, first) for every document.

    ``own`` orders documents by id, those without an id last, then by ``row``; ``first`` is
    the smallest such value in the document's group.
    """
    # Ids travel as text, since pandas would round those that stand beside a null.
    docs = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), text_of().alias("text"),
                       _row_name().alias("row"))
    rows = checkpointed(docs.mapInPandas(
        _described, "doc_id string, row long, n int, name long, piece int, counts binary").withColumn("doc_id", F.col("doc_id").cast("long")))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    described = rows.where("piece < 0").select("doc_id", "row", "n", "name", own.alias("own"))
    counts = np.zeros((PIECES, COUNTERS // PIECES), np.int64)
    for piece, total in rows.where("piece >= 0").select("piece", "counts").repartition(PIECES, "piece").mapInPandas(
            _added_up, "piece int, counts binary").collect():
        counts[piece] = np.frombuffer(total, np.int64)
    labels = component_labels(_similar(docs, described, np.minimum(counts, 2**31 - 1).astype(np.int32).ravel()))
    full = described.where("n > 0")
    classes = full.groupBy("name").agg(F.min("own").alias("least")).join(
        labels.withColumnRenamed("node", "name"), "name", "left").withColumn(
        "label", F.coalesce("label", "name"))
    smallest = classes.groupBy("label").agg(F.min("least").alias("first"))
    named = classes.join(smallest, "label").select("name", "first")
    return full.join(named, "name").drop("name").unionByName(
        described.where("n = 0").drop("name").withColumn("first", F.col("own")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id that can be reached over links.  Texts without words
    have no shingles and no links.  Null ids are no smallest id: documents without an id get
    the id of their group, or null if they are alone.  Repeated rows are returned as often as
    they occur.
    """
    return _grouped(docs).select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                                 F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates: that of the smallest id.

    Documents without an id stay only where their whole group has none.  Of repeated rows one
    stays, and an id that occurs with different texts is judged by each text.  Documents
    without words are no duplicates; all of them stay.
    """
    key = new_name(docs, "row_hash")
    rows = checkpointed(_grouped(docs).where("n > 0").groupBy(F.col("row").alias(key)).agg(
        F.bool_and(F.col("own") == F.col("first")).alias("stays"), F.count(F.lit(1)).alias("times")).where(
        "not stays or times > 1"))
    named = docs.withColumn(key, _row_name())
    once = named.join(rows.where("stays").select(key), key, "left_semi").dropDuplicates([key])
    return named.join(rows.select(key), key, "left_anti").unionByName(once).select(*docs.columns)

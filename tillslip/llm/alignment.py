"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences spell the same bytes.  A table maps the place where each token of one
sequence ends to its number; the places where one of the other ends too are the borders of
groups, and each group holds one slice of either sequence.  Within a group every token of one side is linked to every token of
the other.

How many documents link two ids says which translation of an id is the usual one.  These
counts are made over the whole corpus.  The most frequent id pairs, a table of bounded size,
are sent to every task; what the others add to a document is found by a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillslip.llm.bpe import Encoder, Vocabulary, default_vocabulary
from tillslip.llm.common import text_of
from tillslip.sources.tables import materialize

#: Id pairs whose counts are sent to every task; each takes 17 bytes.
FREQUENT = 1_000_000
#: Links of a slice that are listed one by one; larger slices are counted by distinct id first.
LISTED = 4096
SIDE = 32
#: Texts encoded together.
TEXTS = 500
NONE = np.zeros(0, np.int64)
ROW = ("number long, doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
       "pairs array<long>, times array<long>")


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Tokenizers:
    """A byte-level vocabulary and a piece model, with the bytes of their tokens."""

    def __init__(self, vocabulary: str, pieces: bytes):
        self.words = Encoder(Vocabulary(vocabulary), specials=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        count = self.pieces.get_piece_size()
        self.bytes_of = (self.words.vocabulary.bytes_of, [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(count)))])
        self.sizes = [np.fromiter(map(len, known), np.int64, len(known)) for known in self.bytes_of]
        # Each id of either side written out, with each of the marks that may follow it.
        self.written = [f"{i}{mark}" for marks, known in zip((",|", ",;"), self.bytes_of)
                        for mark in marks for i in range(len(known))]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for each text; none where the pieces don't spell the text.

        Byte-level tokens spell any text.
        """
        one = self.words.encode([" " + t for t in texts])
        for text, a, b in zip(texts, one, self.pieces.encode(texts, num_threads=1)):
            spelt = text and b"".join(map(self.bytes_of[1].__getitem__, b)) == (" " + text).encode()
            yield (a.astype(np.int64), np.array(b, np.int64)) if spelt else (NONE, NONE)

    def written_groups(self, ids: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray]) -> str:
        """``a1,a2|b1;a3|b2,b3``: the groups' ids on either side."""
        last = [np.zeros(len(side), np.int64) for side in ids]
        for ends, cut in zip(last, cuts):
            ends[cut - 1] = 1
        group = [np.cumsum(ends) - ends for ends in last]
        # A group's tokens of the first side stand before those of the second.
        before = np.append(0, cuts[1])[group[0]], cuts[0][group[1]]
        out, start = np.empty(len(ids[0]) + len(ids[1]), np.int64), 0
        for side, ends, other, known in zip(ids, last, before, self.bytes_of):
            out[np.arange(len(side)) + other] = side + ends * len(known) + start
            start += 2 * len(known)
        return "".join(map(self.written.__getitem__, out.tolist()))[:-1]


def borders(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side come before the end of each group."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    number = np.zeros(int(ends_b[-1]) + 1, np.int64)
    number[ends_b] = np.arange(1, len(ends_b) + 1)
    met = number[ends_a]
    return np.flatnonzero(met) + 1, met[met > 0]


def links(a: np.ndarray, b: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs (a << 32 | b) of a document, and how often each is linked."""
    starts = [np.append(0, cut[:-1]) for cut in cuts]
    counts = [cut - start for cut, start in zip(cuts, starts)]
    listed = counts[0] * counts[1] <= LISTED
    # Every token of a slice takes all tokens of the other slice in turn.
    of_token = np.repeat(np.where(listed, counts[1], 0), counts[0])
    first = np.repeat(starts[1], counts[0])
    shift = np.repeat(first - np.cumsum(of_token) + of_token, of_token)
    known, often = np.unique(np.repeat(a << SIDE, of_token) | b[shift + np.arange(len(shift))], return_counts=True)
    if listed.all():
        return known, often
    pairs, times = [known], [often]
    for i in np.flatnonzero(~listed).tolist():
        (one, n), (other, m) = (np.unique(ids[start[i]:cut[i]], return_counts=True) for ids, start, cut in zip(
            (a, b), starts, cuts))
        pairs.append((one[:, None] << SIDE | other).ravel())
        times.append(np.outer(n, m).ravel())
    known, which = np.unique(np.concatenate(pairs), return_inverse=True)
    return known, np.bincount(which, np.concatenate(times), len(known)).astype(np.int64)


@lru_cache(maxsize=1)
def _tokenizers(vocabulary: str, pieces: bytes) -> Tokenizers:
    """One pair of tokenizers for all tasks of a Python process."""
    return Tokenizers(vocabulary, pieces)


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Pairs, counts and whether they are an id's best, of the most frequent pairs; and the
    count that all of these reach.

    The limit is found from how many pairs have a count of each order of magnitude, so the
    table has at most ``FREQUENT`` rows.
    """
    step = F.floor(F.log2(F.col("count").cast("double")) * 8).cast("int")
    left, least = FREQUENT, None
    for row in sorted(counts.groupBy(step.alias("step")).agg(
            F.count(F.lit(1)).alias("pairs"), F.min("count").alias("least")).collect(), reverse=True):
        left -= row.pairs
        if left < 0:
            break
        least = row.least
    if least is None:
        return NONE, NONE, NONE.astype(bool), 2**62
    rows = counts.where(F.col("count") >= least).select("pair", "count", "best").toPandas().sort_values("pair")
    return rows["pair"].to_numpy(), rows["count"].to_numpy(), rows["best"].to_numpy(bool), least


def align_tokens(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond, document by document.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links to the id most often linked to
    the first one's, ties included), count_sum (documents that link the same ids, over all
    links) and groups_sha256, the digest of the groups' ids.  ``vocabulary`` is the file of the
    first side, which reads a space before each text, ``pieces`` that of the second.  Null and
    empty texts, and texts that one side can't spell, have no tokens: all counts are 0 and the
    digest is an empty text.  Every row counts as one document, with or without an id, repeated
    or not.  Other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as one, open(pieces or default_pieces(), "rb") as two:
        files = context.broadcast((one.read(), two.read()))

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _tokenizers(*files.value)
        for frame in (part.iloc[i:i + TEXTS] for part in frames for i in range(0, len(part), TEXTS)):
            rows = []
            for a, b in known.encode(frame["text"].tolist()):
                if not len(a):
                    rows.append((0, 0, 0, 0, "", NONE, NONE))
                    continue
                cuts = borders(known.sizes[0][a], known.sizes[1][b])
                pairs, times = links(a, b, cuts)
                rows.append((len(a), len(b), len(cuts[0]), int(times.sum()), sha256(
                    known.written_groups((a, b), cuts).encode()).hexdigest(), pairs, times))
            yield pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
                               ).assign(number=frame["number"].to_numpy(), doc_id=frame["doc_id"].to_numpy())

    # Ids travel as text, since pandas would round those that stand beside a null.
    rows = materialize(docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_of().alias("text"),
                                   F.monotonically_increasing_id().alias("number")).mapInPandas(
        aligned, ROW), "aligned")
    frequency = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").count().withColumn(
        "a", F.shiftright("pair", SIDE))
    # One row for each id of the vocabulary at most.
    highest = frequency.groupBy("a").agg(F.max("count").alias("highest"))
    counts = materialize(frequency.join(F.broadcast(highest), "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")
    *frequent, least = _frequent(counts)
    shared = context.broadcast(frequent)

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, often, best = shared.value
        for frame in frames:
            sizes = frame["pairs"].map(len).to_numpy(np.int64)
            own, times = (np.concatenate([NONE, *frame[c]]).astype(np.int64) for c in ("pairs", "times"))
            row = np.repeat(np.arange(len(frame)), sizes)
            at = np.searchsorted(pairs, own)
            known = at < len(pairs)
            known[known] = pairs[at[known]] == own[known]
            at, found = at[known], times[known]
            sums = np.zeros((2, len(frame)), np.int64)
            np.add.at(sums[0], row[known], found * best[at])
            np.add.at(sums[1], row[known], found * often[at])
            borders_of_rest = np.cumsum(np.bincount(row[~known], minlength=len(frame)))[:-1]
            yield frame.assign(n_best=sums[0], count_sum=sums[1], pairs=np.split(own[~known], borders_of_rest),
                               times=np.split(times[~known], borders_of_rest))

    scored = materialize(rows.mapInPandas(
        summed, f"{ROW}, n_best long, count_sum long"), "scored")
    rest = scored.where(F.size("pairs") > 0).select("number", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    added = rest.select("number", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(
        counts.where(F.col("count") < least), "pair").groupBy("number").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("count")).alias("more_sum"))
    plus = lambda one, more: (F.col(one) + F.coalesce(more, F.lit(0))).alias(one)
    return scored.join(added, "number", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256")

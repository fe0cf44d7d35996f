"""Long passages that occur in more than one document, by a sparse suffix array.

Of all places in a text where a suffix could begin, only minimisers are kept: the place of
the smallest hash of eight words in every stretch as long as the shortest passage.  A shared
passage therefore has a kept place in common, wherever it stands.  Places whose eight words
occur in one document only are dropped.

Each place stands for the stretches that it was picked for.  Most places of copied texts have
these words in common with another document from end to end, which a hash of them tells.  Only
the others, mostly at the ends of passages, are sorted by the words that follow and compared
with their neighbours, then sorted again by the words before; each match is extended to both
sides.  Of places with equal words, those of two documents take part for all.

Neighbours tell how far a place agrees with any other document on either side.  Where no
single neighbour agrees as far on both sides, another document may still share a passage.
For these places every stretch as long as the shortest passage is hashed and looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.llm.common import text_of
from tillslip.llm.words import mixed, run_hashes, shingle_hashes, words_per_text
from tillslip.sources.tables import materialize

#: Words in the shortest passage reported, and in the hash that picks a place.
SHORTEST, GRAM = 50, 8
WINDOW = SHORTEST - GRAM + 1
BROADCAST_ROWS = 1_000_000
PICKED = "gram long, doc_id long, place int, before int, after int, around long"
PLACES = "gram long, doc_id long, place int, behind binary, ahead binary"
#: Words before a place that a shortest passage around its eight words can have.
BEFORE = SHORTEST - GRAM


def minimisers(words: np.ndarray) -> pd.DataFrame:
    """Places of the smallest hash in each window, with these hashes.

    ``before`` and ``after`` tell how far the stretches reach that a place was picked for, and
    ``around`` is a hash of all their words.
    """
    if len(words) < SHORTEST:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("gram", "place", "before", "after", "around")})
    grams = shingle_hashes(words, GRAM)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    places, starts = np.unique(windows.argmin(axis=1) + np.arange(len(windows)), return_index=True)
    ends = np.append(starts[1:], len(windows)) - 1 + SHORTEST
    return pd.DataFrame({"gram": grams[places].astype(np.int64), "place": places, "before": places - starts,
                         "after": ends - places, "around": run_hashes(words, starts, ends).astype(np.int64)})


def _picked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [minimisers(words) for words in words_per_text(frame["text"].tolist())]
        if found:
            yield pd.concat(found, ignore_index=True).assign(
                doc_id=np.repeat(frame["doc_id"].to_numpy(), [len(rows) for rows in found]))


def _with_context(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sixteen bits of each word around the places; zero beyond the text's ends."""
    for frame in frames:
        rows = []
        for doc_id, places, words in zip(frame["doc_id"], frame["places"],
                                         words_per_text(frame["text"].tolist())):
            edge = np.zeros(SHORTEST, np.uint16)
            short = np.concatenate([edge, (words >> np.uint64(40)).astype(np.uint16) | np.uint16(1), edge])
            places = np.asarray(places)
            places = np.sort(places[places + GRAM <= len(words)])
            grams = shingle_hashes(words, GRAM)
            for place in places.tolist():
                at = place + SHORTEST
                rows.append((int(grams[place].astype(np.int64)), doc_id, place,
                             short[at - SHORTEST:at][::-1].tobytes(), short[at:at + SHORTEST].tobytes()))
        yield pd.DataFrame(rows, columns=["gram", "doc_id", "place", "behind", "ahead"])


def _matching(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words in a row agree from the start, row by row."""
    same = (one == other) & (one != 0)
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def _comparing(side: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Passages that sorted neighbours share; then how far places agree with others; then
        the first and last rows, whose other neighbours are elsewhere."""
        rows = pd.concat(list(frames) or [pd.DataFrame()], ignore_index=True)
        if not len(rows):
            return
        behind, ahead = (np.frombuffer(b"".join(rows[c]), np.uint16).reshape(len(rows), -1)
                         for c in ("behind", "ahead"))
        docs, grams, places = (rows[c].to_numpy() for c in ("doc_id", "gram", "place"))
        number = np.arange(len(rows))
        new = np.append(True, docs[1:] != docs[:-1])
        # The nearest rows before and after that belong to another document.
        before = np.maximum.accumulate(np.where(new, number, 0)) - 1
        ends = np.append(new[1:], True)
        after = np.minimum.accumulate(np.where(ends, number, len(rows))[::-1])[::-1] + 1
        # The longest match on the sorted side, and how far the same neighbour matches on the other.
        reach, rest = np.full((2, len(rows)), -1)
        for other in (before, after):
            here = (other >= 0) & (other < len(rows))
            i = number[here]
            i = i[grams[i] == grams[other[i]]]
            j = other[i]
            left, right = _matching(behind[i], behind[j]), _matching(ahead[i], ahead[j])
            long = left + right >= SHORTEST
            yield pd.DataFrame({"doc_id": docs[i], "start": places[i] - left, "end": places[i] + right,
                                "other_id": docs[j]})[long].assign(
                gram=None, place=None, behind=None, ahead=None, reach=None, rest=None)
            near, far = np.full((2, len(rows)), -1)
            near[i], far[i] = (right, left) if side == "ahead" else (left, right)
            # A neighbour elsewhere may match in full.
            near[~here] = SHORTEST
            rest = np.where(near > reach, far, np.where(near == reach, np.maximum(far, rest), rest))
            reach = np.maximum(near, reach)
        unsure = (reach >= 0) & (rest < (BEFORE if side == "ahead" else SHORTEST))
        yield pd.DataFrame({"gram": grams, "doc_id": docs, "place": places, "reach": reach, "rest": rest})[
            unsure].assign(start=None, end=None, other_id=None, behind=None, ahead=None)
        yield rows.iloc[[0, -1] if len(rows) > 1 else [0]].assign(
            start=None, end=None, other_id=None, reach=None, rest=None)
    return compared


def _shared(places: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """Passages found with the places in order of the words on one side, and how far the
    places agree with others where that leaves passages open."""
    schema = ("doc_id long, start long, end long, other_id long, gram long, place int, behind binary, "
              "ahead binary, reach int, rest int")
    order = ["gram", side, "doc_id", "place"]
    found = materialize(places.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _comparing(side), schema), "neighbours")
    edges = found.where("ahead is not null").select("gram", "doc_id", "place", "behind", "ahead")
    between = edges.coalesce(1).sortWithinPartitions(*order).mapInPandas(_comparing(side), schema)
    return (found.unionByName(between).where("other_id is not null").select("doc_id", "start", "end", "other_id"),
            found.where("reach is not null").select("gram", "doc_id", "place", "reach", "rest"))


def _stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of all stretches of the shortest passage's length that hold a place's eight words."""
    for frame in frames:
        behind, ahead = (np.frombuffer(b"".join(frame[c]), np.uint16).reshape(len(frame), -1)
                         for c in ("behind", "ahead"))
        around = np.hstack([behind[:, :BEFORE][:, ::-1], ahead])
        hashes = shingle_hashes(mixed(around.ravel().astype(np.uint64)), SHORTEST) if len(frame) else np.zeros(0)
        # Zeros stand beyond the text's ends.
        row, first = np.nonzero((around[:, :BEFORE + 1] != 0) & (around[:, SHORTEST - 1:] != 0))
        place = frame["place"].to_numpy()[row]
        yield pd.DataFrame({"stretch": hashes[row * around.shape[1] + first].astype(np.int64),
                            "doc_id": frame["doc_id"].to_numpy()[row], "place": place,
                            "start": place - BEFORE + first})


def _other() -> Column:
    """The id ``a`` of a group, or ``b`` for rows of ``a`` itself."""
    return F.when(F.col("a") == F.col("doc_id"), F.col("b")).otherwise(F.col("a"))


def _looked_up(places: DataFrame, ahead: DataFrame, behind: DataFrame) -> DataFrame:
    """Passages around the places where neighbours leave some open."""
    key = ["gram", "doc_id", "place"]
    none = F.lit(None).cast("int")
    sides = ahead.select(*key, F.col("reach").alias("right"), F.col("rest").alias("left_then"),
                         none.alias("left"), none.alias("right_then")).unionByName(
        behind.select(*key, none.alias("right"), none.alias("left_then"),
                      F.least("reach", F.lit(BEFORE)).alias("left"), F.col("rest").alias("right_then")))
    left_open = materialize(sides.groupBy(*key).agg(
        F.max("right").alias("right"), F.min("left_then").alias("left_then"), F.max("left").alias("left"),
        F.min("right_then").alias("right_then")).where(
        (F.col("left") + F.col("right") >= SHORTEST) & (F.col("left_then") < F.col("left"))
        & (F.col("right_then") < F.col("right"))).select(*key), "open_places")
    stretches = lambda rows: rows.mapInPandas(_stretches, "stretch long, doc_id long, place int, start long")
    # Written first, so that the join may split a stretch that many documents hold.
    common = materialize(stretches(places.join(left_open.select("gram").distinct(), "gram", "left_semi")).groupBy(
        "stretch").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b"), "common_stretches")
    # Stretches around one place overlap, so they make one passage.
    return stretches(places.join(left_open, key, "left_semi")).join(common, "stretch").groupBy("doc_id", "place").agg(
        F.min("start").alias("start"), (F.max("start") + SHORTEST).alias("end"),
        F.min(_other()).alias("other_id")).drop("place")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, other_id) of every passage of 50 words or more that another
    document has too.

    ``start`` and ``end`` count words; passages that touch are joined, and ``other_id`` is
    the smallest id met.  Rows without an id and texts of fewer words have none; repeated ids
    count as one document.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    picked = docs.mapInPandas(_picked, PICKED)
    # Written first, so that the joins may split what many documents hold.
    common = materialize(picked.groupBy("gram").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("gram"), "common_grams")
    kept = materialize(picked.join(common, "gram"), "kept_places")
    around = ["gram", "around"]
    first = materialize(kept.groupBy(*around).agg(F.min("doc_id").alias("a")), "first_holders")
    # The two smallest ids that hold the same words; the second is null if there is one only.
    held = materialize(kept.join(first, around).groupBy(*around, "a").agg(
        F.min(F.when(F.col("doc_id") > F.col("a"), F.col("doc_id"))).alias("b")), "holders")
    known = kept.join(held, around)
    whole = known.where("b is not null").select(
        "doc_id", (F.col("place") - F.col("before")).cast("long").alias("start"),
        (F.col("place") + F.col("after")).cast("long").alias("end"), _other().alias("other_id"))
    single = materialize(held.where("b is null").select("gram").distinct(), "compared_grams")
    compared = known.where("b is null").unionByName(
        known.where("doc_id in (a, b) and b is not null").join(single, "gram", "left_semi"))
    wanted = materialize(compared.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "compared_places")
    if wanted.select(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0] <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    places = materialize(docs.join(wanted, "doc_id").mapInPandas(_with_context, PLACES), "places")
    (one, ahead), (two, behind) = _shared(places, "ahead"), _shared(places, "behind")
    spans = whole.unionByName(one).unionByName(two).unionByName(_looked_up(places, ahead, behind)).groupBy(
        "doc_id", "start", "end").agg(F.min("other_id").alias("other_id"))
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = spans.withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1)).withColumn(
        "number", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("doc_id", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id")).drop("number")

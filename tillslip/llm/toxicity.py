"""Toxic documents by a learned lexicon that also matches misspelled terms.

Words and word stems that stand out in documents marked toxic form a trie.  A
Levenshtein automaton walks the trie along each distinct word, so words one edit away
from a longer term are found too.  Every hit is weighed by its kind: exact, misspelled or
with a wrong first letter, and whether the words around it hold quotation marks.  How often hits of
each kind come from toxic documents is learned as well, by their number; a document's
score is the rate for its most telling kind.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.common import text_of
from tillslip.llm.training import training_texts
from tillslip.llm.words import shingle_hashes, words_per_text

WORD = re.compile(r"\w+")
QUOTES = frozenset("\"“”„«»‹›")
#: Characters on each side of a hit that are searched for quotation marks.
WINDOW = 30
#: Terms shorter than this must be spelled right.
SHORTEST_MISSPELLED = 5
#: Shorter words are terms only as they stand: no stems, and not counted with longer words.
SHORTEST_TERM = 4
#: Kinds of hits, the most telling first, and what to expect of each before any rows are seen.
KINDS = {"word": 0.9, "word with a known stem": 0.5, "misspelled": 0.5,
         "quoted word": 0.5, "quoted stem": 0.3, "quoted misspelled": 0.25,
         "wrong first letter": 0.25, "quoted wrong first letter": 0.1}
#: For what the lexicon says of a word, its kinds of hits without and with quotation marks.
PLACES = ((0, 3), (1, 4), (2, 5), (6, 7))
#: Hits of one kind in a document are told apart up to this number.
MOST_COUNTED = 8


@dataclass
class Lexicon:
    """A trie of terms, read by words with at most one edit.

    ``terms`` maps each term to whether it is a stem, which any ending may follow.
    The automaton's states are sets of (trie node, edit so far); each is worked out
    when a word first reaches it.  The edit is 0 for none, 2 for another or one more letter
    at the word's start, and 1 for any other.
    """

    terms: dict[str, bool]
    nodes: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, bool] = field(default_factory=dict)
    can_err: list[bool] = field(default_factory=lambda: [True])

    def __post_init__(self):
        for term, stem in self.terms.items():
            node = 0
            for letter in term:
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                    self.can_err.append(False)
                node = self.nodes[node][letter]
                self.can_err[node] |= len(term) >= SHORTEST_MISSPELLED
            self.ends[node] = stem
        self.letters = {c for node in self.nodes for c in node}
        self.start = self._with_left_out({(0, 0)})
        self.next: dict[tuple[frozenset, str], frozenset] = {}

    def _with_left_out(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds the nodes reached if the word leaves out one letter of the term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits
                                  for child in self.nodes[node].values() if self.can_err[child]})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits in state:
            children = self.nodes[node]
            if letter in children:
                out.add((children[letter], edits))
            if self.ends.get(node):
                out.add((node, edits))
            elif not edits and self.can_err[node]:
                edit = 1 if node else 2
                out.add((node, edit))
                out |= {(child, edit) for child in children.values() if self.can_err[child]}
        return self._with_left_out(out)

    def kind(self, word: str) -> int:
        """0 for a term, 1 for a word with a known stem, 2 for a misspelled one, 3 for one with
        a wrong first letter, -1 for others."""
        state = self.start
        for letter in word:
            key = state, letter if letter in self.letters else ""
            if (found := self.next.get(key)) is None:
                found = self.next[key] = self._step(*key)
            state = found
            if not state:
                return -1
        return min((1 + edits if edits else int(self.ends[node])
                    for node, edits in state if node in self.ends), default=-1)


class Finder:
    """Finds a text's hits."""

    def __init__(self, lexicon: Lexicon):
        self.kind = lru_cache(maxsize=300_000)(lexicon.kind)

    def hits(self, text: str) -> np.ndarray:
        counts = np.zeros(len(KINDS), int)
        lower = text.lower()
        found = {w: kind for w in set(WORD.findall(lower)) if (kind := self.kind(w)) >= 0}
        if found:
            for hit in re.finditer(r"\b(?:" + "|".join(map(re.escape, found)) + r")\b", lower):
                around = lower[max(0, hit.start() - WINDOW):hit.end() + WINDOW]
                counts[PLACES[found[hit[0]]][not QUOTES.isdisjoint(around)]] += 1
        return counts

    def group(self, text: str) -> int:
        """The text's most telling kind of hit and their number, as one number; 0 for none."""
        counts = self.hits(text)
        kind = int(np.argmax(counts > 0))
        return kind * MOST_COUNTED + min(int(counts[kind]), MOST_COUNTED) if counts.any() else 0


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, bool]
    #: Share of toxic documents in each group of documents.
    rates: tuple[float, ...]

    def column(self, text: Column) -> Column:
        """The score of each text, from 0 to 1: the share of toxic documents in its group."""
        terms, rates = self.terms, self.rates

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            group = Finder(Lexicon(terms)).group
            for texts in batches:
                yield pd.Series([rates[group(t)] for t in texts], dtype=float)
        return scored(text)


def word_counts(texts: DataFrame) -> DataFrame:
    """Per word: the toxic and the other documents that hold it.

    Near copies would make all their words stand out, so of documents with the same
    smallest shingle hash one is counted.
    """
    @F.pandas_udf("long")
    def leading(column: pd.Series) -> pd.Series:
        return pd.Series([int(shingle_hashes(w, 5).min() >> np.uint64(1)) if len(w) else 0
                          for w in words_per_text(column.tolist())])

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            toxic, other = Counter(), Counter()
            for text, label in zip(frame["text"], frame["label"]):
                (toxic if label else other).update(set(WORD.findall(text.lower())))
            words = list(toxic | other)
            yield pd.DataFrame({"word": words, "toxic": [toxic[w] for w in words],
                                "other": [other[w] for w in words]})

    marked = texts.withColumn("_lead", leading("text"))
    kept = marked.join(marked.groupBy("_lead", "label").agg(
        F.min(F.xxhash64("text")).alias("_one")), ["_lead", "label"]).where(
        F.xxhash64("text") == F.col("_one")).dropDuplicates(["_lead", "label"])
    return kept.select("text", "label").mapInPandas(
        counted, "word string, toxic long, other long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_terms(words: DataFrame, n_toxic: int, n_other: int, most: int = 5_000) -> dict[str, bool]:
    """Words and stems far likelier in toxic documents than chance allows.

    Each beginning of a word gathers the counts of all words that start with it.  A
    beginning is a term if it stands out and no single longer one accounts for most of
    its toxic documents.  Words too short for a beginning count by themselves.  The
    ``most`` strongest are kept.
    """
    share = max(n_toxic, 1) / max(n_toxic + n_other, 2)
    cut = F.explode(F.sequence(F.least(F.lit(SHORTEST_TERM), F.length("word")), F.length("word"))).alias("n")
    begins = words.where(F.length("word").between(1, 30)).select(
        "*", cut).groupBy(F.expr("left(word, n)").alias("term")).agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"),
        F.sum(F.when(F.length("word") == F.col("n"), F.col("toxic")).otherwise(0)).alias("whole"))
    rate = F.col("toxic") / (F.col("toxic") + F.col("other"))
    evidence = F.col("toxic") * F.log(rate / share) + F.when(F.col("other") > 0, F.col("other")
                                                           * F.log((1 - rate) / (1 - share))).otherwise(0)
    found = begins.where((F.col("toxic") >= 4) & (rate > 0.8)).withColumn("evidence", evidence).where(
        F.col("evidence") > log(1e6)).orderBy(F.desc("evidence"), "term").limit(most).collect()
    longer = Counter()
    for row in found:
        longer[row.term[:-1]] = max(longer[row.term[:-1]], row.toxic)
    terms = {row.term: row.whole < 0.5 * row.toxic for row in found
             if len(row.term) < SHORTEST_TERM or longer[row.term] < 0.5 * row.toxic}
    return {t: stem for t, stem in terms.items()
            if not any(terms.get(t[:k]) for k in range(SHORTEST_TERM, len(t)))}


def in_many_places(texts: DataFrame, terms: dict[str, bool]) -> dict[str, bool]:
    """The terms that follow many different words in the toxic documents.

    Parts of a text that was copied with small changes always follow the same word.
    """
    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = Finder(Lexicon(terms)).kind
        for frame in frames:
            found = set()
            for text in frame["text"]:
                words = WORD.findall(text.lower())
                for i in [i for i, word in enumerate(words) if 0 <= kind(word) <= 1]:
                    term = next((t for k in range(SHORTEST_TERM, len(words[i]) + 1)
                                 if (t := words[i][:k]) in terms), words[i])
                    found.add((term, words[i - 1] if i else ""))
            yield pd.DataFrame(list(found), columns=["term", "after"])

    counts = texts.where("label = 1").mapInPandas(places, "term string, after string")
    many = {row.term for row in counts.distinct().groupBy("term").count()
            .where("count >= 4").collect()}
    return {term: stem for term, stem in terms.items() if term in many}


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learns terms and rates from the labelled documents that may be learned from.

    Without labelled toxic documents the lexicon is empty and every score is low.
    """
    texts = training_texts(docs, labels, label)
    sizes = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    terms = in_many_places(texts, learn_terms(
        word_counts(texts), sizes.get(1, 0), sizes.get(0, 0)))

    @F.pandas_udf("int")
    def grouped(column: pd.Series) -> pd.Series:
        group = Finder(Lexicon(terms)).group
        return pd.Series([group(t) for t in column])

    toxic, other = np.zeros((2, 1 + len(KINDS) * MOST_COUNTED))
    for row in texts.groupBy(grouped("text").alias("g"), "label").count().collect():
        (toxic if row.label else other)[row.g] += row["count"]
    expected = np.append(0.0, np.repeat(list(KINDS.values()), MOST_COUNTED))
    return ToxicityModel(terms, tuple(((toxic + 2 * expected) / (toxic + other + 2)).tolist()))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity_score") -> DataFrame:
    """The documents with their score; null texts are scored as empty ones."""
    return docs.withColumn(name, model.column(text_of()))

"""Byte-level BPE encoding by speculation and verification.

Each distinct word is first cut greedily into the longest tokens of the
vocabulary.  A token sequence is the word's true encoding exactly when every
adjacent pair of tokens would also stay apart if encoded alone, so the pairs of
all new words are tested together with array operations.  Only words with a
failing pair are merged step by step.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.common import new_name, text_of

#: How byte-level vocabularies split a text into words before merging.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NEVER = np.int64(2**62)
#: Distinct words remembered by a task before it starts afresh.
WORDS_KEPT = 500_000
#: Words of more bytes are merged one by one, in time about in line with their length.
LONG_WORD = 256


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of one vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        names = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = names
        self.bytes_of = [b""] * (1 + max([*names.values(), *self.special.values()]))
        for token, i in chain(names.items(), ((s.encode(), i) for s, i in self.special.items())):
            self.bytes_of[i] = token
        self.longest = max(map(len, names))
        size = len(self.bytes_of)
        # For each token: when its merge comes, and the two tokens merged.
        self.made = np.full(size, -1, np.int64)
        self.left = np.arange(size)
        self.right = np.arange(size)
        pairs = [[as_bytes(x) for x in (pair.split(" ") if isinstance(pair, str) else pair)]
                 for pair in spec["model"]["merges"]]
        a, b, whole = np.array([(names[a], names[b], names[a + b]) for a, b in pairs]).T
        self.made[whole], self.left[whole], self.right[whole] = np.arange(len(whole)), a, b
        self.merges = {pair: made for pair, made in zip(zip(a.tolist(), b.tolist()), enumerate(whole.tolist()))}
        order = np.argsort(a << 32 | b)
        self.pair_keys = np.append((a << 32 | b)[order], NEVER)
        self.pair_ranks = np.append(order, NEVER)
        self.pair_whole = np.append(whole[order], 0)
        self.of_byte = np.array([names[bytes([i])] for i in range(256)])

    def merge_of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the merge of each pair; NEVER where there is none."""
        key = a << 32 | b
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER), self.pair_whole[at]

    def greedy(self, word: bytes) -> list[int]:
        out, at, ids, longest = [], 0, self.ids, self.longest
        while at < len(word):
            end = min(len(word), at + longest)
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge ever joins the last part of ``a`` to the first of ``b``.

        Walks down the right edge of ``a`` and the left edge of ``b``, latest merge
        first, through the parts that are present at the same time.  A merge across
        the border happens if it ranks before the merges that use up both parts; of
        two equal merges the left one comes first.
        """
        apart = np.ones(len(a), bool)
        used_a, used_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        live, a, b = np.arange(len(a)), a.copy(), b.copy()
        while live.size:
            rank, _ = self.merge_of(a, b)
            joined = (rank < used_a) & (rank <= used_b) & (rank < NEVER)
            apart[live[joined]] = False
            made_a, made_b = self.made[a], self.made[b]
            go_on = ~joined & ((made_a >= 0) | (made_b >= 0))
            down_a = made_a >= made_b
            used_a, used_b = np.where(down_a, made_a, used_a), np.where(down_a, used_b, made_b)
            a, b = np.where(down_a, self.right[a], a), np.where(down_a, b, self.left[b])
            live, a, b, used_a, used_b = (x[go_on] for x in (live, a, b, used_a, used_b))
        return apart

    def merged(self, words: list[bytes]) -> list[list[int]]:
        """Encodings by merging, in every word at once, its best-ranked pair until none is left."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[list[int]] = [[] for _ in words]
        while tokens.size:
            rank, whole = np.full(len(tokens), NEVER), np.zeros(len(tokens), np.int64)
            inside = np.flatnonzero(word[1:] == word[:-1])
            rank[inside], whole[inside] = self.merge_of(tokens[inside], tokens[inside + 1])
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(tokens)))
            best = np.minimum.reduceat(rank, starts)
            ready = best == NEVER
            for start, n in zip(starts[ready].tolist(), lengths[ready].tolist()):
                done[word[start]] = tokens[start:start + n].tolist()
            chosen = (rank == np.repeat(best, lengths)) & (rank < NEVER)
            # Of overlapping pairs, as in "aaa", every second one counts, from the left.
            at = np.flatnonzero(chosen)
            first = np.append(True, np.diff(at) > 1)[:len(at)]
            run_start = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
            at = at[(at - run_start) % 2 == 0]
            tokens[at] = whole[at]
            keep = ~np.repeat(ready, lengths)
            keep[at + 1] = False
            tokens, word = tokens[keep], word[keep]
        return done

    def merged_alone(self, word: bytes) -> list[int]:
        """The encoding of one word by merging, with a heap of the pairs that could be next."""
        array = self.of_byte[np.frombuffer(word, np.uint8)]
        tokens, size = array.tolist(), len(array)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks, _ = self.merge_of(array[:-1], array[1:])
        waiting = [(rank, i, tokens[i], tokens[i + 1]) for i, rank in enumerate(ranks.tolist()) if rank < NEVER]
        heapify(waiting)
        while waiting:
            _, i, one, other = heappop(waiting)
            j = after[i]
            if tokens[i] != one or j == size or tokens[j] != other:
                continue  # One of the two was merged meanwhile.
            tokens[i], tokens[j] = self.merges[one, other][1], None
            after[i] = k = after[j]
            if k < size:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < size and (merge := self.merges.get((tokens[left], tokens[right]))):
                    heappush(waiting, (merge[0], left, tokens[left], tokens[right]))
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        proposed = [self.greedy(w) for w in words]
        lengths = np.fromiter(map(len, proposed), np.int64, len(words))
        tokens = np.fromiter(chain.from_iterable(proposed), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inside] << 32 | tokens[inside + 1], return_inverse=True)
        apart = self.stay_apart(pairs >> 32, pairs & (2**32 - 1))
        failing = np.unique(owner[inside[~apart[which]]]).tolist()
        short = [i for i in failing if len(words[i]) <= LONG_WORD]
        for i, tokens in zip(short, self.merged([words[i] for i in short])):
            proposed[i] = tokens
        for i in failing:
            if len(words[i]) > LONG_WORD:
                proposed[i] = self.merged_alone(words[i])
        return proposed


class Slots(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        return slot


class Encoder:
    """Encodes texts, remembering the words it has seen.

    Without ``specials``, special tokens written out in a text are text like any other.
    """

    def __init__(self, vocabulary: Vocabulary, specials: bool = True):
        self.vocabulary = vocabulary
        self.split = regex.compile(WORDS).findall
        self.specials = regex.compile("(" + "|".join(
            map(regex.escape, vocabulary.special)) + ")") if specials and vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        self.slots = Slots()
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.uint32)

    def _words(self, text: str) -> list[str]:
        if not self.specials or not any(s in text for s in self.vocabulary.special):
            return self.split(text)
        pieces = self.specials.split(text)
        return [w for i, piece in enumerate(pieces)
                for w in ([piece] if i % 2 else self.split(piece))]

    def _learn(self, words: list[str]) -> None:
        special = self.vocabulary.special if self.specials else {}
        coded = self.vocabulary.encode_words([w.encode() for w in words])
        coded = [[special[w]] if w in special else c for w, c in zip(words, coded)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        starts = len(self.tokens) + np.cumsum(lengths) - lengths
        new = np.fromiter(chain.from_iterable(coded), np.uint32, int(lengths.sum()))
        self.starts, self.lengths = np.append(self.starts, starts), np.append(self.lengths, lengths)
        self.tokens = np.append(self.tokens, new)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.slots) > WORDS_KEPT:
            self.forget()
        slots, known = self.slots, len(self.slots)
        rows = []
        for text in texts:
            words = self._words(text)
            rows.append(np.fromiter(map(slots.__getitem__, words), np.int64, len(words)))
        if len(slots) > known:
            self._learn(list(slots)[known:])
        out = []
        for row in rows:
            lengths = self.lengths[row]
            ends = np.cumsum(lengths)
            shift = np.repeat(self.starts[row] - ends + lengths, lengths)
            out.append(self.tokens[shift + np.arange(len(shift))])
        return out


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _shared_vocabulary(df: DataFrame, path: str | None):
    """The vocabulary file's text (a few MB), sent to every executor."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a Python process, so they share the words seen."""
    return Encoder(Vocabulary(vocabulary))


def _text(row: bytes, bytes_of: Callable[[int], bytes]) -> str:
    return b"".join(map(bytes_of, np.frombuffer(row, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: str | None = None,
                 read_back: bool = False) -> DataFrame:
    """Adds ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``;
    with ``read_back`` also ``decoded``, the text that these ids stand for.

    Special tokens written out in a text get their own id.  Null texts are
    encoded as empty texts, to no tokens.  Other columns stay; columns that are
    already called like a new one are replaced.
    """
    shared = _shared_vocabulary(docs, vocabulary)

    @F.pandas_udf("token_ids binary, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        bytes_of = encoder.vocabulary.bytes_of.__getitem__
        for texts in batches:
            ids: list[bytes] = []
            for i in range(0, len(texts), 500):
                part = texts.iloc[i:i + 500].tolist()
                ids += [x.astype("<u4").tobytes() for x in encoder.encode(part)]
            back = [_text(x, bytes_of) if read_back else None for x in ids]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series(back, dtype=object)})

    both = new_name(docs, "encoded")
    out = docs.withColumn(both, encoded(text_of()))
    new = {"token_ids": F.col(f"{both}.token_ids"),
           "n_tokens": F.floor(F.octet_length(f"{both}.token_ids") / 4).cast("long")}
    if read_back:
        new["decoded"] = F.col(f"{both}.decoded")
    return out.withColumns(new).drop(both)


def decoded_text(docs: DataFrame, tokens: str = "token_ids",
                 vocabulary: str | None = None) -> Column:
    """The text that a column of token ids stands for, special tokens included."""
    shared = _shared_vocabulary(docs, vocabulary)

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        bytes_of = _encoder(shared.value).vocabulary.bytes_of.__getitem__
        return pd.Series([_text(row, bytes_of) for row in rows], dtype=object)

    return decoded(F.col(tokens))

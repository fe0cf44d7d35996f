"""Word and shingle hashes of many texts at once, as numpy arrays.

Words are runs of anything but space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased.  Equal words have equal 64-bit hashes on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_CODES[_GAP] = 0
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (and end)."""
    coded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(coded) + b" ", np.uint8)
    gap = _GAP[data]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    begins = 1 + np.cumsum([0, *(len(c) + 1 for c in coded)])
    bounds = np.searchsorted(starts, begins)
    if not starts.size:
        return np.zeros(0, np.uint64), bounds
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.full(int(spans.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mixed(np.add.reduceat(_CODES[data[starts[0]:]] * powers[place], starts - starts[0])), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words; of the whole sequence if it is shorter."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    total = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        total += words[k:n - width + 1 + k] * _PLACES[k]
    return mixed(total + np.uint64(width))


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words from each start up to its end; runs may overlap."""
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), _BASE)))
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
    # Divided by the power at the start, so that a run has the same hash wherever it stands.
    shift = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), _INVERSE)))[starts]
    return mixed((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))


def in_parts(texts: list[str], most: int = 250_000) -> Iterator[slice]:
    """Slices of the texts of about ``most`` characters each, to bound memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def in_rows(frames: Iterator[pd.DataFrame], most: int = 1000) -> Iterator[pd.DataFrame]:
    """The rows in frames of ``most`` at most, to bound what is made of them at a time."""
    for frame in frames:
        yield from (frame.iloc[i:i + most] for i in range(0, len(frame), most))


def words_per_text(texts: list[str]) -> Iterator[np.ndarray]:
    """Word hashes of one text after the other."""
    for part in in_parts(texts):
        words, bounds = word_hashes(texts[part])
        yield from (words[a:b] for a, b in zip(bounds[:-1], bounds[1:]))

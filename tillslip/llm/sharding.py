"""Reproducible shuffled shards by a Feistel permutation of row numbers.

Every row gets its number in (doc_id, text checksum, size) order.  A keyed
Feistel network permutes the smallest power of four that holds all numbers;
numbers that land beyond the last row are permuted again until they fall inside
(cycle walking), which keeps the map one-to-one.  The permuted position gives
shard and slot by division, so either can be computed from a row number, and a
row number from them, without a lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.llm.common import checkpointed, text_of


def _mixed(x: np.ndarray) -> np.ndarray:
    """An integer hash of each 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD1B54A32D192ED03)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class RowPermutation:
    """A keyed one-to-one map of 0 .. n_rows-1 onto itself."""

    n_rows: int
    seed: int = 0
    rounds: int = 6

    @property
    def half_bits(self) -> int:
        return max(1, ((max(self.n_rows, 2) - 1).bit_length() + 1) // 2)

    def _once(self, values: np.ndarray, order: range) -> np.ndarray:
        bits, mask = np.uint64(self.half_bits), np.uint64((1 << self.half_bits) - 1)
        left, right = values >> bits, values & mask
        for k in order:
            key = np.uint64((self.seed * 1_000_003 + k + 1) & (2**64 - 1)) << np.uint64(32)
            left, right = right, left ^ (_mixed(right ^ key) & mask)
        return (right << bits) | left

    def _walked(self, values: np.ndarray, order: range) -> np.ndarray:
        out = self._once(np.asarray(values).astype(np.uint64), order)
        while (outside := np.flatnonzero(out >= np.uint64(self.n_rows))).size:
            out[outside] = self._once(out[outside], order)
        return out.astype(np.int64)

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walked(row_numbers, range(self.rounds))

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """The inverse of ``positions``."""
        return self._walked(positions, range(self.rounds - 1, -1, -1))

    def column(self, row_number: Column) -> Column:
        @F.pandas_udf("long")
        def permuted(numbers: pd.Series) -> pd.Series:
            return pd.Series(self.positions(numbers.to_numpy()))
        return permuted(row_number)


def number_rows(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """The rows with ``row_number`` from 0 without gaps, and their count.

    A range shuffle sorts the rows; each partition then needs only the number of
    rows before it.  Equal rows may be numbered either way round.  They are told
    apart by their place in the input, so many of them still spread over tasks.
    """
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    sort = [*order, "_place"]
    at = F.monotonically_increasing_id()
    placed = checkpointed(placed.repartitionByRange(*sort).sortWithinPartitions(*sort)
                          .drop("_place")
                          .withColumn("_part", F.shiftright(at, 33))
                          .withColumn("_offset", at.bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = placed.join(F.broadcast(starts), "_part").withColumn(
        "row_number", F.col("_start") + F.col("_offset")).drop("_part", "_offset", "_start")
    return numbered, placed.count()


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, row_number,
    position, shard and slot.  Null texts count as empty; null and repeated ids
    are rows like any other; an empty table gives no rows.  Other columns of the
    input are not read.
    """
    rows = docs.select("doc_id", (F.octet_length(text_of()) + 1).cast("long").alias("size"),
                       F.crc32(text_of().cast("binary")).alias("text_crc32"))
    numbered, n_rows = number_rows(rows, "doc_id", "text_crc32", "size")
    position = RowPermutation(n_rows, seed).column(F.col("row_number"))
    return numbered.withColumn("position", position).select(
        "*", (F.col("position") % shards).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("long").alias("slot"))

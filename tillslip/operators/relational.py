"""Reusable DataFrame operators.

All are compositions of built-in operators, so Catalyst plans them: partial
aggregation before shuffles, ``WindowGroupLimit`` for keep-best/top-k per
group, ``TakeOrderedAndProject`` for global top-k.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (a keep-best window).

    Spark plans ``row_number() = 1`` with a partial per-partition group limit
    before the shuffle, so repeated rows of a key are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_keep_rn", F.row_number().over(w))
            .where(F.col("_keep_rn") == 1).drop("_keep_rn"))


def fail_on_repeated_key(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Fail the query, naming the key, when a key value occurs on two rows.

    The check runs inside the plan (a window count plus ``raise_error`` in a
    filter), so no separate job reads the data twice and nothing is written
    by a plan that fails.
    """
    w = Window.partitionBy(*keys)
    key_text = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL"))
                                   for k in keys])
    message = F.concat(F.lit(f"key violation in {label}: "), key_text, F.lit(" is repeated"))
    return (df.withColumn("_key_rows", F.count(F.lit(1)).over(w))
            .where(F.when(F.col("_key_rows") > 1, F.raise_error(message))
                   .otherwise(F.lit(True)))
            .drop("_key_rows"))


def fail_on_null_key(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Fail the query when any key column is NULL."""
    cond = functools.reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.where(F.when(cond, F.raise_error(F.lit(f"key violation in {label}: null key")))
                    .otherwise(F.lit(True)))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; ties must be broken inside ``order``."""
    return df.orderBy(*order).limit(k)


def dense_rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                      name: str = "rank") -> DataFrame:
    """Add a dense rank per partition (ties share a rank, no gaps)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def latest_value(df: DataFrame, col: Column) -> DataFrame:
    """A one-row DataFrame with the largest value of ``col`` (lazy scalar)."""
    return df.agg(F.max(col).alias("latest"))


def count_rows_where(df: DataFrame, cond: Column, label: str) -> DataFrame:
    """One row: ``test`` = label and ``count`` = rows where ``cond`` is true."""
    return df.agg(F.count_if(cond).cast("bigint").alias("count")).select(
        F.lit(label).alias("test"), "count")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by position."""
    return functools.reduce(DataFrame.union, frames)


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named by their path
    (``cpg.$id.$oid``); arrays and maps stay whole.  One projection, so the
    optimizer still prunes whatever the caller does not use."""
    leaves: list[Column] = []

    def walk(prefix: list[str], dtype) -> None:
        for field in dtype.fields:
            path = [*prefix, field.name]
            if isinstance(field.dataType, StructType):
                walk(path, field.dataType)
            else:
                col = F.col(f"`{path[0]}`")
                for name in path[1:]:
                    col = col.getField(name)
                leaves.append(col.alias(separator.join(path)))

    walk([], df.schema)
    return df.select(*leaves)

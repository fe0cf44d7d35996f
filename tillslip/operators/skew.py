"""Joins whose left side has a few very frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys looked for at most, and keys that the sketch follows while it counts.
HOT_KEYS, FOLLOWED = 100, 10_000
#: A key is hot if it holds at least this share of all rows.
HOT_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Values of ``key`` that hold at least about ``share`` of the rows, ``HOT_KEYS`` at most.

    A frequent-items sketch counts them in one pass; its size does not grow with the data.
    """
    known = df.where(F.col(key).isNotNull())
    row = known.agg(F.count(F.lit(1)).alias("rows"), F.expr(
        f"approx_top_k(`{key}`, {HOT_KEYS}, {FOLLOWED})").alias("top")).first()
    return [item["item"] for item in row["top"] or () if item["count"] >= max(2, share * row["rows"])]


def join_around_hot_keys(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """``left`` joined with ``right``, in which each key has one row at most.

    Rows with a hot key meet the few rows of ``right`` that they need by broadcast and are not
    shuffled; all others are joined in the usual way.  ``left`` is read twice, so pass a
    stored table.  ``how`` is inner, left, left_semi or left_anti.
    """
    hot = hot_keys(left, key)
    if not hot:
        return left.join(right, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    few = F.broadcast(right.where(F.col(key).isin(hot)))
    return left.where(is_hot).join(few, key, how).unionByName(left.where(~is_hot).join(right, key, how))

"""Size-checked broadcast.

A side is broadcast only when a check proves it small; otherwise the join is
left to the planner (sort-merge, with adaptive skew splitting).  The check is a
bounded job: it reads at most ``max_rows + 1`` rows of the input the side is
derived from, so it stays cheap even when the input turns out to be large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000
DEFAULT_MAX_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class SizeBound:
    rows: int
    text_bytes: int
    fits: bool


def bound_lines(lines: DataFrame, text_col: str = "doc", max_rows: int = DEFAULT_MAX_ROWS,
                max_bytes: int = DEFAULT_MAX_BYTES) -> SizeBound:
    """Count rows and text bytes of an input, stopping after ``max_rows + 1`` rows.

    Anything derived from these lines without a join that multiplies rows has at
    most ``rows`` rows holding at most ``text_bytes`` bytes of text.
    """
    row = (lines.select(F.length(F.col(text_col)).alias("_n")).limit(max_rows + 1)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("_n"), F.lit(0)).alias("bytes"))
           .first())
    rows, text_bytes = int(row["rows"]), int(row["bytes"])
    return SizeBound(rows, text_bytes, rows <= max_rows and text_bytes <= max_bytes)


def maybe_broadcast(df: DataFrame, bound: SizeBound | None) -> DataFrame:
    """Hint a broadcast only when ``bound`` proved the side small."""
    return F.broadcast(df) if bound is not None and bound.fits else df

"""Regular-expression matches with their places in the text, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parts(text: Column, pattern: str) -> Column:
    """The text cut at every match: structs of the stretch before it and the match.

    The last struct holds the rest of the text, with a null match.
    """
    return F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def placed(pieces: Column) -> Column:
    """Adds ``start`` to each match: a 0-based count of code points.

    Matches come as structs of start, match and the characters just before it.
    """
    nothing = F.expr("named_struct('at', 0L, 'found', "
                     "cast(array() as array<struct<start:bigint,match:string,before:string>>))")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        found = F.struct(start.alias("start"), piece["match"].alias("match"),
                         F.right(piece["before"], F.lit(40)).alias("before"))
        return F.struct((start + F.length(piece["match"])).alias("at"),
                        F.concat(state["found"], F.array(found)).alias("found"))

    matches = F.filter(pieces, lambda piece: piece["match"].isNotNull())
    return F.aggregate(matches, nothing, step)["found"]


def listed(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def named(found: Column, kind: str) -> Column:
    """Placed matches as spans: kind, start, end (exclusive) and value."""
    return F.transform(found, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"),
        (s["start"] + F.length(s["match"])).alias("end"), s["match"].alias("value")))

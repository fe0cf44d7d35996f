"""A Merkle manifest of a dataset: one hash that stands for every row.

Rows become leaves.  Within each part of the dataset every ``FANOUT`` consecutive nodes are
hashed into their parent until one node, the part's root, is left; the parts' roots are
hashed in the same way into the root of the dataset.  Each row keeps the hashes beside its
way up, so that it can be checked against the root alone.

A parent's children are spread into columns, a slot for each, by conditional aggregates.
Joining the columns and hashing them gives the parent; leaving out one slot gives that
child's siblings.  Three levels are hashed per shuffle, so the number of shuffles grows with
the logarithm of the rows to the base 27.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.sharding import number_rows
from tillslip.sources.tables import materialize

#: Children of a node, and levels that are worked out after one shuffle.
FANOUT, LEVELS = 3, 3
WIDTH = prod([FANOUT] * LEVELS)
#: Rows of one part that meet what the part has in common in one task.
RANGE_BITS = 16


def sha256(*parts: Column) -> Column:
    """Lowercase hex digest of the parts in a row; missing parts count as empty."""
    return F.sha2(F.concat_ws("", *parts), 256)


def field(value: Column) -> Column:
    """A value that cannot be taken for its neighbours: its length in bytes, then the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(*values: Column) -> Column:
    return sha256(*map(field, values))


def _levels(blocks: DataFrame) -> DataFrame:
    """Adds columns h<level>_<number> for the nodes above the slots, up to the block's one."""
    for level in range(1, LEVELS + 1):
        more = F.col("n") > FANOUT ** (level - 1)
        below = lambda i: F.col(f"h{level - 1}_{i}")
        blocks = blocks.withColumns({
            f"h{level}_{i}": F.when(~more, below(FANOUT * i)).when(
                below(FANOUT * i).isNotNull(), sha256(*(below(FANOUT * i + k) for k in range(FANOUT))))
            for i in range(WIDTH // FANOUT ** level)})
    return blocks


def _beside(slot: Column) -> Column:
    """The siblings of a slot's way up through its block: those before and after, per level."""
    sides = []
    for level in range(LEVELS):
        own = F.floor(slot / FANOUT ** level).cast("int")
        at = own % FANOUT
        joined = lambda first, count: F.concat_ws("", F.slice(f"level{level}", first, count))
        sides.append(F.when(F.col("n") > FANOUT ** level, F.struct(
            joined(own - at + 1, at).alias("before"), joined(own + 2, FANOUT - 1 - at).alias("after"))))
    return F.filter(F.array(*sides), lambda side: side.isNotNull())


def _climbed(nodes: DataFrame, most: int) -> DataFrame:
    """(part, place, row, top, path) for nodes (part, place, n, hash, row).

    ``place`` counts a part's ``n`` nodes from 0; no part has more than ``most`` of them.
    """
    no_path = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    if most <= 1:
        return nodes.select("part", "place", "row", F.col("hash").alias("top"), no_path.alias("path"))
    held = F.struct("hash", "row")
    slots = nodes.groupBy("part", F.expr(f"place div {WIDTH}").alias("place")).agg(
        F.first("n").alias("n"), *(F.first(F.when(F.col("place") % WIDTH == i, held), ignorenulls=True).alias(f"s{i}")
                                   for i in range(WIDTH)))
    hashed = _levels(slots.select("*", *(F.col(f"s{i}.hash").alias(f"h0_{i}") for i in range(WIDTH))))
    blocks = materialize(hashed.select(
        "part", "place", "n", F.array(*(f"s{i}.row" for i in range(WIDTH))).alias("rows"),
        *(F.array(*(f"h{level}_{i}" for i in range(WIDTH // FANOUT ** level))).alias(f"level{level}")
          for level in range(LEVELS + 1))), "manifest")
    upper = _climbed(blocks.select(
        "part", "place", F.ceil(F.col("n") / WIDTH).alias("n"), F.col(f"level{LEVELS}")[0].alias("hash"),
        F.col("place").alias("row")), -(-most // WIDTH)).select(
        "part", F.col("row").alias("place"), "top", F.col("path").alias("above"))
    opened = blocks.join(upper, ["part", "place"]).select("*", F.posexplode("rows").alias("slot", "row"))
    return opened.where(F.get("level0", F.col("slot")).isNotNull()).select(
        "part", (F.col("place") * WIDTH + F.col("slot")).alias("place"), "row", "top", F.concat(_beside(F.col("slot")), "above").alias("path"))


def _told(rows: DataFrame, number: str, parts: DataFrame, first: Column, last: Column) -> DataFrame:
    """The rows with the columns of their part, whose rows are numbered from ``first`` to ``last``.

    Part and range of numbers make the key, so a part of any size spreads over tasks.
    """
    ranges = F.sequence(F.shiftright(first, RANGE_BITS), F.shiftright(last, RANGE_BITS))
    return rows.withColumn("range", F.shiftright(number, RANGE_BITS)).join(
        parts.withColumn("range", F.explode(ranges)), ["part", "range"]).drop("range")


def _numbered(nodes: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Nodes with their place in their part, and the size of the largest part."""
    rows, _ = number_rows(nodes, *order)
    sizes = rows.groupBy("part").agg(F.min("row_number").alias("first"), F.count(F.lit(1)).alias("n"))
    most = sizes.agg(F.max("n")).first()[0] or 0
    told = _told(rows, "row_number", sizes, F.col("first"), F.col("first") + F.col("n") - 1)
    return told.withColumn("place", F.col("row_number") - F.col("first")), most


def manifest(rows: DataFrame, part: str, order: str, leaf: str) -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``path``.

    ``part`` names the column that divides the dataset, ``order`` the one that orders each
    part, and ``leaf`` the rows' hashes.  Nulls come first in either order and make a part of
    their own; rows of equal order are put in order of their hashes.  ``path`` holds, from the
    leaf to the root, the hashes before and after the row's own.  All columns go through
    shuffles, so select small ones first; those called like a new one are replaced.  An empty
    table has no rows and no root.
    """
    leaves = materialize(rows.select(
        field(F.col(part)).alias("part"), F.col(part).alias("name"), F.col(order).alias("order"),
        F.col(leaf).alias("hash"), F.struct("*").alias("row")), "leaves")
    parts = materialize(_climbed(*_numbered(leaves, "name", "order", "hash")), "parts")
    names = leaves.select("part", "name").distinct()
    roots, most = _numbered(parts.groupBy("part").agg(F.first("top").alias("hash"), F.max("place").alias("last")).join(
        names, "part").select(F.lit("").alias("part"), "name", "hash", F.struct("part", "last").alias("row")), "name")
    above = _climbed(roots, most).select(
        "row.part", "row.last", F.col("top").alias("root"), F.col("path").alias("above"))
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("subroot", "root", "path")]
    return _told(parts, "place", above, F.lit(0).cast("long"), F.col("last")).select(*kept, F.col("top").alias("subroot"), "root",
                                            F.concat("path", "above").alias("path"))


def siblings_hash(path: Column) -> Column:
    """One digest of all hashes beside a row's way to the root."""
    return sha256(F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its way up."""
    return F.aggregate(path, leaf, lambda node, side: sha256(side["before"], node, side["after"]))

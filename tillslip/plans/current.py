"""The current state of each receipt, chosen without shuffling the receipts' texts.

Of a receipt exported several times, the line with the latest ``modifyDate`` counts, then the
one exported last, then the one with the greatest text.  The text decides only between
different lines of the same two times.  Such ties are rare, but any receipt can have one, so:

* ``tied_slots`` finds the receipts with a tie from ids, times and hashes of the lines;
* all other receipts are chosen by time, and only the columns that a query uses are shuffled;
* the lines of tied receipts alone are shuffled with their text.

Tied receipts are told by a hash of their id into ``SLOTS`` slots, so the table that is broadcast
has at most that many numbers.  A receipt that shares a slot with a tied one is chosen by text as
well, with the same result.  If no receipt is tied, adaptive execution drops that branch unread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions.json import epoch_millis_value, field
from tillslip.operators.relational import keep_first
from tillslip.sources.raw import valid_lines

SLOTS = 1 << 20


def _slot(receipt_id: Column) -> Column:
    return F.pmod(F.xxhash64(receipt_id), F.lit(SLOTS)).cast("int")


def tied_slots(parsed_receipts: DataFrame) -> DataFrame:
    """Slots of the receipts whose newest state stands on two different lines."""
    times = (epoch_millis_value(field(F.col("v"), "$.modifyDate.$date")).alias("modified"), "exported_at")
    line = F.xxhash64("doc")
    newest = valid_lines(parsed_receipts).groupBy("_id").agg(
        F.max(F.struct(*times, line.alias("line"))).alias("greatest"),
        F.max(F.struct(*times, F.bitwise_not(line).alias("line"))).alias("least"))
    return newest.where(F.col("greatest.line") != F.bitwise_not(F.col("least.line"))).select(
        _slot(F.col("_id")).alias("slot")).distinct()


def lines_of_tied(parsed_receipts: DataFrame, tied: DataFrame) -> DataFrame:
    """The valid lines of receipts in the tied slots."""
    return valid_lines(parsed_receipts).join(
        F.broadcast(tied), _slot(F.col("_id")) == F.col("slot"), "left_semi")


def _without_tied(rows: DataFrame, tied: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(tied), _slot(F.col("receipt_id")) == F.col("slot"), "left_anti")


def newest_by_time(receipts: DataFrame, tied: DataFrame) -> DataFrame:
    """One row per receipt that has no tie: that of its newest state.

    ``receipts`` has a row per line with ``receipt_id``, ``modifyDate`` and ``exported_at``.
    """
    order = [F.col("modifyDate").desc_nulls_last(), F.col("exported_at").desc_nulls_last()]
    return _without_tied(keep_first(receipts, ["receipt_id"], order), tied)


def newest_items_by_time(items: DataFrame, tied: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The item rows of the newest state of each receipt that has no tie.

    ``items`` has a row per item of every line, and one with a null ``item_pos`` for lines
    without items, so that these replace older states too.  Items of a line that was exported
    twice at the same time count once.
    """
    by_age = Window.partitionBy("receipt_id").orderBy(
        F.col("modifyDate").desc_nulls_last(), F.col("exported_at").desc_nulls_last(), "item_pos")
    state = F.struct("modifyDate", "exported_at")
    marked = items.withColumn("_newest", F.first(state).over(by_age)).withColumn(
        "_before", F.lag("item_pos").over(by_age))
    newest = marked.where(state.eqNullSafe(F.col("_newest")) & F.col("item_pos").isNotNull()
                          & ~F.col("item_pos").eqNullSafe(F.col("_before")))
    return _without_tied(newest.select(*columns), tied)

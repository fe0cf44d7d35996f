"""How figures move: users active within trailing days, months as they were reported at the
time, and prices far from what a product usually costs."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions.time import day_of, month_start
from tillslip.plans.clean import clean_receipts
from tillslip.plans.model import Warehouse, fct_receipts_from_clean
from tillslip.sources.tables import materialize

TRAILING_DAYS = {"users_1_day": 1, "users_7_days": 7, "users_30_days": 30}
#: A price is an outlier from this many times, or down to this fraction of, the median.
PRICE_FACTOR = 10


def trailing_active_users(wh: Warehouse, windows: dict[str, int] = TRAILING_DAYS) -> DataFrame:
    """Per day with scans, the users who scanned a receipt within each number of days up to it.

    A user who scans on a day counts from then until the window ends or the next scan takes
    over.  So each day of a user adds one to the count on that day and takes one off when it
    ends; running totals of these changes give exact distinct counts without listing users.
    """
    active = wh.fct_receipts.where(F.col("user_id").isNotNull() & F.col("date_scanned").isNotNull()).select(
        "user_id", day_of("date_scanned").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    ends = [F.least(F.date_add("day", days), F.coalesce("next_day", F.date_add("day", days))).alias(name)
            for name, days in windows.items()]
    spells = active.withColumn("next_day", following).select("day", *ends)
    # One row for the start of a spell and one for each window's end.
    zero = {name: F.lit(0).alias(name) for name in windows}
    changes = [F.struct(F.col("day").alias("at"), F.lit(1).alias("scans"),
                        *(F.lit(1).alias(name) for name in windows))]
    changes += [F.struct(F.col(name).alias("at"), F.lit(0).alias("scans"),
                         *(F.lit(-1).alias(other) if other == name else zero[other] for other in windows))
                for name in windows]
    per_day = spells.select(F.inline(F.array(*changes))).groupBy("at").agg(
        *(F.sum(c).alias(c) for c in ("scans", *windows)))
    # At most one row for each calendar day is left here.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(F.col("at").alias("scan_day"), "scans", *(
        F.sum(name).over(so_far).cast("bigint").alias(name) for name in windows)).where("scans > 0").drop("scans")


def price_outliers(wh: Warehouse, factor: int | Decimal = PRICE_FACTOR) -> DataFrame:
    """Item lines that cost at least ``factor`` times the median of their barcode, or at most
    the median divided by it.

    Medians are exact and come from the counts of each price, so a barcode on a large share of
    all lines costs no more than the number of its prices.
    """
    lines = materialize(wh.fct_items.where(F.col("barcode").isNotNull() & (F.col("item_price") > 0)).select(
        "receipt_id", "item_pos", "barcode", "item_price"), "priced_lines")
    prices = lines.groupBy("barcode", "item_price").agg(F.count(F.lit(1)).alias("n"))
    usual = prices.groupBy("barcode").agg(
        F.round(F.percentile("item_price", 0.5, F.col("n")), 3).cast("decimal(13,3)").alias("median_price"),
        F.sum("n").cast("bigint").alias("barcode_lines"))
    times = F.lit(Decimal(factor))
    far = prices.drop("n").join(usual, "barcode").where(
        (F.col("item_price") >= times * F.col("median_price")) | (F.col("item_price") * times <= F.col("median_price")))
    return lines.join(far, ["barcode", "item_price"]).select(
        "receipt_id", "item_pos", "barcode", "item_price", "median_price", "barcode_lines")


def _newest_by_month(lines: DataFrame, last: Sequence[str]) -> DataFrame:
    """The newest state in each receipt's lines of one export month, by the columns ``last`` if
    the times are equal.  Null modification times are oldest."""
    order = F.struct("modifyDate", "exported_at", *last)
    return lines.groupBy("receipt_id", "report_month").agg(F.max(order).alias("age"), F.max_by(
        F.struct("scan_month", "accepted", "total_spent"), order).alias("state"))


def _receipt_lines(wh: Warehouse) -> DataFrame:
    """What the totals need of each receipt line, its times and its text."""
    cleaned = clean_receipts(wh.receipt_lines, keep=("exported_at", "doc"))
    return fct_receipts_from_clean(cleaned, keep=("modifyDate", "exported_at", "doc")).select(
        "receipt_id", "modifyDate", "exported_at", "doc", "total_spent",
        month_start("exported_at").alias("report_month"), month_start("date_scanned").alias("scan_month"),
        (F.col("rewards_receipt_status") == "ACCEPTED").alias("accepted"))


def _newest_states(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """``_newest_by_month`` of all receipts; ``lines`` has a hash ``line`` in place of the texts.

    Texts decide between different lines of the same times.  Only receipts that have such lines
    are shuffled with their texts; all others get a null text.
    """
    tied = lines.groupBy("receipt_id", "modifyDate", "exported_at").agg(
        F.min("line").alias("least"), F.max("line").alias("greatest")).where("least != greatest")
    tied = materialize(tied.select("receipt_id").distinct(), "tied_receipts")
    by_time = _newest_by_month(lines.join(tied, "receipt_id", "left_anti"), ())
    by_text = _newest_by_month(_receipt_lines(wh).join(tied, "receipt_id", "left_semi"), ("doc",))
    no_text = F.struct("age.modifyDate", "age.exported_at", F.lit(None).cast("string").alias("doc"))
    return by_time.withColumn("age", no_text).unionByName(by_text)


def restated_month_totals(wh: Warehouse) -> DataFrame:
    """Each scan month's receipts and spend as they stood at the end of every export month.

    A receipt changes the totals only in export months that bring a newer state of it: the old
    state is taken off its scan month, the new one added.  Running totals over the export months
    then give every past report, so no receipt is repeated for months without news.
    """
    so_far = Window.partitionBy("receipt_id").orderBy("report_month")
    lines = materialize(_receipt_lines(wh).withColumn("line", F.xxhash64("doc")).drop("doc"), "receipt_changes")
    newest = _newest_states(wh, lines).withColumn("known", F.max("age").over(so_far.rowsBetween(
        Window.unboundedPreceding, -1)))
    newer = materialize(newest.where(F.col("known").isNull() | (F.col("age") > F.col("known"))).withColumn(
        "before", F.lag("state").over(so_far)).select("report_month", "state", "before"), "restated_receipts")

    def counted(state: str, sign: int) -> DataFrame:
        value = F.col(f"{state}.total_spent")
        return newer.where(F.col(f"{state}.scan_month").isNotNull()).select(
            "report_month", f"{state}.scan_month", F.lit(sign).alias("receipts"),
            F.when(F.col(f"{state}.accepted"), sign).otherwise(0).alias("accepted_receipts"),
            F.when(value.isNotNull(), sign).otherwise(0).alias("paid"),
            (F.coalesce(value, F.lit(0)) * sign).cast("decimal(12,2)").alias("total_spent"))

    totals = ("receipts", "accepted_receipts", "paid", "total_spent")
    changes = counted("state", 1).unionByName(counted("before", -1)).groupBy("report_month", "scan_month").agg(
        *(F.sum(c).alias(c) for c in totals))
    # From here on there is at most one row for each pair of months.
    reports = lines.select("report_month").distinct()
    scans = changes.groupBy("scan_month").agg(F.min("report_month").alias("since"))
    grid = reports.join(scans, F.col("report_month") >= F.col("since")).drop("since")
    running = Window.partitionBy("scan_month").orderBy("report_month")
    summed = grid.join(changes, ["report_month", "scan_month"], "left").select(
        "report_month", "scan_month", *(F.sum(F.coalesce(c, F.lit(0))).over(running).alias(c) for c in totals))
    return summed.where("receipts > 0").select(
        "report_month", "scan_month", F.col("receipts").cast("bigint").alias("receipts"),
        F.col("accepted_receipts").cast("bigint").alias("accepted_receipts"),
        F.when(F.col("paid") > 0, F.col("total_spent").cast("decimal(38,2)")).alias("total_spent"))

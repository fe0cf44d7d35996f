"""Receipts over time: the states each went through, purchases handed in twice, and who
counts as active."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillslip.plans.clean import clean_receipts
from tillslip.plans.model import FCT_RECEIPT_COLUMNS, Warehouse, fct_receipts_from_clean
from tillslip.plans.purchases import RECEIPT_COLUMNS, purchases
from tillslip.sources.tables import materialize

ACTIVE_DAYS = 30


def receipt_history(wh: Warehouse) -> DataFrame:
    """Every state of every receipt, with the time from which and until which it held.

    States follow each other as the fact table ranks them, so the last one is the current
    receipt.  A line that repeats the state before it adds none.
    """
    lines = fct_receipts_from_clean(clean_receipts(wh.receipt_lines, keep=("exported_at", "doc")),
                                    keep=("modifyDate", "exported_at", "doc"))
    by_age = Window.partitionBy("receipt_id").orderBy(
        *(F.col(c).asc_nulls_first() for c in ("modifyDate", "exported_at", "doc")))
    state = F.struct(*FCT_RECEIPT_COLUMNS)
    changed = lines.withColumn("_before", F.lag(state).over(by_age)).withColumn(
        "version", F.row_number().over(by_age)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)).select(*FCT_RECEIPT_COLUMNS, "version")
    by_version = Window.partitionBy("receipt_id").orderBy("version")
    return changed.select(
        *FCT_RECEIPT_COLUMNS, F.row_number().over(by_version).alias("version"),
        F.lead("modify_date").over(by_version).alias("valid_to"),
        F.lead("version").over(by_version).isNull().alias("is_current"))


def find_rescanned_receipts(wh: Warehouse) -> DataFrame:
    """Receipts that show the same purchase as another one: day, total and all item lines.

    Item lines are compared whatever their order.  Receipts without a purchase date, a total
    or item lines cannot be told apart and are left out.
    """
    seen = materialize(purchases(wh.receipt_items(RECEIPT_COLUMNS)), "purchases")
    shared = seen.groupBy("purchase").agg(
        F.min("receipt_id").alias("purchase_id"), F.count(F.lit(1)).cast("bigint").alias("receipts"),
        F.count_distinct("user_id").cast("bigint").alias("users")).where("receipts > 1")
    return seen.join(shared, "purchase").select("receipt_id", "purchase_id", "user_id", "receipts", "users")


def active_user_definitions(wh: Warehouse, days: int = ACTIVE_DAYS, as_of: dt.datetime | None = None) -> DataFrame:
    """Users per combination of marked active, logged in lately and scanned lately.

    Lately means within ``days`` before ``as_of``, by default the newest scan, or after it.
    """
    newest = wh.fct_receipts.agg(F.max("date_scanned")).scalar() if as_of is None else F.lit(as_of)
    lately = lambda time: F.coalesce(
        F.col(time) >= newest - F.make_dt_interval(F.lit(days)), F.lit(False))
    last_scans = wh.fct_receipts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("date_scanned").alias("last_scan"))
    return wh.dim_users.join(last_scans, "user_id", "left").groupBy(
        F.col("active").alias("marked_active"), lately("last_login").alias("logged_in"),
        lately("last_scan").alias("scanned")).agg(F.count(F.lit(1)).cast("bigint").alias("users"))

"""Business questions over the warehouse model.

Month anchors ("the newest scan month") are one-row aggregates joined back
by equality on the month: Spark computes the anchor once, broadcasts its
single row, and nothing is collected to the driver.  (A scalar subquery used
in two places would be planned, and computed, twice.)  Over a receipt table
laid out by scan month the equality join also prunes month partitions.

Ties are always broken by brand name ascending (binary order), so each top-k
result is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions.text import keyword_label, money_label
from tillslip.functions.time import month_start, utc_midnight
from tillslip.operators.relational import dense_rank_within, top_k
from tillslip.plans.model import Warehouse

TOP_BRANDS = 5
COHORT_MONTHS = 6


def newest_month_anchor(receipts: DataFrame, ts: str = "date_scanned",
                        name: str = "latest_month") -> DataFrame:
    """One row: the first day of the newest UTC month of ``ts``."""
    return receipts.agg(F.max(month_start(ts)).alias(name))


def in_anchor_month(rows: DataFrame, anchor: DataFrame, ts: str = "date_scanned",
                    name: str = "latest_month") -> DataFrame:
    """Rows whose ``ts`` falls in the anchor's month, with the anchor column.

    The anchor has exactly one row, so broadcasting it is always safe."""
    return rows.join(F.broadcast(anchor), month_start(ts) == F.col(name))


def top_names(counts: DataFrame, metric: str, k: int = TOP_BRANDS) -> DataFrame:
    return top_k(counts, k, [F.col(metric).desc(), F.col("brand_name").asc_nulls_first()])


def top_brands_latest_month(wh: Warehouse, distinct_receipts: bool = False) -> DataFrame:
    """Top five brand names by item lines scanned in the newest scan month.

    The month is the newest over all receipts, branded or not, so the result
    is empty when that month holds no branded line.  With
    ``distinct_receipts`` a receipt with several lines of a brand counts once.
    """
    rows = in_anchor_month(wh.brand_join(), newest_month_anchor(wh.fct_receipts))
    metric = (F.count_distinct("receipt_id") if distinct_receipts else F.count(F.lit(1)))
    counts = rows.groupBy(F.col("name").alias("brand_name")).agg(
        metric.cast("bigint").alias("receipts_scanned"))
    return top_names(counts, "receipts_scanned")


def top_brands_latest_month_by_receipts(wh: Warehouse) -> DataFrame:
    """Top five brand names in the newest scan month by distinct receipts."""
    return top_brands_latest_month(wh, distinct_receipts=True)


def top_brands_by_description(wh: Warehouse, rules=None) -> DataFrame:
    """Top five labels in the newest scan month, reading the brand from item
    description keywords instead of the brand table; counts distinct receipts."""
    rows = in_anchor_month(wh.receipt_items(("receipt_id", "date_scanned")),
                           newest_month_anchor(wh.fct_receipts))
    label = keyword_label(F.col("description")) if rules is None else keyword_label(
        F.col("description"), rules)
    counts = rows.groupBy("latest_month", label.alias("brand_name")).agg(
        F.count_distinct("receipt_id").cast("bigint").alias("receipts_scanned"))
    return top_names(counts, "receipts_scanned").select(
        "latest_month", "brand_name", "receipts_scanned")


def top_brands_latest_branded_month(wh: Warehouse) -> DataFrame:
    """Top five brand names by item lines in the newest month that has any
    branded line (a brand-join row with a scan date and a name)."""
    joined = wh.brand_join().where(F.col("date_scanned").isNotNull())
    anchor = newest_month_anchor(joined.where(F.col("name").isNotNull()))
    counts = (in_anchor_month(joined, anchor)
              .groupBy("latest_month", F.col("name").alias("brand_name"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("receipts_scanned")))
    return top_names(counts, "receipts_scanned").select(
        "latest_month", "brand_name", "receipts_scanned")


def monthly_brand_receipts(joined: DataFrame) -> DataFrame:
    """Distinct receipts per (scan month, brand name) of brand-join rows."""
    return (joined.where(F.col("date_scanned").isNotNull())
            .groupBy(month_start("date_scanned").alias("scan_month"),
                     F.col("name").alias("brand_name"))
            .agg(F.count_distinct("receipt_id").cast("bigint").alias("receipts")))


def compared_months(receipts: DataFrame) -> DataFrame:
    """Two rows (scan_month, role): the newest scan month as 'current' and the
    earliest month holding a receipt scanned since the first day of the month
    before it as 'previous' -- the newest month again when the month before
    has no receipts."""
    months = receipts.where(F.col("date_scanned").isNotNull()).select(
        month_start("date_scanned").alias("scan_month")).distinct()
    recent = (months.withColumn("_newest", F.max("scan_month").over(Window.partitionBy()))
              .where(F.col("scan_month") >= F.add_months("_newest", -1)))
    bounds = recent.agg(F.max("scan_month").alias("current"),
                        F.min("scan_month").alias("previous"))
    return bounds.select(F.inline(F.array(
        F.struct(F.col("current").alias("scan_month"), F.lit("current").alias("role")),
        F.struct(F.col("previous").alias("scan_month"), F.lit("previous").alias("role")))))


def brand_rank_month_over_month(wh: Warehouse, top: int = TOP_BRANDS) -> DataFrame:
    """Dense ranks by distinct receipts in the newest scan month and the month
    before, for names ranked within ``top`` in either month.

    When the month before has no receipts at all, both ranks come from the
    newest month.  Ties can give more than ``top`` names.
    """
    months = compared_months(wh.fct_receipts)
    wanted = F.broadcast(months.select(F.col("scan_month").alias("_m")).distinct())
    monthly = monthly_brand_receipts(
        wh.brand_join().join(wanted, month_start("date_scanned") == F.col("_m")))
    ranked = dense_rank_within(monthly, ["scan_month"], [F.col("receipts").desc()]).where(
        F.col("rank") <= top)
    with_role = ranked.join(F.broadcast(months), "scan_month")
    return with_role.groupBy("brand_name").agg(
        F.max(F.when(F.col("role") == "current", F.col("rank"))).alias("current_rank"),
        F.max(F.when(F.col("role") == "previous", F.col("rank"))).alias("previous_rank"),
    ).orderBy(F.col("current_rank").asc_nulls_last(), F.col("previous_rank").asc_nulls_last(),
              "brand_name")


def status_spend_comparison(wh: Warehouse,
                            statuses: tuple[str, ...] = ("ACCEPTED", "REJECTED")) -> DataFrame:
    """Total purchased item count and mean spend (as '$x.xx') per status."""
    rows = wh.fct_receipts.where(F.col("rewards_receipt_status").isin(*statuses))
    spend = F.col("total_spent")
    mean = F.sum(spend) / F.count(spend).cast("decimal(20,0)")
    return rows.groupBy("rewards_receipt_status").agg(
        F.sum("purchased_item_count").cast("bigint").alias("total_items_purchased"),
        money_label(mean).alias("avg_spend"),
    ).orderBy("rewards_receipt_status")


# --- new-user brand questions ------------------------------------------------

def _user_brand_totals(wh: Warehouse) -> DataFrame:
    """Per user and brand name: receipts, joined item lines, item spend, and
    receipt totals counted once per line.  A receipt has one user, so these add
    up exactly, and the user join sees one row per user and brand however many
    receipts a user has."""
    joined = wh.brand_join(("receipt_id", "user_id", "total_spent"))
    per_receipt = joined.groupBy("receipt_id", "user_id", "name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_spent").alias("spend"),
        F.sum("final_price").alias("item_spend"))
    return per_receipt.groupBy("user_id", "name").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("lines").alias("lines"),
        F.sum("spend").alias("spend"), F.sum("item_spend").alias("item_spend"))


def _spend_by_brand(rows: DataFrame) -> DataFrame:
    """Receipt totals counted once per matching line, and joined rows, per name."""
    return rows.groupBy(F.col("name").alias("brand_name")).agg(
        F.sum("spend").cast("decimal(38,2)").alias("spend"),
        F.sum("lines").cast("bigint").alias("total_transactions"))


def _cohort_rows(wh: Warehouse, cohort_users: DataFrame) -> DataFrame:
    return _user_brand_totals(wh).join(cohort_users.select("user_id"), "user_id", "left_semi")


def new_user_top_brand_as_of(wh: Warehouse, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Top brand by receipt spend among users created in the six months before
    ``as_of`` (default: now).  A receipt's total counts once per matching line."""
    anchor = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    since = anchor - F.make_ym_interval(F.lit(0), F.lit(COHORT_MONTHS))
    cohort = wh.dim_users.where(F.col("created_date") >= since)
    totals = _spend_by_brand(_cohort_rows(wh, cohort))
    top = top_k(totals, 1, [F.col("spend").desc_nulls_last(), F.col("brand_name").asc()])
    return top.select("brand_name", money_label(F.col("spend")).alias("total_spend"),
                      "total_transactions")


def _all_users_when_dated(wh: Warehouse) -> DataFrame:
    """Every user, provided some user has a creation date (the project's
    six-month test compares its anchor with itself, so it never excludes)."""
    newest = wh.dim_users.agg(F.max("created_date")).scalar()
    return wh.dim_users.where(newest.isNotNull())


def new_user_top_brand(wh: Warehouse) -> DataFrame:
    """Top brand by receipt spend, then transactions, over all users."""
    totals = _spend_by_brand(_cohort_rows(wh, _all_users_when_dated(wh)))
    top = top_k(totals, 1, [F.col("spend").desc_nulls_last(),
                            F.col("total_transactions").desc(), F.col("brand_name").asc()])
    return top.select("brand_name", money_label(F.col("spend")).alias("total_spend"),
                      "total_transactions")


def new_user_top_brand_by_spend(wh: Warehouse) -> DataFrame:
    """Top brand by receipt spend alone over all users."""
    totals = _spend_by_brand(_cohort_rows(wh, _all_users_when_dated(wh)))
    top = top_k(totals, 1, [F.col("spend").desc_nulls_last(), F.col("brand_name").asc()])
    return top.select("brand_name", money_label(F.col("spend")).alias("total_spend"))


def new_user_top_brand_by_transactions(wh: Warehouse) -> DataFrame:
    """Top brand by joined item lines over all users."""
    totals = _spend_by_brand(_cohort_rows(wh, _all_users_when_dated(wh)))
    top = top_k(totals, 1, [F.col("total_transactions").desc(), F.col("brand_name").asc()])
    return top.select("brand_name", "total_transactions")


def new_user_cohort_top_brand(wh: Warehouse, months: int = COHORT_MONTHS) -> DataFrame:
    """Top brand by item spend, then distinct receipts, among users who signed
    up on or after the newest signup month minus ``months``."""
    newest_month = wh.dim_users.agg(F.max(month_start("created_date"))).scalar()
    since = utc_midnight(F.add_months(newest_month, -months))
    cohort = wh.dim_users.where(F.col("created_date") >= since)
    rows = _cohort_rows(wh, cohort)
    totals = rows.groupBy(F.col("name").alias("brand_name")).agg(
        F.sum("item_spend").cast("decimal(38,2)").alias("item_spend"),
        F.sum("receipts").cast("bigint").alias("receipts"))
    return top_k(totals, 1, [F.col("item_spend").desc_nulls_last(), F.col("receipts").desc(),
                             F.col("brand_name").asc()])

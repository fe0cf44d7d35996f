"""Monthly marts, activity summaries and approximate rollups.

Scale notes: one user holds about a tenth of all receipts, so nothing here
partitions a window by user.  Receipt rows are aggregated per (user, month) or
per user first -- map-side partial aggregation shrinks the hot user to a few
rows -- and only then joined to the user dimension.  Item and receipt facts
come out of the same per-receipt shuffle, so joining them needs no exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions.time import month_start, months_between_starts
from tillslip.operators.relational import dense_rank_within, top_k
from tillslip.functions.json import epoch_millis_value, field, string_value
from tillslip.plans.analytics import TOP_BRANDS, monthly_brand_receipts
from tillslip.plans.model import Warehouse
from tillslip.sources.raw import valid_lines
from tillslip.sources.tables import materialize

MICROS_PER_DAY = 86_400_000_000


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast("decimal(38,2)")


def brand_monthly_activity(wh: Warehouse) -> DataFrame:
    """Item lines, distinct receipts, distinct users and item spend per scan
    month and brand name."""
    joined = wh.brand_join(brand_columns=("name",)).where(F.col("date_scanned").isNotNull())
    joined = joined.select("final_price", "receipt_id", "user_id", "name",
                           month_start("date_scanned").alias("scan_month"))
    return joined.groupBy("scan_month", F.col("name").alias("brand_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("item_lines"),
        F.count_distinct("receipt_id").cast("bigint").alias("receipts"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
        _money_sum("final_price").alias("item_spend"))


def brand_rank_history(wh: Warehouse, top: int = TOP_BRANDS) -> DataFrame:
    """Per scan month, names ranked within ``top`` by distinct receipts, with
    their rank in the calendar month before (NULL without rows there)."""
    ranked = dense_rank_within(monthly_brand_receipts(wh.brand_join()), ["scan_month"],
                               [F.col("receipts").desc()])
    current = ranked.where(F.col("rank") <= top)
    previous = ranked.select(
        F.add_months("scan_month", 1).alias("scan_month"), "brand_name",
        F.col("rank").alias("previous_rank"))
    return current.join(previous, ["scan_month", "brand_name"], "left").select(
        "scan_month", "brand_name", "receipts", "rank", "previous_rank")


def user_monthly_spend(wh: Warehouse) -> DataFrame:
    """Receipts, accepted receipts and spend per user and scan month."""
    rows = wh.fct_receipts.where(F.col("user_id").isNotNull()
                                 & F.col("date_scanned").isNotNull())
    return rows.groupBy("user_id", month_start("date_scanned").alias("scan_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        F.count_if(F.col("rewards_receipt_status") == "ACCEPTED").cast("bigint")
        .alias("accepted_receipts"),
        _money_sum("total_spent").alias("total_spent"))


def signup_cohort_activity(wh: Warehouse) -> DataFrame:
    """Active users and receipts per signup-month cohort and months since signup."""
    users = wh.dim_users.where(F.col("created_date").isNotNull()).select(
        "user_id", month_start("created_date").alias("cohort_month"))
    sizes = users.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    per_user_month = (wh.fct_receipts.where(F.col("date_scanned").isNotNull()
                                            & F.col("user_id").isNotNull())
                      .groupBy("user_id", month_start("date_scanned").alias("scan_month"))
                      .agg(F.count(F.lit(1)).alias("_receipts")))
    activity = per_user_month.join(users, "user_id").select(
        "cohort_month", months_between_starts(F.col("scan_month"), F.col("cohort_month"))
        .alias("months_since_signup"), "_receipts")
    counts = activity.groupBy("cohort_month", "months_since_signup").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
        F.sum("_receipts").cast("bigint").alias("receipts"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_signup", "cohort_size", "active_users", "receipts")


def status_by_scan_month(wh: Warehouse) -> DataFrame:
    """Receipts and spend per scan month (NULL month kept) and status."""
    return wh.fct_receipts.groupBy(month_start("date_scanned").alias("scan_month"),
                                   "rewards_receipt_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        _money_sum("total_spent").alias("total_spent"))


def finish_latency_by_status(wh: Warehouse) -> DataFrame:
    """Hours from scan to finish per status (negative when finished first)."""
    rows = wh.fct_receipts.where(F.col("date_scanned").isNotNull()
                                 & F.col("finished_date").isNotNull())
    seconds = (F.unix_seconds("finished_date") - F.unix_seconds("date_scanned"))
    rows = rows.select("rewards_receipt_status", seconds.alias("_seconds"))
    return rows.groupBy("rewards_receipt_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        (F.avg("_seconds") / 3600.0).alias("mean_hours"),
        (F.max("_seconds") / 3600.0).alias("max_hours"),
        F.count_if(F.col("_seconds") < 0).cast("bigint").alias("finished_before_scan"))


def category_spend_by_month(wh: Warehouse) -> DataFrame:
    """Item lines and item spend per scan month and brand category."""
    joined = wh.brand_join(brand_columns=("category",)).where(
        F.col("date_scanned").isNotNull())
    return joined.groupBy(month_start("date_scanned").alias("scan_month"), "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("item_lines"),
        _money_sum("final_price").alias("item_spend"))


def user_activity_summary(wh: Warehouse) -> DataFrame:
    """One row per user: receipts, first and last scan, spend, accepted share."""
    per_user = wh.fct_receipts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_receipts"),
        F.min("date_scanned").alias("first_scan"),
        F.max("date_scanned").alias("last_scan"),
        _money_sum("total_spent").alias("total_spent"),
        F.count_if(F.col("rewards_receipt_status") == "ACCEPTED").alias("_accepted"))
    joined = wh.dim_users.select("user_id").join(per_user, "user_id", "left")
    receipts = F.coalesce(F.col("_receipts"), F.lit(0)).cast("bigint")
    return joined.select(
        "user_id", receipts.alias("receipts"), "first_scan", "last_scan", "total_spent",
        F.when(receipts > 0, F.col("_accepted") / receipts).alias("accepted_share"))


def bonus_points_by_reason(wh: Warehouse) -> DataFrame:
    """Receipts, receipts with points and bonus points per bonus reason."""
    return wh.fct_receipts.groupBy("bonus_points_earned_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        F.count("bonus_points_earned").cast("bigint").alias("with_points"),
        F.sum("bonus_points_earned").cast("bigint").alias("bonus_points"))


def spend_by_state(wh: Warehouse) -> DataFrame:
    """Users, receipts and spend per user state and scan month."""
    per_user_month = (wh.fct_receipts.where(F.col("date_scanned").isNotNull()
                                            & F.col("user_id").isNotNull())
                      .groupBy("user_id", month_start("date_scanned").alias("scan_month"))
                      .agg(F.count(F.lit(1)).alias("_receipts"),
                           F.sum("total_spent").alias("_spent")))
    joined = per_user_month.join(wh.dim_users.select("user_id", "state"), "user_id")
    return joined.groupBy("state", "scan_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.sum("_receipts").cast("bigint").alias("receipts"),
        _money_sum("_spent").alias("total_spent"))


def repeat_brand_buyers(wh: Warehouse) -> DataFrame:
    """Buyers per brand and how many bought it again in a later month."""
    joined = wh.brand_join().where(F.col("user_id").isNotNull()
                                   & F.col("date_scanned").isNotNull())
    per_buyer = joined.groupBy("name", "user_id").agg(
        F.count_distinct(month_start("date_scanned")).alias("_months"))
    counts = per_buyer.groupBy(F.col("name").alias("brand_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.count_if(F.col("_months") >= 2).cast("bigint").alias("repeat_buyers"))
    return counts.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def brand_pair_affinity(wh: Warehouse, min_receipts: int = 2) -> DataFrame:
    """Unordered brand pairs bought on the same receipt at least
    ``min_receipts`` times, with each brand's own receipt count.

    A brand on fewer than ``min_receipts`` receipts cannot be part of a
    qualifying pair, so such brands are removed before the self-join (an exact
    pruning).  Pairs are formed within one receipt's distinct brand names.
    The (receipt, brand) baskets are read four times, so they are written
    once to the shared checkpoint folder.
    """
    baskets = materialize(wh.brand_join().select("receipt_id", "name").distinct(),
                          "brand_baskets")
    brand_counts = baskets.groupBy("name").agg(F.count(F.lit(1)).alias("_receipts"))
    frequent = brand_counts.where(F.col("_receipts") >= min_receipts)
    kept = baskets.join(frequent.select("name"), "name", "left_semi")
    a = kept.select("receipt_id", F.col("name").alias("brand_a"))
    b = kept.select("receipt_id", F.col("name").alias("brand_b"))
    pairs = (a.join(b, "receipt_id").where(F.col("brand_a") < F.col("brand_b"))
             .groupBy("brand_a", "brand_b")
             .agg(F.count(F.lit(1)).cast("bigint").alias("together_receipts"))
             .where(F.col("together_receipts") >= min_receipts))
    counts_a = frequent.select(F.col("name").alias("brand_a"),
                               F.col("_receipts").cast("bigint").alias("receipts_a"))
    counts_b = frequent.select(F.col("name").alias("brand_b"),
                               F.col("_receipts").cast("bigint").alias("receipts_b"))
    return pairs.join(counts_a, "brand_a").join(counts_b, "brand_b").select(
        "brand_a", "brand_b", "together_receipts", "receipts_a", "receipts_b")


def top_users_by_receipts(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` users with most receipts, their share of all receipts and
    whether the user dimension knows them."""
    total = wh.fct_receipts.agg(F.count(F.lit(1))).scalar()
    counts = wh.fct_receipts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"))
    top = top_k(counts, k, [F.col("receipts").desc(), F.col("user_id").asc()])
    known = wh.dim_users.select("user_id").join(F.broadcast(top.select("user_id")),
                                                "user_id", "left_semi")
    flagged = top.join(known.withColumn("in_dim_users", F.lit(True)), "user_id", "left")
    return flagged.select(
        "user_id", "receipts", (F.col("receipts") / total).alias("share"),
        F.coalesce("in_dim_users", F.lit(False)).alias("in_dim_users")).orderBy(
        F.col("receipts").desc(), "user_id")


def unbranded_descriptions(wh: Warehouse, k: int = 20) -> DataFrame:
    """The ``k`` most frequent descriptions of item lines without a brand."""
    unbranded = wh.fct_items.join(wh.brands_for_join(()), "barcode", "left_anti").where(
        F.col("description").isNotNull())
    counts = unbranded.groupBy("description").agg(
        F.count(F.lit(1)).cast("bigint").alias("item_lines"),
        F.count_distinct("receipt_id").cast("bigint").alias("receipts"))
    return top_k(counts, k, [F.col("item_lines").desc(), F.col("description").asc()])


def receipt_version_audit(wh: Warehouse) -> DataFrame:
    """Receipts exported more than once: lines, distinct line texts, first and
    last export, and the status of the oldest and of the current state."""
    lines = valid_lines(wh.receipt_lines).select(
        "_id", "exported_at", "doc",
        epoch_millis_value(field(F.col("v"), "$.modifyDate.$date")).alias("_modified"),
        string_value(field(F.col("v"), "$.rewardsReceiptStatus")).alias("_status"))
    order = F.struct("_modified", "exported_at", "doc")
    return lines.groupBy(F.col("_id").alias("receipt_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_distinct("doc").cast("bigint").alias("distinct_docs"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.min_by("_status", order).alias("first_status"),
        F.max_by("_status", order).alias("current_status"),
    ).where(F.col("line_count") > 1)


def late_exports_by_month(wh: Warehouse,
                          late_after: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per scan month: lines, lines exported more than ``late_after`` after the
    scan, and the largest delay in whole days (rounded down)."""
    lines = wh.clean_receipts_with_export.where(F.col("dateScanned").isNotNull())
    delay = F.unix_micros("exported_at") - F.unix_micros("dateScanned")
    limit_micros = F.lit(int(late_after.total_seconds() * 1_000_000))
    rows = lines.select(month_start("dateScanned").alias("scan_month"), delay.alias("_delay"))
    return rows.groupBy("scan_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("_delay") > limit_micros).cast("bigint").alias("late_lines"),
        F.floor(F.max("_delay") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_delay_days"))


# --- approximate rollups -----------------------------------------------------

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error at large
# counts; small counts are kept as hash lists and are practically exact.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Mergeable HyperLogLog sketch estimate of distinct non-null values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_users_by_month(wh: Warehouse, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct scanning users per scan month."""
    rows = wh.fct_receipts.where(F.col("user_id").isNotNull()
                                 & F.col("date_scanned").isNotNull())
    return rows.groupBy(month_start("date_scanned").alias("scan_month")).agg(
        distinct_estimate("user_id", lg_k).alias("users_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("receipts"))


def approx_spend_quantiles_by_status(wh: Warehouse,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of spend per status
    (rank error 1/accuracy)."""
    rows = wh.fct_receipts.where(F.col("total_spent").isNotNull())
    q = F.percentile_approx("total_spent", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("rewards_receipt_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"), q.alias("_q"))
    return out.select("rewards_receipt_status", "receipts",
                      *[F.col("_q")[i].cast("decimal(10,2)").alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


def approx_brand_reach(wh: Warehouse, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users and receipts per brand name; exact line count."""
    joined = wh.brand_join()
    return joined.groupBy(F.col("name").alias("brand_name")).agg(
        distinct_estimate("user_id", lg_k).alias("users_estimate"),
        distinct_estimate("receipt_id", lg_k).alias("receipts_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("item_lines"))


# --- activity and consistency audits ---------------------------------------------

def user_reactivation(wh: Warehouse, idle_months: int = 3) -> DataFrame:
    """Users who came back after at least ``idle_months`` calendar months
    without a scanned receipt, counted per month of return.

    Receipts are first reduced to one row per (user, scan month) -- the hot
    user becomes a few dozen rows -- and only those rows are ordered per user
    to find the gap before each active month.
    """
    active = (wh.fct_receipts.where(F.col("user_id").isNotNull()
                                    & F.col("date_scanned").isNotNull())
              .groupBy("user_id", month_start("date_scanned").alias("scan_month"))
              .agg(F.count(F.lit(1)).alias("_receipts")))
    ordered = Window.partitionBy("user_id").orderBy("scan_month")
    gaps = active.withColumn("_previous", F.lag("scan_month").over(ordered)).withColumn(
        "_gap", months_between_starts(F.col("scan_month"), F.col("_previous")) - 1)
    returns = gaps.where(F.col("_gap") >= idle_months)
    return returns.groupBy(F.col("scan_month").alias("return_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("returning_users"),
        F.sum("_receipts").cast("bigint").alias("receipts_on_return"),
        F.max("_gap").cast("int").alias("longest_gap_months"))


def points_rules() -> dict[str, F.Column]:
    """The audit rules by name; each is true for a receipt that breaks it."""
    return {
        "points awarded while not accepted":
            F.col("points_awarded_date").isNotNull()
            & (F.coalesce(F.col("rewards_receipt_status"), F.lit("")) != "ACCEPTED"),
        "accepted without finish date":
            (F.col("rewards_receipt_status") == "ACCEPTED") & F.col("finished_date").isNull(),
        "points awarded before finish":
            F.col("points_awarded_date") < F.col("finished_date"),
        "bonus points without reason":
            F.col("bonus_points_earned").isNotNull()
            & (F.coalesce(F.col("bonus_points_earned_reason"), F.lit("UNKNOWN")) == "UNKNOWN"),
    }


def receipt_points_audit(wh: Warehouse) -> DataFrame:
    """Per status, receipts whose points contradict their status or dates,
    one column of counts per rule, in one pass over the receipts."""
    return wh.fct_receipts.groupBy("rewards_receipt_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        *[F.count_if(rule).cast("bigint").alias(name.replace(" ", "_"))
          for name, rule in points_rules().items()])

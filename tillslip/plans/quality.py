"""Data quality checks over the model and the cleaned rows.

Each count check returns one labelled row (``test``, ``count``); non-zero
counts are findings, not failures.  Orphan checks are anti joins, so a NULL
foreign key counts as unmatched.  ``dq_report`` stacks every count check into
one result for a scheduled run and can append it to a history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions.text import percent_label
from tillslip.functions.time import month_start
from tillslip.operators.relational import count_rows_where, union_all
from tillslip.plans import clean as C
from tillslip.plans.model import MODEL_KEYS, MODEL_TABLES, Warehouse


def dq_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of each model table (a table with no rows gives 0)."""
    return union_all([
        wh.model_table(name).agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
        .select(F.lit(name).alias("table_name"), "record_count")
        for name in MODEL_TABLES])


def dq_duplicate_keys(wh: Warehouse) -> DataFrame:
    """Rows minus distinct non-null key values, per model table."""
    return union_all([
        wh.model_table(name).agg(
            (F.count(F.lit(1)) - F.count_distinct(MODEL_KEYS[name])).cast("bigint")
            .alias("duplicate_count"))
        .select(F.lit(f"{name} duplicates").alias("test"), "duplicate_count")
        for name in MODEL_TABLES])


def _count_unmatched(left: DataFrame, right: DataFrame, key: str, label: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is NULL or absent from ``right``.

    Rows are counted per key first (partial aggregation map-side), so the
    anti join shuffles one row per distinct key instead of every row -- a key
    holding a large share of the rows costs one row.
    """
    per_key = left.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    unmatched = per_key.join(right.select(key).distinct(), key, "left_anti")
    return unmatched.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("count")
                         ).select(F.lit(label).alias("test"), "count")


def dq_orphan_receipts(wh: Warehouse) -> DataFrame:
    """Receipts whose user is NULL or missing from the user dimension."""
    return _count_unmatched(wh.fct_receipts, wh.dim_users, "user_id", "Orphaned Receipts")


def dq_orphan_items(wh: Warehouse) -> DataFrame:
    """Item lines whose receipt is NULL or missing from the receipt facts."""
    return _count_unmatched(wh.fct_items, wh.fct_receipts, "receipt_id", "Orphaned Items")


def dq_items_without_brand(wh: Warehouse) -> DataFrame:
    """Item lines whose barcode is NULL or matches no brand record."""
    unmatched = wh.fct_items.select("barcode").join(
        wh.brands_for_join(()), "barcode", "left_anti")
    return unmatched.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
        F.lit("Items without Brands").alias("test"), "count")


def dq_date_order(wh: Warehouse) -> DataFrame:
    """Receipts created after their scan, scanned after their finish, or
    purchased after their scan (a comparison with NULL is no violation)."""
    r = F.col
    out_of_order = ((r("create_date") > r("date_scanned"))
                    | (r("date_scanned") > r("finished_date"))
                    | (r("purchase_date") > r("date_scanned")))
    return count_rows_where(wh.fct_receipts, out_of_order, "Invalid Date Records")


def dq_negative_values(wh: Warehouse) -> DataFrame:
    """Receipts with negative spend, item count or points."""
    r = F.col
    negative = ((r("total_spent") < 0) | (r("purchased_item_count") < 0)
                | (r("points_earned") < 0))
    return count_rows_where(wh.fct_receipts, negative, "Invalid Numeric Values")


def dq_item_count_mismatch(wh: Warehouse) -> DataFrame:
    """Receipts whose stated item count differs from their summed quantities;
    NULL on either side is not a mismatch (so receipts without items never
    count).  Items are summed per receipt before the comparison."""
    quantities = wh.receipt_items(("receipt_id", "purchased_item_count")).groupBy(
        "receipt_id").agg(F.first("purchased_item_count").alias("purchased_item_count"),
                          F.sum("quantity_purchased").alias("_quantity"))
    mismatch = F.col("purchased_item_count") != F.col("_quantity")
    return count_rows_where(quantities, mismatch, "Receipts with Item Count Mismatch")


def dq_status_distribution(wh: Warehouse) -> DataFrame:
    """Count and percentage string per status (NULL is its own group)."""
    counts = wh.fct_receipts.groupBy("rewards_receipt_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    # decimal(20,0) operands leave the division 14 fractional digits, so the
    # five-decimal rounding below is a single rounding of the exact share.
    share = F.col("count").cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)")
    return counts.select("rewards_receipt_status", "count",
                         percent_label(share).alias("percentage"))


def _date_rule() -> F.Column:
    r = F.col
    return ((r("create_date") > r("date_scanned")) | (r("date_scanned") > r("finished_date"))
            | (r("purchase_date") > r("date_scanned")))


def _negative_rule() -> F.Column:
    r = F.col
    return (r("total_spent") < 0) | (r("purchased_item_count") < 0) | (r("points_earned") < 0)


def dq_report(wh: Warehouse) -> DataFrame:
    """All count checks in one labelled result (ten rows).

    Each model table is scanned once: the receipt checks share one
    aggregation, orphan and brand checks are anti joins, and the results are
    stacked into rows at the end.
    """
    receipts = wh.fct_receipts.agg(
        (F.count(F.lit(1)) - F.count_distinct("receipt_id")).alias("fct_receipts duplicates"),
        F.count_if(_date_rule()).alias("Invalid Date Records"),
        F.count_if(_negative_rule()).alias("Invalid Numeric Values"))
    per_table = [
        wh.model_table(name).agg(
            (F.count(F.lit(1)) - F.count_distinct(MODEL_KEYS[name])).alias(f"{name} duplicates"))
        for name in ("dim_users", "fct_items", "dim_brands")]
    stacked = [
        _stack(receipts),
        *[_stack(t) for t in per_table],
        dq_orphan_receipts(wh), dq_orphan_items(wh), dq_items_without_brand(wh),
        dq_item_count_mismatch(wh),
    ]
    order = ["dim_users duplicates", "fct_receipts duplicates", "fct_items duplicates",
             "dim_brands duplicates", "Orphaned Receipts", "Orphaned Items",
             "Items without Brands", "Invalid Date Records", "Invalid Numeric Values",
             "Receipts with Item Count Mismatch"]
    rank = F.array_position(F.array(*[F.lit(x) for x in order]), F.col("test"))
    return union_all(stacked).orderBy(rank).select("test", "count")


def dq_rates_by_month(wh: Warehouse) -> DataFrame:
    """How many of each scan month's rows fail each check, and their share.

    Every month with receipts has a row per check; receipts without a scan date form a
    month of their own.
    """
    one, month = F.lit(1), month_start("date_scanned").alias("scan_month")

    def part(rows: DataFrame, test: str, checked, failing) -> DataFrame:
        return rows.groupBy("scan_month").agg(
            F.sum(checked).alias("checked"), F.sum(failing).alias("failing")).select(
            F.lit(test).alias("test"), "scan_month", "checked", "failing")

    receipts = wh.fct_receipts.select("*", month)
    users = receipts.groupBy("user_id", "scan_month").agg(F.count(one).alias("n"))
    orphans = users.join(wh.dim_users.select("user_id").distinct(), "user_id", "left_anti")
    lines = wh.receipt_items(("receipt_id", "date_scanned", "purchased_item_count")).select("*", month)
    barcodes = lines.groupBy("barcode", "scan_month").agg(F.count(one).alias("n"))
    unbranded = barcodes.join(wh.brands_for_join(()), "barcode", "left_anti")
    quantities = lines.groupBy("receipt_id").agg(
        F.first("scan_month").alias("scan_month"),
        (F.first("purchased_item_count") != F.sum("quantity_purchased")).alias("differs"))
    none, count = F.lit(0), lambda rule: F.when(rule, 1).otherwise(0)
    orphaned, mismatch, no_brand = "Orphaned Receipts", "Receipts with Item Count Mismatch", "Items without Brands"
    parts = union_all([
        part(receipts, "Invalid Date Records", one, count(_date_rule())),
        part(receipts, "Invalid Numeric Values", one, count(_negative_rule())),
        part(receipts, orphaned, one, none), part(orphans, orphaned, none, F.col("n")),
        part(receipts, mismatch, one, none), part(quantities, mismatch, none, count(F.col("differs"))),
        part(receipts, no_brand, none, none), part(barcodes, no_brand, F.col("n"), none),
        part(unbranded, no_brand, none, F.col("n"))])
    return parts.groupBy("test", "scan_month").agg(
        F.sum("checked").cast("bigint").alias("checked"), F.sum("failing").cast("bigint").alias("failing")).withColumn(
        "failing_share", F.try_divide("failing", "checked"))


def _stack(one_row: DataFrame) -> DataFrame:
    """Turn a one-row DataFrame of labelled counts into (test, count) rows."""
    return one_row.unpivot([], one_row.columns, "test", "count").select(
        "test", F.col("count").cast("bigint").alias("count"))


def append_quality_history(report: DataFrame, history_path: str) -> None:
    """Append a report with its run time to a quality history table (Parquet)."""
    (report.withColumn("run_at", F.current_timestamp())
     .write.mode("append").parquet(history_path))


def _key_groups(rows: DataFrame, key: str, label: str, columns) -> DataFrame:
    whole_row = F.struct(*[F.col(c) for c in columns])
    grouped = rows.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct(whole_row).cast("bigint").alias("distinct_rows"))
    return grouped.where((F.col("row_count") > 1) | F.col("key_value").isNull()).select(
        F.lit(label).alias("key_name"), "key_value", "row_count", "distinct_rows")


def dq_key_violations(wh: Warehouse) -> DataFrame:
    """Key values repeated in the cleaned rows; ``distinct_rows`` = 1 means
    exact repeats only, more means conflicting versions."""
    return union_all([
        _key_groups(wh.clean_users, "_id", "users._id", C.CLEAN_USER_COLUMNS),
        _key_groups(wh.clean_receipts, "_id", "receipts._id", C.CLEAN_RECEIPT_COLUMNS),
        _key_groups(wh.clean_brands, "_id", "brands._id", C.CLEAN_BRAND_COLUMNS),
        _key_groups(wh.clean_brands, "barcode", "brands.barcode", C.CLEAN_BRAND_COLUMNS),
    ])

"""One wide table of all item lines with their receipt, user and brand, stored by scan month, so
that reports read the months they need and join nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.functions.time import month_start
from tillslip.operators.skew import join_around_hot_keys
from tillslip.plans.analytics import TOP_BRANDS, top_names
from tillslip.plans.model import Warehouse
from tillslip.sources import tables as T

TABLE = "sales_mart"
COLUMNS = ("receipt_id", "item_pos", "barcode", "description", "final_price", "quantity_purchased",
           "date_scanned", "scan_month", "rewards_receipt_status", "user_id", "known_user", "user_state",
           "user_created_date", "branded", "brand_name", "category")


def sales_rows(wh: Warehouse) -> DataFrame:
    """A row per item line; user and brand columns are null where none is known.

    Lines of very frequent users meet their user by broadcast, all others by a shuffle.
    """
    brands = wh.brands_for_join(("name", "category")).withColumnRenamed("name", "brand_name")
    items = wh.receipt_items(("receipt_id", "user_id", "date_scanned", "rewards_receipt_status")).join(
        brands.withColumn("_brand", F.lit(True)), "barcode", "left")
    lines = T.materialize(items.withColumn("branded", F.col("_brand").isNotNull()).withColumn(
        "scan_month", month_start("date_scanned")), "sales_lines")
    users = wh.dim_users.select("user_id", F.col("state").alias("user_state"),
                                F.col("created_date").alias("user_created_date"), F.lit(True).alias("_user"))
    return join_around_hot_keys(lines, users, "user_id", "left").withColumn(
        "known_user", F.col("_user").isNotNull()).select(*COLUMNS)


def build_sales_mart(wh: Warehouse, root: str) -> DataFrame:
    """Replace the stored table under ``root``, in a folder per scan month; returns it read back.

    Months are cut into files of about even size, however unlike the months are.
    """
    version, home = T.new_version_id(), f"{root.rstrip('/')}/{TABLE}"
    sales_rows(wh).hint("rebalance", "scan_month").write.partitionBy("scan_month").parquet(
        f"{home}/{TABLE}/version={version}")
    T.commit_versions(wh.spark, home, version)
    return read_sales_mart(wh.spark, root)


def read_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the stored table."""
    home = f"{root.rstrip('/')}/{TABLE}"
    version = T.latest_version(spark, home)
    if version is None:
        raise FileNotFoundError(f"no committed sales mart under {root}")
    stored = T.read_version(spark, home, TABLE, version)
    return stored.withColumn("scan_month", F.col("scan_month").cast("date")).select(*COLUMNS)


def top_brands_of_newest_month(mart: DataFrame, k: int = TOP_BRANDS) -> DataFrame:
    """The ``k`` brand names with the most item lines in the newest scan month of the mart.

    Finding the month reads no column from the files, and only that month's rows are read then.
    """
    newest = mart.agg(F.max("scan_month")).first()[0]
    lines = mart.where((F.col("scan_month") == F.lit(newest)) & F.col("branded"))
    return top_names(lines.groupBy("brand_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts_scanned")), "receipts_scanned", k)

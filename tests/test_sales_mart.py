"""The stored table of all sales: no line lost or repeated, and reports read one month of it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import normalized, rows
from tillslip.plans import analytics, marts, quality, sales
from tillslip.plans.model import Warehouse


def test_sales_mart(spark, data_dir, tmp_path):
    wh = Warehouse.from_exports(spark, os.path.join(data_dir, "odd")).materialized()
    sales.build_sales_mart(wh, str(tmp_path))
    mart = sales.build_sales_mart(wh, str(tmp_path))
    same = ["receipt_id", "item_pos", "barcode", "description", "final_price", "quantity_purchased"]
    assert normalized(rows(mart.select(*same))) == normalized(rows(wh.fct_items.select(*same)))
    assert mart.where("not branded").count() == quality.dq_items_without_brand(wh).first()["count"]
    joined = wh.fct_items.join(wh.fct_receipts, "receipt_id").join(wh.dim_users, "user_id")
    of_user = ["receipt_id", "item_pos", "date_scanned", "user_id", "rewards_receipt_status"]
    assert normalized(rows(mart.where("known_user").select(*of_user, "user_state", "user_created_date"))) == normalized(
        rows(joined.select(*of_user, "state", "created_date")))
    spend = mart.where("scan_month is not null and branded").groupBy("scan_month", "brand_name").agg(
        F.sum("final_price"))
    activity = marts.brand_monthly_activity(wh).select("scan_month", "brand_name", "item_spend")
    assert normalized(rows(spend)) == normalized(rows(activity))

    top = sales.top_brands_of_newest_month(mart)
    assert rows(top) == rows(analytics.top_brands_latest_month(wh))
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(scan_month" in plan

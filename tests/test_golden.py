"""A hand-worked example: eleven made-up export lines and the results every
job must give on them, derived by hand from the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tillslip.plans import analytics as A
from tillslip.plans.model import Warehouse

# Made-up users: u1 created 2021-01-10 and exported twice, u2 created 2020-01-15.
USERS = [
    '{"_id":{"$oid":"u1"},"createdDate":{"$date":1610236800000},"state":"WI","role":"consumer","active":true}',
    '{"_id":{"$oid":"u1"},"createdDate":{"$date":1610236800000},"state":"WI","role":"consumer","active":true}',
    '{"_id":{"$oid":"u2"},"createdDate":{"$date":1579046400000},"role":"staff","active":false}',
]
# Made-up brands: both barcodes are claimed twice.
BRANDS = [
    '{"_id":{"$oid":"b1"},"barcode":"100","name":"Café Uno","brandCode":"UNO","category":"Health & Wellness","cpg":{"$id":{"$oid":"c1"},"$ref":"Cpgs"}}',
    '{"_id":{"$oid":"b2"},"barcode":"100","name":"Duo","brandCode":"DUO","topBrand":true}',
    '{"_id":{"$oid":"b3"},"barcode":"200","name":"M&M Tres","brandCode":"123"}',
    '{"_id":{"$oid":"b4"},"barcode":"200","name":"Quad","brandCode":"quad","categoryCode":"SNACK BAR"}',
]
# Made-up receipts: r1 and r3 scanned 2021-02-10, r2 and r4 on 2021-01-10.
RECEIPTS = [
    '{"_id":{"$oid":"r1"},"userId":"u1","rewardsReceiptStatus":"FINISHED","dateScanned":{"$date":1612915200000},"totalSpent":"10.00","purchasedItemCount":3,"rewardsReceiptItemList":[{"barcode":"100","description":"Duo chips","finalPrice":"2.00","quantityPurchased":1},{"barcode":"100","description":"Duo dip","finalPrice":"3.00","quantityPurchased":1},{"barcode":"200","finalPrice":"5.00","quantityPurchased":1}]}',
    '{"_id":{"$oid":"r2"},"userId":"u2","rewardsReceiptStatus":"REJECTED","dateScanned":{"$date":1610236800000},"totalSpent":"30.00","purchasedItemCount":2,"rewardsReceiptItemList":[{"barcode":"200","description":"bar","finalPrice":"30.00","quantityPurchased":1}]}',
    '{"_id":{"$oid":"r3"},"userId":"u9","rewardsReceiptStatus":"FINISHED","dateScanned":{"$date":1612915200000},"finishedDate":{"$date":1612828800000},"totalSpent":"-1.00","purchasedItemCount":1,"rewardsReceiptItemList":[{"description":"THINDUST mask","quantityPurchased":1}]}',
    '{"_id":{"$oid":"r4"},"userId":"u1","rewardsReceiptStatus":"SUBMITTED","dateScanned":{"$date":1610236800000},"totalSpent":"n/a","bonusPointsEarnedReason":null}',
]


@pytest.fixture(scope="module")
def wh(spark):
    def frame(lines):
        return spark.createDataFrame(
            [(dt.datetime(2021, 3, 1) + dt.timedelta(minutes=i), line)
             for i, line in enumerate(lines)], "exported_at timestamp, doc string")
    return Warehouse.from_raw(spark, frame(RECEIPTS), frame(USERS), frame(BRANDS))


def test_cleaning(wh):
    receipts = {r[0]: r for r in rows(wh.clean_receipts.select(
        "_id", "totalSpent", "bonusPointsEarnedReason"))}
    assert receipts["r4"][1:] == (None, None)
    assert {receipts[k][2] for k in ("r1", "r2", "r3")} == {"UNKNOWN"}
    brands = {r[0]: r for r in rows(wh.clean_brands.select(
        "_id", "name", "brandCode", "category", "categoryCode", "cpg_ref"))}
    assert brands["b1"][1] == "Cafe Uno" and brands["b1"][4] == "HEALTH_AND_WELLNESS"
    assert brands["b1"][5] == "Cogs"
    assert brands["b3"][2] == "MANDM TRES"
    assert brands["b4"][2:5] == ("quad", "UNKNOWN", "SNACK_BAR")
    users = {r[0]: r for r in rows(wh.dim_users.select("user_id", "state", "role"))}
    assert len(users) == 2 and users["u2"][1:] == ("UNKNOWN", "CONSUMER")


def test_brand_dimension(wh):
    assert dict(rows(wh.dim_brands.select("barcode", "brand_id"))) == {"100": "b2", "200": "b3"}


def test_business_questions(wh):
    assert rows(A.top_brands_latest_month(wh)) == [("Duo", 2), ("MandM Tres", 1)]
    feb = dt.date(2021, 2, 1)
    assert rows(A.top_brands_latest_branded_month(wh)) == [(feb, "Duo", 2),
                                                           (feb, "MandM Tres", 1)]
    assert sorted(rows(A.top_brands_by_description(wh))) == [
        (feb, "Duo chips", 1), (feb, "Duo dip", 1), (feb, "ITEM NOT FOUND", 1),
        (feb, "Thindust", 1)]
    assert sorted(rows(A.brand_rank_month_over_month(wh))) == [("Duo", 1, None),
                                                               ("MandM Tres", 1, 1)]
    assert rows(A.status_spend_comparison(wh)) == [("ACCEPTED", 4, "$4.50"),
                                                   ("REJECTED", 2, "$30.00")]
    assert rows(A.new_user_top_brand_as_of(wh, "2021-03-01 00:00:00")) == [
        ("Duo", "$20.00", 2)]
    assert rows(A.new_user_top_brand(wh)) == [("MandM Tres", "$40.00", 2)]
    assert rows(A.new_user_top_brand_by_spend(wh)) == [("MandM Tres", "$40.00")]
    assert rows(A.new_user_top_brand_by_transactions(wh)) == [("Duo", 2)]


def test_model_types(wh):
    spent = dict(rows(wh.fct_receipts.select("receipt_id", "total_spent")))
    assert spent == {"r1": Decimal("10.00"), "r2": Decimal("30.00"), "r3": Decimal("-1.00"),
                     "r4": None}
    statuses = dict(rows(wh.fct_receipts.select("receipt_id", "rewards_receipt_status")))
    assert statuses["r1"] == "ACCEPTED" and statuses["r4"] == "SUBMITTED"
    assert wh.fct_items.where(F.col("receipt_id") == "r1").count() == 3

"""Building blocks on the hand-worked export lines, with their expected rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from test_golden import BRANDS, RECEIPTS, USERS
from tillslip import blocks
from tillslip.plans import quality

JAN, FEB = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
D = Decimal


@pytest.fixture(scope="module")
def folder(spark, scratch):
    for name, lines in (("receipt_docs", RECEIPTS), ("user_docs", USERS), ("brand_docs", BRANDS)):
        spark.createDataFrame([(dt.datetime(2021, 3, 1) + dt.timedelta(minutes=i), line)
                               for i, line in enumerate(lines)], "exported_at timestamp, doc string"
                              ).write.parquet(f"{scratch}/golden/{name}.parquet")
    return f"{scratch}/golden"


# Per block: the columns looked at (all if none are named) and their rows.
EXPECTED = {
    "write_typed_table": (["receipt_id", "total_spent"], [
        ("r1", D("10.00")), ("r2", D("30.00")), ("r3", D("-1.00")), ("r4", None)]),
    "project_rename": ([], [
        ("r1", "u1", "FINISHED", "receipts"), ("r2", "u2", "REJECTED", "receipts"),
        ("r3", "u9", "FINISHED", "receipts"), ("r4", "u1", "SUBMITTED", "receipts")]),
    "filter_in": ([], [("r1", "ACCEPTED"), ("r2", "REJECTED"), ("r3", "ACCEPTED")]),
    "filter_compare": (["receipt_id", "total_spent"], [("r3", D("-1.00"))]),
    "filter_null": ([], [("r3:0", "THINDUST mask")]),
    "filter_contains": ([], [("r1:0", "100", "DUO"), ("r1:1", "100", "DUO")]),
    "filter_trailing_window": (["user_id"], [("u1",)]),
    "filter_having": ([], [("r2", 2, 1)]),
    "cte_chain": ([], [(JAN, "REJECTED", 1, 0.5), (JAN, "SUBMITTED", 1, 0.5), (FEB, "ACCEPTED", 2, 1.0)]),
    "join_inner": ([], [("r1", 0, "Duo"), ("r1", 1, "Duo"), ("r1", 2, "MandM Tres"), ("r2", 0, "MandM Tres")]),
    "join_left": ([], [("u1", 2), ("u2", 1)]),
    "join_anti": (["receipt_id", "user_id"], [("r3", "u9")]),
    "agg_global": (["receipts"], [(4,)]),
    "agg_group_count": ([], [("ACCEPTED", FEB, 2), ("REJECTED", JAN, 1), ("SUBMITTED", JAN, 1)]),
    "agg_sum_avg": ([], [("ACCEPTED", D("9.00"), D("4.5")), ("REJECTED", D(30), D(30)), ("SUBMITTED", None, None)]),
    "agg_count_distinct": ([], [("Duo", 1, 1), ("MandM Tres", 2, 2)]),
    "distinct_rows": (["_id"], [("u1",), ("u2",)]),
    "agg_conditional_pivot": ([], [("u1", 1, 1), ("u2", 0, 1), ("u9", 1, 0)]),
    "window_keep_best": ([], [("100", "b1"), ("200", "b3")]),
    "window_share_of_total": ([], [("ACCEPTED", 2, 4), ("REJECTED", 1, 4), ("SUBMITTED", 1, 4)]),
    "fn_case_fold": ([], [
        ("r1:0", "DUO CHIPS", "duo chips"), ("r1:1", "DUO DIP", "duo dip"),
        ("r1:2", "ITEM NOT FOUND", "item not found"), ("r2:0", "BAR", "bar"), ("r3:0", "THINDUST MASK", "thindust mask")]),
    "fn_replace": ([], [("b1", "Health_and_Wellness", "Cafe Uno"), ("b2", "UNKNOWN", "Duo"),
                        ("b3", "UNKNOWN", "MandM Tres"), ("b4", "UNKNOWN", "Quad")]),
    "fn_is_digits": (["_id", "all_digits"], [("b1", False), ("b2", False), ("b3", True), ("b4", False)]),
    "fn_cast_string": ([], [("r1:0", "0", "1"), ("r1:1", "1", "1"), ("r1:2", "2", "1"), ("r2:0", "0", "1"), ("r3:0", "0", "1")]),
    "fn_round_arith": ([], [("r1", D(0)), ("r2", D(0)), ("r3", None)]),
    "fn_case_when": ([], [("r1", "large"), ("r2", "large"), ("r3", "negative"), ("r4", None)]),
    "run_pipeline": ([], [("dim_brands", 2), ("dim_users", 2), ("fct_items", 5), ("fct_receipts", 4)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, folder, name):
    columns, want = EXPECTED[name]
    found = getattr(blocks, name)(spark, folder)
    got = [tuple(r) for r in found.select(*(columns or ["*"])).collect()]
    first = lambda row: str(row[:2])
    assert sorted(got, key=first) == sorted(want, key=first)


def test_order_and_months(spark, folder):
    assert [r.receipt_id for r in blocks.sort_rows(spark, folder).collect()] == ["r2", "r4", "r1", "r3"]
    earlier = blocks.fn_month_subtract(spark, folder).select(
        "user_id", F.date_format("six_months_before", "yyyy-MM-dd")).collect()
    assert sorted(map(tuple, earlier)) == [("u1", "2020-07-10"), ("u2", "2019-07-15")]


def test_checks_count_bad_rows(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    dirty = {
        "dim_users": table([("u1",), ("u1",), (None,)], "user_id string"),
        "fct_receipts": table([("r1",), ("r2",)], "receipt_id string"),
        "fct_items": table([("a", "r1"), ("a", "r9"), ("b", None)], "item_id string, receipt_id string"),
        "dim_brands": table([("1",), ("1",), ("1",)], "barcode string"),
    }
    wh = SimpleNamespace(**dirty, model_table=dirty.get)
    assert sorted(map(tuple, quality.dq_duplicate_keys(wh).collect())) == [
        ("dim_brands duplicates", 2), ("dim_users duplicates", 2),
        ("fct_items duplicates", 1), ("fct_receipts duplicates", 0)]
    assert [tuple(r) for r in quality.dq_orphan_items(wh).collect()] == [("Orphaned Items", 2)]

"""Receipts exported several times: the newest state counts, and text is shuffled for ties only."""

import datetime as dt
import json
import re

from tillslip.plans.marts import status_by_scan_month
from tillslip.plans.model import Warehouse

EARLY, LATE = dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 2)


def line(receipt, modified, total, items, exported=EARLY):
    doc = {"_id": {"$oid": receipt}, "totalSpent": total, "rewardsReceiptStatus": "FINISHED",
           "dateScanned": {"$date": 1614556800000}, "rewardsReceiptItemList": [{"barcode": b} for b in items]}
    if modified is not None:
        doc["modifyDate"] = {"$date": modified}
    return exported, json.dumps(doc)


def warehouse(spark, lines):
    receipts = spark.createDataFrame(lines, "exported_at timestamp, doc string")
    return Warehouse.from_raw(spark, receipts, receipts.limit(0), receipts.limit(0))


def newest(wh):
    totals = {r.receipt_id: float(r.total_spent) for r in wh.fct_receipts.collect()}
    items = sorted((r.item_id, r.barcode) for r in wh.fct_items.collect())
    joined = sorted((r.item_id, r.barcode, float(r.total_spent)) for r in wh.receipt_items().collect())
    assert joined == [(i, b, totals[i.split(":")[0]]) for i, b in items]
    return totals, items


UNTIED = [
    line("a", 1000, 1, ["x", "y"]), line("a", 2000, 2, ["z"]),                      # later change
    line("b", None, 3, ["x"], LATE), line("b", 1000, 4, ["y"]),                     # no time is oldest
    line("c", 1000, 5, ["x", "x"]), line("c", 1000, 5, ["x", "x"]),                 # the same line twice
    line("d", 1000, 6, ["x"]), line("d", 2000, 7, []),                              # items were removed
    line("e", 1000, 8, ["x"], LATE), line("e", 1000, 9, ["y"], EARLY),              # later export
    (EARLY, "{broken"), (None, line("f", None, 10, ["w"])[1]),
]
WANT = ({"a": 2, "b": 4, "c": 5, "d": 7, "e": 8, "f": 10},
        [("a:0", "z"), ("b:0", "y"), ("c:0", "x"), ("c:1", "x"), ("e:0", "x"), ("f:0", "w")])


def test_the_newest_state_counts(spark):
    assert newest(warehouse(spark, UNTIED)) == WANT


def test_the_greatest_text_decides_a_tie(spark):
    tied = [line("g", 1000, 30, ["p", "q"]), line("g", 1000, 200, ["r"]), line("g", 500, 99, ["s"]),
            line("h", None, 1, []), line("h", None, 2, ["t"])]
    totals, items = newest(warehouse(spark, UNTIED + tied))
    assert totals == WANT[0] | {"g": 30, "h": 2}      # "30" sorts after "200"
    assert items == WANT[1] + [("g:0", "p"), ("g:1", "q"), ("h:0", "t")]


def test_texts_stay_out_of_the_shuffle_without_ties(spark, tmp_path):
    spark.createDataFrame(UNTIED, "exported_at timestamp, doc string").write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    result = status_by_scan_month(Warehouse.from_raw(spark, lines, lines.limit(0), lines.limit(0)))
    assert [r.receipts for r in result.collect()] == [6]
    plan = result._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    # Adaptive execution has emptied the branch that orders by text, so nothing is read for it.
    assert final.count("FileScan") == 1
    below = re.findall(r"Exchange hashpartitioning.*\n(.*\n.*\n.*)", final)
    with_text = [part for part in below if re.search(r"\bdoc#", part.split("\n")[0])]
    assert len(below) > len(with_text) and all("EmptyRelation" in part for part in with_text), below

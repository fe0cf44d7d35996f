"""Purchases shared between accounts, loading without repeated ones, and figures over time, on
export lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from helpers import normalized, rows
from tillslip.plans import history, merge, purchases, trends
from tillslip.plans.model import Warehouse
from tillslip.sources.buckets import BucketStore
from tillslip.sources.raw import parse_lines

UTC = dt.timezone.utc
JAN, FEB, MAR = (dt.datetime(2021, month, 5, tzinfo=UTC) for month in (1, 2, 3))


def millis(time):
    return {"$date": int(time.timestamp() * 1000)}


def receipt(name, user="u1", total=None, barcode="1", **fields):
    """A receipt; with a total, it shows the purchase that the total and barcode tell."""
    bought = {"purchaseDate": millis(JAN), "totalSpent": total} if total else {}
    return {"_id": {"$oid": name}, "userId": user, "rewardsReceiptItemList": [{"barcode": barcode}],
            **bought, **fields}


def exported(spark, lines):
    """Lines are documents, texts, or pairs of one with its export time."""
    timed = [line if isinstance(line, tuple) else (line, JAN) for line in lines]
    return spark.createDataFrame(
        [(time, line if isinstance(line, str) else json.dumps(line)) for line, time in timed],
        "exported_at timestamp, doc string")


def warehouse(spark, receipts):
    return Warehouse.from_raw(spark, exported(spark, receipts), exported(spark, []), exported(spark, []))


def test_rings_follow_shared_purchases_to_any_depth(spark):
    wh = warehouse(spark, [
        receipt("r1", "a", 1), receipt("r2", "b", 1), receipt("r3", "b", 2), receipt("r4", "c", 2),
        receipt("r5", "c", 2), receipt("r5", "c", 2), receipt("r6", "d", 3), receipt("r7", "d", 3),
        receipt("r8", None, 3), receipt("r9", "y", 4), receipt("s1", "x", 4), receipt("s2", "e")])
    assert sorted(rows(purchases.account_rings(wh))) == [
        ("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 2), ("x", "x", 2, 1), ("y", "x", 2, 1)]
    assert rows(purchases.account_rings(warehouse(spark, []))) == []


def test_repeated_purchases_stay_out_of_the_facts(spark, tmp_path, monkeypatch):
    stored = [receipt("k1", "a", 1), receipt("k2", "b", 2)]
    late = dt.datetime(2021, 5, 1, tzinfo=UTC)
    known = [(receipt("k2", "c", 9, modifyDate=millis(MAR)), late)]
    new = [receipt("n2", "a", 5), receipt("n4", "b", 2), receipt("n5", None)]
    held = [receipt("n1", "b", 1), receipt("n3", "a", 5), receipt("n6", "a", 9)]
    batch = exported(spark, [*known, *new, *held, *held, "{broken", ""])
    expected = [("k2", "c", "known", None), ("n1", "b", "held", "k1"), ("n2", "a", "new", None),
                ("n3", "a", "held", "n2"), ("n4", "b", "new", None), ("n5", None, "new", None),
                ("n6", "a", "held", "k2")]
    store = BucketStore(spark, str(tmp_path / "store"), 4)
    merge.merge_receipts(store, parse_lines(exported(spark, stored)))

    # Stopped while the new receipts are merged, the run goes on with the same decisions.
    calls = []

    def fails_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("lost")
        return merge.merge_receipts(*args)

    monkeypatch.setattr(purchases, "merge_receipts", fails_once)
    with pytest.raises(OSError):
        purchases.admit_receipts(store, parse_lines(batch), "slice")
    for _ in range(2):
        assert sorted(rows(purchases.admit_receipts(store, parse_lines(batch), "slice"))) == expected
        full = warehouse(spark, [*stored, *known, *new])
        facts = merge.read_facts(store)
        for name in merge.TABLES:
            assert normalized(rows(facts[name])) == normalized(rows(getattr(full, name)))
    kept = lambda name: spark.read.parquet(f"{store.root}/_{name}/run=slice")
    assert sorted(r.receipt_id for r in kept("held").collect()) == ["n1", "n1", "n3", "n3", "n6", "n6"]
    assert [(r.doc, r.reason) for r in kept("quarantine").collect()] == [("{broken", "unparsable")]


def test_trailing_users_equal_a_count_for_each_day(spark):
    scans = [("a", 1), ("a", 1), ("a", 3), ("b", 3), ("a", 9), ("b", 10), ("c", 40), (None, 20), ("a", 69), ("b", 70)]
    start = dt.datetime(2021, 1, 1, 23, 59, tzinfo=UTC)
    wh = warehouse(spark, [receipt(f"r{i}", user, dateScanned=millis(start + dt.timedelta(days=day)))
                           for i, (user, day) in enumerate(scans)] + [receipt("s", "z")])
    known = [(user, day) for user, day in scans if user]
    expected = [(start.date() + dt.timedelta(days=day), *(
        len({user for user, at in known if day - window < at <= day}) for window in (1, 7, 30)))
        for day in sorted({day for _, day in known})]
    assert sorted(rows(trends.trailing_active_users(wh))) == expected


def test_prices_far_from_the_median(spark):
    lines = lambda barcode, *prices: [{"barcode": barcode, "itemPrice": p} for p in prices]
    wh = warehouse(spark, [{"_id": {"$oid": "r"}, "rewardsReceiptItemList": [
        *lines("01", "1.00", "1.01", "10.05", "0.10"), *lines("1", "500"), *lines("2", "1", "1", "10", "9.99", "0.1"),
        *lines(None, "1", "90"), *lines("3", "0", "-5", "2", "n/a")]}])
    found = {(barcode, price): rest for _, _, barcode, price, *rest in rows(trends.price_outliers(wh))}
    assert found == {("01", Decimal("10.05")): [Decimal("1.005"), 4], ("01", Decimal("0.10")): [Decimal("1.005"), 4],
                     ("2", Decimal("10.00")): [1, 5], ("2", Decimal("0.10")): [1, 5]}


def test_past_reports_equal_a_build_of_that_time(spark):
    at = lambda month: dt.datetime(2021, month, 28, tzinfo=UTC)
    scan = lambda name, time, **fields: receipt(name, dateScanned=millis(time), **fields)
    lines = [
        (scan("r1", JAN, totalSpent=5, modifyDate=millis(JAN)), at(1)), (scan("r2", JAN), at(1)),
        (scan("r1", FEB, totalSpent=7, modifyDate=millis(MAR), rewardsReceiptStatus="FINISHED"), at(3)),
        (scan("r1", JAN, totalSpent=6, modifyDate=millis(FEB)), at(5)), (receipt("r3"), at(5)),
        # Two states of the same times: the greater text counts.
        (scan("r4", MAR, totalSpent=1), at(5)), (scan("r4", MAR, totalSpent=2), at(5)), (scan("r4", MAR), at(7)),
        ("{broken", at(6))]
    expected = []
    for month in (1, 3, 5, 7):
        facts = warehouse(spark, [line for line in lines if line[1] <= at(month)]).fct_receipts
        totals = {}
        for r in facts.where("date_scanned is not null").collect():
            totals.setdefault(r.date_scanned.date().replace(day=1), []).append(r)
        for scanned, found in totals.items():
            paid = [r.total_spent for r in found if r.total_spent is not None]
            expected.append((dt.date(2021, month, 1), scanned, len(found), sum(
                r.rewards_receipt_status == "ACCEPTED" for r in found), sum(paid) if paid else None))
    assert len(expected) == 9
    assert normalized(rows(trends.restated_month_totals(warehouse(spark, lines)))) == normalized(expected)


def test_rescanned_receipts_still_share_a_purchase(spark):
    wh = warehouse(spark, [receipt("r1", "a", 1), receipt("r2", "b", 1), receipt("r3", "b", 1, barcode="2")])
    assert sorted(rows(history.find_rescanned_receipts(wh))) == [("r1", "r1", "a", 2, 2), ("r2", "r1", "b", 2, 2)]

"""Brands in descriptions, receipt states, repeated purchases and exchange files, on
export lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tillslip.plans import descriptions, history, pipeline, quality
from tillslip.plans.model import Warehouse
from tillslip.sources import tables

UTC = dt.timezone.utc
JAN, FEB, AUG = (dt.datetime(2021, month, 5, tzinfo=UTC) for month in (1, 2, 8))


def millis(time):
    return {"$date": int(time.timestamp() * 1000)}


def receipt(name, scanned=AUG, items=(), **fields):
    return {"_id": {"$oid": name}, "userId": "u1", "rewardsReceiptItemList": list(items),
            **({"dateScanned": millis(scanned)} if scanned else {}), **fields}


def item(barcode, description, price="1.00"):
    return {"barcode": barcode, "description": description, "finalPrice": price, "quantityPurchased": 1}


def brand(name, barcode, label, code):
    return {"_id": {"$oid": name}, "barcode": barcode, "name": label, "brandCode": code}


BRANDS = [brand("b1", "100", "Café Uno", "UNO"), brand("b2", "200", "Ro", "RO"), brand("b3", "300", "Uno", "TRES")]


@pytest.fixture(scope="module")
def stored(spark):
    def build(receipts, users=(), brands=BRANDS):
        frames = [spark.createDataFrame(
            [(dt.datetime(2021, 9, 1) + dt.timedelta(minutes=i), json.dumps(line)) for i, line in enumerate(lines)],
            "exported_at timestamp, doc string") for lines in (receipts, users, brands)]
        return Warehouse.from_raw(spark, *frames)
    return build


def test_brand_names_are_found_as_whole_words(stored):
    wh = stored([receipt("r1", items=[
        item(None, "big cafe uno BAR"), item("999", "chicken broth"), item(None, "ro & uno"),
        item("100", "uno"), item(None, None)])])
    assert sorted(rows(descriptions.attribute_unbranded_items(wh))) == [
        ("r1", 0, "big cafe uno BAR", "Cafe Uno", 2), ("r1", 1, "chicken broth", None, 0),
        ("r1", 2, "ro & uno", "Uno", 2), ("r1", 4, None, None, 0)]
    without_brands = stored([receipt("r1", items=[item(None, "uno")])], brands=[])
    assert rows(descriptions.attribute_unbranded_items(without_brands)) == [("r1", 0, "uno", None, 0)]


def test_description_variants_share_a_row_whatever_their_case_and_accents(stored):
    wh = stored([receipt("r1", items=[
        item("100", " Café "), item("100", "CAFE"), item("100", "™"), item("100", "!"), item("999", "x")])])
    assert sorted(rows(descriptions.barcode_description_variants(wh))) == [
        ("100", "CAFE", "Cafe Uno", 2), ("100", "TM", "Cafe Uno", 1)]


def test_codes_that_left_the_descriptions(stored):
    wh = stored([
        receipt("r1", JAN, [item("100", "uno bar"), item("200", "ro"), item("300", "other")]),
        receipt("r2", AUG, [item("100", "plain bar"), item("200", "Ro bar")]),
        receipt("r3", FEB, [item("200", "bar")]), receipt("r4", None, [item("100", "uno")])])
    assert rows(descriptions.brand_code_drift(wh)) == [
        ("b1", "100", "UNO", 1, int(JAN.timestamp()) * 1_000_000, 1)]


def test_totals_join_texts_of_different_case(stored):
    wh = stored([receipt("r1", items=[item("100", "Straße"), item("100", "STRASSE")]),
                 receipt("r2", items=[item(None, "strasse"), item(None, "")])])
    assert sorted(rows(descriptions.totals_ignoring_case(wh))) == [
        ("brand_name", "CAFE UNO", 1, 2, 1), ("description", "", 1, 1, 1), ("description", "STRASSE", 3, 3, 2)]


def test_history_orders_states_by_change_and_skips_repeats(stored):
    old, late = receipt("r1", modifyDate=millis(JAN), totalSpent=1), receipt("r1", modifyDate=millis(FEB), totalSpent=2)
    newest = receipt("r1", modifyDate=millis(AUG), totalSpent=3)
    wh = stored([old, newest, newest, late, receipt("r2")])
    states = history.receipt_history(wh)
    at = lambda time: int(time.timestamp()) * 1_000_000
    assert sorted(rows(states.select("receipt_id", "version", "total_spent", "valid_to", "is_current"))) == [
        ("r1", 1, Decimal("1.00"), at(FEB), False), ("r1", 2, Decimal("2.00"), at(AUG), False),
        ("r1", 3, Decimal("3.00"), None, True), ("r2", 1, None, None, True)]
    current = states.where("is_current").select(wh.fct_receipts.columns)
    assert sorted(map(str, rows(current))) == sorted(map(str, rows(wh.fct_receipts)))


def test_the_same_purchase_under_several_ids(stored):
    lines = [item("1", "a"), item("1", "a"), item(None, None, None)]
    fields = {"purchaseDate": millis(JAN), "totalSpent": 5}
    wh = stored([
        receipt("r2", items=lines, **fields), receipt("r1", items=lines[::-1], **{**fields, "userId": None}),
        receipt("r3", items=lines[1:], **fields), receipt("r4", items=lines, purchaseDate=millis(JAN)),
        receipt("r5", **fields), receipt("r6", **fields), receipt("r3", items=lines[1:], **fields)])
    assert sorted(rows(history.find_rescanned_receipts(wh))) == [
        ("r1", "r1", None, 2, 1), ("r2", "r1", "u1", 2, 1)]


def test_meanings_of_active(stored):
    user = lambda name, **fields: {"_id": {"$oid": name}, **fields}
    wh = stored([receipt("r1", AUG), receipt("r2", AUG), receipt("r3", JAN, userId="u2")], [
        user("u1", active=True), user("u2", active=True, lastLogin=millis(AUG)), user("u3")])
    assert set(rows(history.active_user_definitions(wh))) == {
        (True, False, True, 1), (True, True, False, 1), (None, False, False, 1)}


def test_failures_per_month_add_up_to_the_report(stored):
    wh = stored([
        receipt("r1", JAN, [item(None, "a")], purchasedItemCount=2), receipt("r2", JAN, totalSpent=-1),
        receipt("r3", None, [item("100", "a")], purchasedItemCount=1),
        receipt("r4", FEB, purchaseDate=millis(AUG))], [{"_id": {"$oid": "u2"}}])
    found = {(test, month and month.month): counts for test, month, *counts in rows(quality.dq_rates_by_month(wh))}
    assert len(found) == 15
    assert found["Items without Brands", 1] == [1, 1, 1.0] and found["Items without Brands", 2] == [0, 0, None]
    assert found["Receipts with Item Count Mismatch", 1] == [2, 1, 0.5]
    assert found["Orphaned Receipts", None] == [1, 1, 1.0]
    report = dict(rows(quality.dq_report(wh)))
    for test in {test for test, _ in found}:
        assert sum(counts[1] for (name, _), counts in found.items() if name == test) == report[test]


def test_exchange_files_keep_every_value(stored, scratch):
    odd = ' "quoted",\n[é] '
    wh = stored([receipt("r1", dt.datetime(2021, 1, 5, 1, 2, 3, 456000, UTC), [item("007", odd), item("", "")],
                         totalSpent="12.3456789012", bonusPointsEarnedReason=""), receipt("r1"), receipt("r2", None)])
    loaded = pipeline.exchange_json_arrays(wh, f"{scratch}/arrays")
    for name, table in loaded.items():
        assert sorted(map(str, rows(table))) == sorted(map(str, rows(pipeline.cleaned(wh, name))))
    for path in wh.spark.read.text(f"{scratch}/arrays/items", wholetext=True).collect():
        assert isinstance(json.loads(path[0]), list)


@pytest.mark.parametrize("text", ['{"_id": "a"}', "[1, 2]", '[{"_id": "a"}'])
def test_other_files_fail_with_their_name(spark, tmp_path, text):
    (tmp_path / "odd.json").write_text(text)
    with pytest.raises(Exception, match="odd.json"):
        tables.read_json_records(spark, str(tmp_path), tables.CLEAN_SCHEMAS["users"]).collect()


def test_empty_tables_make_empty_arrays(spark, scratch):
    schema = tables.CLEAN_SCHEMAS["users"]
    tables.write_json_records(spark.createDataFrame([], schema), f"{scratch}/no_users")
    assert tables.read_json_records(spark, f"{scratch}/no_users", schema).count() == 0

"""Slices merged into stored facts: only touched buckets change, and the result is that of a full build."""

import os

from pyspark.sql import functions as F

from helpers import normalized, rows
from tillslip.plans import merge
from tillslip.plans.model import Warehouse
from tillslip.sources.buckets import BucketStore
from tillslip.sources.raw import parse_lines


def files_of(root):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def current_files(store, table):
    return {f"{store.root}/{table}/version={r.version}/bucket={r.bucket}" for r in store.current() if r.table == table}


def line(spark, receipt, modified, total, exported="2030-01-01 00:00:00"):
    # Receipts made up for the test.
    doc = ('{"_id":{"$oid":"%s"},"modifyDate":{"$date":%d},"totalSpent":"%s","rewardsReceiptItemList":'
           '[{"barcode":"1"},{"barcode":"2"}]}' % (receipt, modified, total))
    return parse_lines(spark.createDataFrame([(exported, doc)], "exported_at string, doc string").withColumn(
        "exported_at", F.col("exported_at").cast("timestamp")))


def test_one_receipt_changes_one_bucket(spark, data_dir, tmp_path):
    wh = Warehouse.from_exports(spark, os.path.join(data_dir, "odd"))
    store = BucketStore(spark, str(tmp_path / "store"), 16)
    assert merge.merge_receipts(store, wh.receipt_lines) == list(range(16))
    facts = merge.read_facts(store)
    assert normalized(rows(facts["fct_receipts"])) == normalized(rows(wh.fct_receipts))
    assert normalized(rows(facts["fct_items"])) == normalized(rows(wh.fct_items))

    # The number of buckets stays, whatever a later job asks for.
    store = BucketStore(spark, store.root, 5)
    before, files = current_files(store, "fct_items"), files_of(store.root)
    new = line(spark, "f" * 24, 1, "3.50")
    changed = merge.merge_receipts(store, new, info={"cutoff": "c"})
    assert len(changed) == 1
    assert len(current_files(store, "fct_items") - before) == 1
    assert files.items() <= files_of(store.root).items()
    assert store.log().where("info['cutoff'] = 'c'").count() == 1

    # The same slice again, and an older state, change nothing; a later state replaces the items too.
    assert merge.merge_receipts(store, new) == []
    assert merge.merge_receipts(store, line(spark, "f" * 24, 0, "9")) == []
    assert merge.merge_receipts(store, line(spark, "f" * 24, 2, "4.25")) == changed
    facts = merge.read_facts(store)
    own = F.col("receipt_id") == "f" * 24
    assert [str(r.total_spent) for r in facts["fct_receipts"].where(own).collect()] == ["4.25"]
    assert facts["fct_items"].where(own).count() == 2
    assert facts["fct_receipts"].count() == wh.fct_receipts.count() + 1


def test_unfinished_and_repeated_merges(spark, tmp_path):
    store = BucketStore(spark, str(tmp_path), 4)
    assert merge.read_facts(store)["fct_receipts"].count() == 0
    one = line(spark, "a" * 24, 1, "1")
    # Written, but stopped before the last step: nothing is current yet.
    store.write("fct_receipts", merge.facts_from_state(merge.receipt_state_lines(one))[0], "receipt_id", "v1")
    assert merge.read_facts(store)["fct_receipts"].count() == 0
    assert merge.merge_receipts(store, one, "v1")
    assert merge.merge_receipts(store, line(spark, "b" * 24, 1, "1"), "v1") == []
    assert merge.read_facts(store)["fct_receipts"].count() == 1


def test_the_first_slice_is_stored_once(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(None, '{"_id": {"$oid": "r%d"}}' % i) for i in range(5)],
                                  "exported_at timestamp, doc string")
    store, stored, keep = BucketStore(spark, str(tmp_path), 2), [], merge.materialize
    monkeypatch.setattr(merge, "materialize", lambda rows, name: stored.append(name) or keep(rows, name))
    merge.merge_receipts(store, parse_lines(lines))
    assert stored == ["receipt_slice"] and merge.read_facts(store)["fct_receipts"].count() == 5
    assert merge.merge_receipts(store, parse_lines(lines)) == []
    assert stored == ["receipt_slice", "receipt_slice", "receipt_changes"]


def test_facts_are_made_from_changed_receipts_only(spark, tmp_path, monkeypatch):
    store, made, make = BucketStore(spark, str(tmp_path), 1), [], merge.facts_from_state
    monkeypatch.setattr(merge, "facts_from_state", lambda state: made.append(state.count()) or make(state))
    old = [line(spark, letter * 24, 1, "1") for letter in "abc"]
    merge.merge_receipts(store, old[0].unionByName(old[1]).unionByName(old[2]))
    merge.merge_receipts(store, line(spark, "b" * 24, 2, "2"))
    assert made == [3, 1]
    facts = merge.read_facts(store)
    assert sorted(str(r.total_spent) for r in facts["fct_receipts"].collect()) == ["1.00", "1.00", "2.00"]
    assert facts["fct_items"].count() == 6

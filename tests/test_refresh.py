"""The batch refresh: one parse, going on after a stop, and failures that leave the old model."""

import os

import pytest
from helpers import rows

from tillslip.plans import pipeline as P
from tillslip.plans.model import Warehouse
from tillslip.sources import tables as T


def test_a_refresh_keeps_its_exports_while_another_job_writes_there(spark, data_dir, tmp_path, monkeypatch):
    wh, read = Warehouse.from_exports(spark, os.path.join(data_dir, "sf0.001")), T.read_json_lines

    def read_while_users_are_cleaned(session, path, schema):
        found = read(session, path, schema)
        if "users" in path:
            P.clean_export(wh, "users", str(tmp_path))
        return found

    P.clean_export(wh, "users", str(tmp_path))
    monkeypatch.setattr(T, "read_json_lines", read_while_users_are_cleaned)
    assert dict(rows(P.refresh_warehouse(wh, str(tmp_path)).counts))["dim_users"] == wh.dim_users.count() > 0


def test_a_newer_state_without_items_replaces_older_items(spark, tmp_path):
    # Receipts made up for the test; every state is exported, the newest counts in the model.
    state = '{"_id": {"$oid": "%s"}, "modifyDate": {"$date": %d}, "rewardsReceiptItemList": %s}'
    states = [("r", 1, '[{"barcode": "1"}]'), ("r", 2, "[]"), ("s", 1, '[{"barcode": "2"}, {}]')]
    receipts = spark.createDataFrame([(None, state % s) for s in states], "exported_at timestamp, doc string")
    wh = Warehouse.from_raw(spark, receipts, receipts.limit(0), receipts.limit(0))
    result = P.refresh_warehouse(wh, str(tmp_path))
    model = P.read_model(spark, result.model_root)
    assert sorted(rows(model["fct_items"].select("item_id", "barcode"))) == [("s:0", "2"), ("s:1", None)]
    assert sorted(rows(model["fct_receipts"].select("receipt_id"))) == [("r",), ("s",)]
    items = spark.read.parquet(f"{tmp_path}/staging/run={result.version}/stg_items")
    assert sorted(rows(items.select("receipt_id", "item_pos"))) == [("r", 0), ("s", 0), ("s", 1)]


def test_one_failing_staging_table_is_named_and_the_others_load(spark, data_dir, tmp_path):
    wh = Warehouse.from_exports(spark, os.path.join(data_dir, "sf0.001"))
    for name in ("brands", "users", "items"):
        P.write_clean_export(P.cleaned(wh, name), f"{tmp_path}/exports", name)
    with pytest.raises(RuntimeError, match=r"failed for: stg_receipts \("):
        P.load_staging(spark, f"{tmp_path}/exports", f"{tmp_path}/staging")
    for name in ("brands", "users", "items"):
        assert spark.read.parquet(f"{tmp_path}/staging/stg_{name}").count() == P.cleaned(wh, name).count()


def test_cleaning_one_export_keeps_the_quarantine_of_others(spark, tmp_path):
    # Broken lines made up for the test.
    lines = lambda text: spark.createDataFrame([(None, text)], "exported_at timestamp, doc string")
    wh = Warehouse.from_raw(spark, lines("{receipt"), lines("{user"), lines("{brand"))
    for name in ("receipts", "users", "brands", "users"):
        assert P.clean_export(wh, name, str(tmp_path)).count() == 0
    kept = spark.read.parquet(f"{tmp_path}/quarantine").select("source_table", "doc")
    assert sorted(rows(kept)) == [("brand_docs", "{brand"), ("receipt_docs", "{receipt"), ("user_docs", "{user")]

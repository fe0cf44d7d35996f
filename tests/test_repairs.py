"""Stored tables survive bad keys and unreadable logs; odd lines and codes are told apart."""

import datetime as dt
import glob

import pytest

from tillslip.functions.text import clean_text
from tillslip.plans.learn import predict_brands, train_brand_model
from tillslip.plans.pipeline import build_table
from tillslip.sources import tables as T
from tillslip.sources.raw import parse_lines


def test_a_bad_key_keeps_the_table_before(spark, tmp_path):
    good = spark.createDataFrame([("a", 1), ("b", 2)], "receipt_id string, n int")
    assert build_table(good, str(tmp_path), "fct_receipts").count() == 2
    home = f"{tmp_path}/fct_receipts"
    before = T.latest_version(spark, home)
    for bad in (good.unionByName(good), good.selectExpr("nullif(receipt_id, 'a') as receipt_id", "n")):
        with pytest.raises(Exception):
            build_table(bad, str(tmp_path), "fct_receipts")
        assert T.latest_version(spark, home) == before
    build_table(good, str(tmp_path), "fct_receipts")
    assert T.latest_version(spark, home) > before


def test_an_unreadable_log_is_an_error(spark, tmp_path):
    assert T.latest_version(spark, str(tmp_path)) is None
    T.commit_versions(spark, str(tmp_path), "v1")
    for path in glob.glob(f"{tmp_path}/_commits/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"damaged for the test")
    for path in glob.glob(f"{tmp_path}/_commits/.*.crc"):
        with open(path, "wb") as file:
            file.write(b"")
    with pytest.raises(Exception):
        T.latest_version(spark, str(tmp_path))


def test_only_whole_objects_are_valid_lines(spark):
    # Made-up lines.
    lines = ['{"_id":{"$oid":"a"}}', '{"_id":{"$oid":"a"}},0]junk', '{"_id":{"$oid":"b"},"x":[{"y":1},0]}',
             '{"_id":{"$oid":"a"}} {}', '{"_id"']
    rows = spark.createDataFrame([(dt.datetime(2025, 1, 1), x) for x in lines], "exported_at timestamp, doc string")
    status = {r.doc: r.line_status for r in parse_lines(rows).collect()}
    assert [status[x] == status[lines[0]] for x in lines] == [True, False, True, False, False]


def test_clean_text(spark):
    wanted = {"Café™ & Co.": "CafeTM and Co", "  ½ Tea\n": "12 Tea", "!?": "", "": None, None: None, "日本": "",
              "A B": "A B", "x  y": "x  y"}
    rows = spark.createDataFrame([(k,) for k in wanted], "t string").select("t", clean_text("t").alias("c")).collect()
    assert {r.t: r.c for r in rows} == wanted


def test_common_tokens_still_give_a_brand(spark):
    lines = [(f"r{i}", 1, f"oz brand{i}", f"B{i}") for i in range(80)] + [("z", 1, "oz oz brand3", "B3")]
    training = spark.createDataFrame(lines, "receipt_id string, item_pos int, description string, label string")
    weights, brands = train_brand_model(training)
    asked = spark.createDataFrame([("q", 1, "oz"), ("q", 2, "brand7"), ("q", 3, "none")],
                                  "receipt_id string, item_pos int, description string")
    got = {r.item_pos: r.predicted_brand for r in predict_brands(asked, weights, brands).collect()}
    assert got == {1: "B3", 2: "B7", 3: None}

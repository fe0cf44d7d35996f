"""Cleaning and model tables against the plain-Python implementation, on the
smallest export and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from helpers import  rows
from tillslip.plans.model import Warehouse

SETS = ["sf0.001", "odd"]


def valid(parsed, table):
    return [line for line in parsed[table] if line["status"] == "valid"]


# Made-up brand records and the cleaned name, code, category, category code, company and flag.
BRANDS = {
    '{"_id":{"$oid":"1"},"name":"Caf\u00e9 & Co.\u2122","brandCode":"Caf\u00e9-1","category":"Health & Wellness",'
    '"cpg":{"$id":{"$oid":"c"},"$ref":"Cpgs"},"topBrand":true}':
        ("Cafe and CoTM", "Cafe1", "Health and Wellness", "HEALTH_AND_WELLNESS", "c", "Cogs", True),
    '{"_id":{"$oid":"2"},"name":" half \u00bd ","brandCode":"0123","category":"Snacks","categoryCode":"SNACK BAR"}':
        ("half 12", "HALF 12", "Snacks", "SNACK_BAR", "UNKNOWN", "UNKNOWN", False),
    '{"_id":{"$oid":"3"},"name":"Plain","brandCode":"","category":"","categoryCode":"","topBrand":null}':
        ("Plain", "PLAIN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", None),
    '{"_id":{"$oid":"4"},"brandCode":"!!","cpg":{}}':
        ("UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", False),
    '{"_id":{"$oid":"5"},"name":"Tab\\tbed","brandCode":"12\\n"}':
        ("Tab\tbed", "12", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", False),
}


def test_clean_brands(spark):
    lines = spark.createDataFrame([(dt.datetime(2024, 1, 1), d) for d in BRANDS], "exported_at timestamp, doc string")
    got = rows(Warehouse.from_raw(spark, lines, lines, lines).clean_brands.orderBy("_id").select(
        "name", "brandCode", "category", "categoryCode", "cpg_id", "cpg_ref", "topBrand"))
    assert got == list(BRANDS.values())


def test_cleaning_is_compiled(spark, data_dir, tmp_path, capsys):
    """Java leaves methods of more than 8,000 bytes uncompiled, many times slower."""
    wh = Warehouse.from_exports(spark, os.path.join(data_dir, "sf0.001"))
    wh.write_parsed(str(tmp_path))
    wh = wh.read_parsed(str(tmp_path))
    for rows in (wh.clean_receipts, wh.clean_items):
        rows.explain("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert sizes and max(map(int, sizes)) <= 8000

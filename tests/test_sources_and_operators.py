"""Sources and generic operators on small inputs the tests build."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from helpers import rows
from tillslip.operators.relational import flatten_structs, keep_first
from tillslip.plans import clean as C
from tillslip.sources import tables as T
from tillslip.sources.raw import parse_lines, read_jsonl_export
from tillslip.functions.text import clean_text

# Made-up export lines for the tests: one valid, one with trailing content,
# one truncated, one blank, one with a bare-string id, one array.
LINES = [
    '{"_id":{"$oid":"r1"},"totalSpent":"12.50","rewardsReceiptItemList":[{},{"barcode":"007"}]}',
    '{"_id":{"$oid":"r2"}} {"_id":{"$oid":"r3"}}',
    '{"_id":{"$oid":"r4"},"totalSpent":',
    '   ',
    '{"_id":"r5"}',
    '[{"_id":{"$oid":"r6"}}]',
]


def test_jsonl_lines_are_classified(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "receipts.json"), "w") as f:
        f.write("\n".join(LINES) + "\n")
    parsed = parse_lines(read_jsonl_export(spark, folder))
    status = dict(rows(parsed.select("doc", "line_status")))
    assert [status[line] for line in LINES] == [
        "valid", "unparsable", "unparsable", "blank", "missing_id", "unparsable"]
    items = rows(C.clean_items(parsed).select("receipt_id", "item_pos", "barcode",
                                              "description"))
    assert sorted(items) == [("r1", 0, None, "ITEM NOT FOUND"), ("r1", 1, "007",
                                                                   "ITEM NOT FOUND")]


def test_json_records_and_flatten(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = [{"_id": {"$oid": "b1"}, "cpg": {"$id": {"$oid": "c1"}, "$ref": "Cogs"}},
               {"_id": {"$oid": "b2"}}]
    with open(os.path.join(folder, "brands.json"), "w") as f:
        json.dump(records, f)
    schema = "_id struct<`$oid`: string>, cpg struct<`$id`: struct<`$oid`: string>, `$ref`: string>"
    df = T.read_json_records(spark, folder, schema)
    flat = flatten_structs(df)
    assert flat.columns == ["_id.$oid", "cpg.$id.$oid", "cpg.$ref"]
    assert sorted(rows(flat), key=str) == sorted([("b1", "c1", "Cogs"), ("b2", None, None)],
                                                 key=str)


def test_clean_text_rules(spark):
    # Made-up names covering accents, symbols, fractions and white space.
    values = ["Crème Brûlée", "M&M's®", "½ Straße", "Oat™ - Bar", "\tTea\n", "!!!", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["Creme Brulee", "MandMs", "12 Strae", "OatTM  Bar", "Tea", "", None, None]


def test_keep_first_survives_repartition(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", None, "z"), ("b", 1, "w")],
                               "k string, o int, v string")
    for parts in (1, 3, 7):
        got = keep_first(df.repartition(parts), ["k"], [F.col("o").desc_nulls_last()])
        assert sorted(rows(got)) == [("a", 2, "y"), ("b", 1, "w")]

"""Every building block runs on a small export, and a few agree with the
composed jobs or with simple counts."""

from __future__ import annotations

import inspect
import os

import pytest

from helpers import normalized, rows
from tillslip import blocks
from tillslip.plans.model import Warehouse

BLOCKS = sorted(name for name, fn in inspect.getmembers(blocks, inspect.isfunction)
                if fn.__module__ == blocks.__name__ and not name.startswith("_"))


@pytest.fixture(scope="module")
def exports_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name", BLOCKS)
def test_block_runs(spark, exports_dir, name):
    # Written to nowhere, so that every column is worked out.
    getattr(blocks, name)(spark, exports_dir).write.format("noop").mode("overwrite").save()


def test_blocks_agree_with_model(spark, exports_dir):
    wh = Warehouse.from_exports(spark, exports_dir)
    keys = {r[0]: r[1:] for r in rows(blocks.enforce_keys(spark, exports_dir))}
    assert all(r[-1] for r in keys.values())
    assert keys["fct_receipts"][1] == wh.fct_receipts.count()
    assert (blocks.join_anti(spark, exports_dir).count()
            == rows(wh.fct_receipts.join(wh.dim_users, "user_id", "left_anti")
                    .agg({"*": "count"}))[0][0])
    assert normalized(rows(blocks.scan_table(spark, exports_dir))) == normalized(
        rows(wh.fct_receipts))
    assert normalized(rows(blocks.sink_json(spark, exports_dir))) == normalized(
        rows(wh.clean_receipts))
    # CSV cannot tell an empty string from a missing value; JSON Lines can.
    def blank_as_null(records):
        return [tuple(None if v == "" else v for v in r) for r in records]
    assert normalized(rows(blocks.sink_csv(spark, exports_dir))) == normalized(
        blank_as_null(rows(wh.clean_users)))

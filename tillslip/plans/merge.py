"""Merging new slices of the receipt export into stored fact tables.

The store keeps the line that holds each receipt's current state, and the facts made from it,
in buckets by receipt id.  A slice is compared with the buckets that its ids fall into; only
those in which a receipt is new or changed are written again.  Facts are made from the lines of
new and changed receipts alone; those of the others are copied.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.functions.json import epoch_millis_value, field
from tillslip.operators.relational import keep_first
from tillslip.plans import clean as C
from tillslip.plans.model import fct_items_from_clean, fct_receipts_from_clean, state_order
from tillslip.session import scratch_path
from tillslip.sources.buckets import BucketStore
from tillslip.sources.raw import valid_lines
from tillslip.sources.tables import materialize, new_version_id

STATE = "_id string, exported_at timestamp, doc string, _modified timestamp"
TABLES = ("fct_receipts", "fct_items")


def receipt_state_lines(parsed_receipts: DataFrame) -> DataFrame:
    """Valid receipt lines keyed for state ordering: id, export time, text and modifyDate."""
    return valid_lines(parsed_receipts).select(
        "_id", F.col("exported_at").cast("timestamp").alias("exported_at"), "doc",
        epoch_millis_value(field(F.col("v"), "$.modifyDate.$date")).alias("_modified"))


def facts_from_state(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """fct_receipts and fct_items from current state lines."""
    parsed = state.select("_id", "exported_at", "doc", F.parse_json("doc").alias("v"))
    receipts = fct_receipts_from_clean(C.receipt_values(parsed))
    items = fct_items_from_clean(C.item_values(C.explode_items(parsed), "_item",
                                               ["receipt_id", "item_pos"]))
    return receipts, items


def merge_receipts(store: BucketStore, parsed_receipts: DataFrame, version: str | None = None,
                   info: Mapping[str, str] | None = None) -> list[int]:
    """Merges a slice of receipt lines; returns the buckets that changed.

    A new receipt is added with its items.  A stored one is replaced, with all its items, if
    the slice holds a later state of it, in the order of a full build; earlier and equal
    states change nothing, so a slice may be merged any number of times.  A ``version`` that
    was merged before is skipped.  ``info`` is kept in the log with the change.
    """
    version = version or new_version_id()
    if store.has(version):
        return []
    order = F.struct("_modified", "exported_at", "doc")
    newest = materialize(keep_first(receipt_state_lines(parsed_receipts), ["_id"], state_order()).withColumn(
        "bucket", store.bucket("_id")), "receipt_slice")
    touched = [row.bucket for row in newest.select("bucket").distinct().collect()]
    later = newest
    if store.holds("receipt_state", touched):
        held = store.read("receipt_state", STATE, touched).select("_id", order.alias("held"))
        later = materialize(newest.join(held, "_id", "left").where(
            F.col("held").isNull() | (order > F.col("held"))).drop("held"), "receipt_changes")
    changed = sorted(row.bucket for row in later.select("bucket").distinct().collect())
    written = {}
    if changed:
        later = later.drop("bucket")
        tables = {"receipt_state": (later, "_id")} | {
            name: (facts, "receipt_id") for name, facts in zip(TABLES, facts_from_state(later))}
        for name, (rows, key) in tables.items():
            if store.holds(name, changed):
                replaced = later.select(F.col("_id").alias(key))
                rows = store.read(name, rows.schema, changed).join(replaced, key, "left_anti").unionByName(rows)
            written[name] = store.write(name, rows, key, version)
    store.commit(version, written, changed, info)
    return changed


def read_facts(store: BucketStore) -> dict[str, DataFrame]:
    """The current fact tables of a store."""
    none = facts_from_state(store.spark.createDataFrame([], STATE))
    return {name: store.read(name, empty.schema) for name, empty in zip(TABLES, none)}


def incremental_receipt_upsert(parsed_receipts: DataFrame, c0: Column, c1: Column,
                               store_root: str | None = None) -> DataFrame:
    """Store the facts of the lines exported up to ``c0``, then merge those of (c0, c1].

    Returns the merged fct_receipts.  Each merge records its cutoff together with its tables.
    Without ``store_root`` a fresh store in the checkpoint folder is used.
    """
    spark = parsed_receipts.sparkSession
    store = BucketStore(spark, store_root or scratch_path(spark, "receipt_store"))
    exported = F.col("exported_at")
    for lines, cutoff in ((exported <= c0, c0), ((exported > c0) & (exported <= c1), c1)):
        until = spark.range(1).select(cutoff.cast("string")).first()[0]
        merge_receipts(store, parsed_receipts.where(lines), info={"cutoff": until or ""})
    return read_facts(store)["fct_receipts"]

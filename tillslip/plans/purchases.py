"""Purchases handed in under several receipt ids: how they are told, which accounts share them,
and how a new slice of receipts is loaded without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillslip.functions.time import day_of
from tillslip.operators.components import component_labels
from tillslip.plans.merge import merge_receipts, read_facts
from tillslip.plans.model import Warehouse, build_fct_items, build_fct_receipts
from tillslip.sources.buckets import BucketStore
from tillslip.sources.journal import Journal
from tillslip.sources.raw import BLANK, VALID, valid_lines
from tillslip.sources.tables import materialize

#: Columns of its receipt that each item needs for ``purchases``.
RECEIPT_COLUMNS = ("receipt_id", "user_id", "purchase_date", "total_spent")


def purchases(items: DataFrame) -> DataFrame:
    """(receipt_id, user_id, purchase) per receipt; equal purchases have equal hashes.

    A purchase is its day, total and all item lines, whatever their order.  Receipts without a
    purchase date, a total or item lines cannot be told apart and are left out.
    """
    line = F.struct("barcode", "description", "final_price", "quantity_purchased")
    receipts = items.where(F.col("purchase_date").isNotNull() & F.col("total_spent").isNotNull()).groupBy(
        "receipt_id").agg(
        F.first("user_id").alias("user_id"), F.first("purchase_date").alias("purchase_date"),
        F.first("total_spent").alias("total_spent"), F.sort_array(F.collect_list(line)).alias("lines"))
    return receipts.select("receipt_id", "user_id", F.sha2(F.to_json(F.struct(
        day_of("purchase_date").alias("day"), "total_spent", "lines")), 256).alias("purchase"))


def account_rings(wh: Warehouse) -> DataFrame:
    """Users who hand in each other's purchases, directly or through further users.

    Each user of a purchase is linked to its smallest user only, so a purchase with many users
    gives no more links than it has users.  ``shared_receipts`` counts a user's receipts whose
    purchase another user handed in as well.
    """
    seen = materialize(purchases(wh.receipt_items(RECEIPT_COLUMNS)).where(
        F.col("user_id").isNotNull()).groupBy("purchase", "user_id").agg(
        F.count(F.lit(1)).alias("receipts")), "purchase_users")
    several = seen.groupBy("purchase").agg(
        F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user")).where("first_user != last_user")
    shared = materialize(seen.join(several, "purchase").groupBy("user_id", "first_user").agg(
        F.sum("receipts").alias("receipts")), "shared_purchases")
    rings = component_labels(shared.select("user_id", "first_user"))
    sizes = rings.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("ring_users"))
    counts = shared.groupBy("user_id").agg(F.sum("receipts").cast("bigint").alias("shared_receipts"))
    return counts.join(rings.withColumnRenamed("node", "user_id"), "user_id").join(sizes, "label").select(
        "user_id", F.col("label").alias("ring_id"), "ring_users", "shared_receipts")


def _decide(store: BucketStore, unknown: DataFrame) -> DataFrame:
    """(receipt_id, user_id, duplicate_of) for receipts that the store does not hold.

    Of the stored receipts only those with the day and total of an unknown one are compared.
    """
    items = materialize(build_fct_items(unknown, receipt_columns=RECEIPT_COLUMNS[1:]), "slice_items")
    facts = read_facts(store)
    paid = (day_of("purchase_date").alias("day"), "total_spent")
    similar = facts["fct_receipts"].select(*RECEIPT_COLUMNS, paid[0]).join(
        items.select(*paid).distinct(), ["day", "total_spent"], "left_semi").drop("day")
    stored = purchases(facts["fct_items"].join(similar, "receipt_id"))
    new = materialize(purchases(items), "slice_purchases")
    held = stored.join(new.select("purchase").distinct(), "purchase", "left_semi").groupBy("purchase").agg(
        F.min("receipt_id").alias("stored_id"))
    first = new.groupBy("purchase").agg(F.min("receipt_id").alias("first_id")).join(held, "purchase", "left")
    original = F.coalesce("stored_id", "first_id")
    repeated = new.join(first, "purchase").where(original != F.col("receipt_id")).select(
        "receipt_id", original.alias("duplicate_of"))
    return build_fct_receipts(unknown).select("receipt_id", "user_id").join(repeated, "receipt_id", "left")


def admit_receipts(store: BucketStore, parsed: DataFrame, run: str) -> DataFrame:
    """Merge a slice of receipt lines into the stored facts, but hold back repeated purchases.

    Returns a row per receipt of the slice: ``known`` if the store held it before, ``held`` if a
    stored receipt or one with a smaller id in the slice shows the same purchase
    (``duplicate_of``), else ``new``.  Known and new receipts are merged.  The lines of held ones
    and those that cannot be read are kept apart, under ``_held`` and ``_quarantine``.

    ``run`` names the slice.  Its steps are kept in a journal, so a stopped run goes on after its
    last step, and a run that is repeated changes nothing.
    """
    spark = store.spark
    journal = Journal(spark, f"{store.root}/_admissions", run)
    place = lambda name: f"{store.root}/_{name}/run={run}"
    save = lambda rows, name: rows.write.mode("overwrite").parquet(place(name))
    journal.once("parse", lambda: save(parsed, "lines"))
    parsed = spark.read.parquet(place("lines"))
    ids = lambda: spark.read.parquet(place("ids"))
    having = lambda wanted: parsed.join(wanted.select(F.col("receipt_id").alias("_id")), "_id", "left_semi")

    def note_ids() -> None:
        stored = read_facts(store)["fct_receipts"].select("receipt_id", F.lit(True).alias("known"))
        save(valid_lines(parsed).select(F.col("_id").alias("receipt_id")).distinct().join(stored, "receipt_id", "left"), "ids")

    def decide() -> None:
        known = ids().where("known").select("receipt_id")
        owners = read_facts(store)["fct_receipts"].select("receipt_id", "user_id").join(known, "receipt_id")
        decided = _decide(store, having(ids().where("known is null")))
        save(owners.select("*", F.lit("known").alias("decision"), F.lit(None).cast("string").alias("duplicate_of"))
             .unionByName(decided.withColumn("decision", F.when(
                 F.col("duplicate_of").isNull(), "new").otherwise("held"))), "decisions")

    decisions = lambda: spark.read.parquet(place("decisions"))
    lost = parsed.where(~F.col("line_status").isin(VALID, BLANK))
    journal.once("ids", note_ids)
    journal.once("known", lambda: merge_receipts(store, having(ids().where("known"))))
    journal.once("decide", decide)
    journal.once("new", lambda: merge_receipts(store, having(decisions().where("decision = 'new'"))))
    journal.once("held", lambda: save(having(decisions().where("decision = 'held'")).select(
        F.col("_id").alias("receipt_id"), "exported_at", "doc"), "held"))
    journal.once("quarantine", lambda: save(lost.select(
        "exported_at", "doc", F.col("line_status").alias("reason")), "quarantine"))
    return decisions().select("receipt_id", "user_id", "decision", "duplicate_of")

"""What item descriptions say about brands.

Item lines are reduced to distinct descriptions with their counts before anything costly
(text cleaning, word matching, joins on the catalogue) looks at them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.functions.text import clean_text
from tillslip.functions.time import month_start, utc_midnight
from tillslip.operators.sizing import maybe_broadcast
from tillslip.plans.clean import UNKNOWN
from tillslip.plans.model import Warehouse

DRIFT_MONTHS = 6


def _words(text: str) -> Column:
    """Upper-case words of the cleaned text."""
    return F.filter(F.split(F.upper(clean_text(text)), r"[\x09-\x0D\x1C-\x20]+"), lambda w: w != "")


def _word_runs(words: Column, lengths: list[int]) -> Column:
    """Distinct runs of neighbouring words with one of these lengths, joined by spaces."""
    return F.array_distinct(F.flatten(F.transform(F.array(*map(F.lit, lengths)), lambda n: F.when(
        F.size(words) >= n, F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda start: F.array_join(
            F.slice(words, start, n), " "))).otherwise(F.slice(words, 1, 0)))))


def attribute_unbranded_items(wh: Warehouse) -> DataFrame:
    """Item lines without a brand record, each with the brand name its description holds.

    A name is held when all its words stand side by side in the description.  Of several the
    longest is taken, then the first in binary order; ``matching_names`` counts them all.
    """
    names = wh.dim_brands.where(F.col("name") != UNKNOWN).select("name").distinct().select(
        "name", _words("name").alias("words")).where(F.size("words") > 0)
    # As many lengths as the longest brand name has words, at most.
    lengths = sorted(names.agg(F.collect_set(F.size("words"))).first()[0])
    best = F.min(F.struct((-F.length("name")).alias("shortness"), "name"))
    by_run = names.groupBy(F.array_join("words", " ").alias("run")).agg(
        F.count(F.lit(1)).alias("names"), best.alias("best"))
    unbranded = wh.fct_items.join(wh.brands_for_join(()), "barcode", "left_anti").select(
        "receipt_id", "item_pos", "description")
    if not lengths:
        return unbranded.select("*", F.lit(None).cast("string").alias("brand_name"),
                                F.lit(0).cast("bigint").alias("matching_names"))
    found = unbranded.where(F.col("description").isNotNull()).select("description").distinct().withColumn(
        "words", _words("description")).select(
        "description", F.explode(_word_runs(F.col("words"), lengths)).alias("run"))
    named = found.join(maybe_broadcast(by_run, wh.brand_bound), "run").groupBy("description").agg(
        F.min("best").alias("best"), F.sum("names").alias("names"))
    return unbranded.join(named, "description", "left").select(
        "receipt_id", "item_pos", "description", F.col("best.name").alias("brand_name"),
        F.coalesce("names", F.lit(0)).cast("bigint").alias("matching_names"))


def barcode_description_variants(wh: Warehouse) -> DataFrame:
    """Cleaned, upper-case descriptions of each branded barcode and their item lines."""
    counts = wh.fct_items.where(F.col("barcode").isNotNull()).groupBy("barcode", "description").agg(
        F.count(F.lit(1)).alias("lines"))
    branded = counts.join(wh.brands_for_join(("name",)), "barcode").select(
        "barcode", F.upper(clean_text("description")).alias("description"), F.col("name").alias("brand_name"), "lines")
    return branded.where(F.col("description") != "").groupBy("barcode", "description", "brand_name").agg(
        F.sum("lines").cast("bigint").alias("item_lines")).select(
        "barcode", "description", "brand_name", "item_lines")


def brand_code_drift(wh: Warehouse, months: int = DRIFT_MONTHS) -> DataFrame:
    """Brand records whose code stood in descriptions of their barcode, but in none scanned
    since the newest scan month minus ``months``.

    ``recent_lines`` tells whether the product is still bought: its lines since then.
    """
    newest = wh.fct_receipts.agg(F.max(month_start("date_scanned"))).scalar()
    lines = wh.receipt_items(("receipt_id", "date_scanned")).where(
        F.col("barcode").isNotNull() & F.col("date_scanned").isNotNull())
    counts = lines.groupBy(
        "barcode", F.upper("description").alias("text"),
        (F.col("date_scanned") >= utc_midnight(F.add_months(newest, -months))).alias("recent")).agg(
        F.count(F.lit(1)).alias("lines"), F.max("date_scanned").alias("last"))
    records = wh.clean_brands.select(F.col("_id").alias("brand_id"), "barcode",
                                     F.col("brandCode").alias("brand_code")).distinct()
    matches = F.coalesce(F.col("text").contains(F.upper("brand_code")), F.lit(False))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("lines"))), F.lit(0)).cast("bigint")
    return counts.join(maybe_broadcast(records, wh.brand_bound), "barcode").groupBy(
        "brand_id", "barcode", "brand_code").agg(
        total(matches & ~F.col("recent")).alias("earlier_matches"),
        F.max(F.when(matches, F.col("last"))).alias("last_match"),
        total(F.col("recent")).alias("recent_lines"),
        total(matches & F.col("recent")).alias("recent_matches")).where(
        "earlier_matches > 0 and recent_matches = 0").drop("recent_matches")


def totals_ignoring_case(wh: Warehouse) -> DataFrame:
    """Item lines and receipts per brand name and per description, whatever their case."""
    def texts(rows: DataFrame, kind: str, column: str) -> DataFrame:
        return rows.where(F.col(column).isNotNull()).groupBy(
            F.lit(kind).alias("text_kind"), F.col(column).alias("text"), "receipt_id").agg(
            F.count(F.lit(1)).alias("lines"))

    both = texts(wh.brand_join(("receipt_id",)), "brand_name", "name").unionByName(
        texts(wh.fct_items, "description", "description"))
    return both.groupBy("text_kind", F.upper("text").alias("text_key")).agg(
        F.count_distinct("text").cast("bigint").alias("spellings"),
        F.sum("lines").cast("bigint").alias("item_lines"),
        F.count_distinct("receipt_id").cast("bigint").alias("receipts"))

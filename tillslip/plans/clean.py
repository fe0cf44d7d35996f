"""Cleaning: valid export lines to flat, typed rows.

Each function takes the output of ``sources.raw.parse_lines`` (any line status;
only valid lines are used) and returns the cleaned rows.  Repeated lines and
older states of a document are all kept here; the model layer decides which
state is current.  Nothing shuffles: cleaning is scan, generate and project.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.functions.json import (boolean_value, epoch_millis_value, fk, fv,
                                     number_value, string_or_default, string_value,
                                     text_value, with_fields)
from tillslip.functions.text import clean_text
from tillslip.sources.raw import valid_lines

RECEIPT_TIMES = ("createDate", "dateScanned", "finishedDate", "modifyDate",
                 "pointsAwardedDate", "purchaseDate")
RECEIPT_NUMBERS = ("bonusPointsEarned", "pointsEarned", "purchasedItemCount", "totalSpent")
ITEM_NUMBERS = ("finalPrice", "itemPrice", "quantityPurchased")
USER_TIMES = ("createdDate", "lastLogin")

CLEAN_RECEIPT_COLUMNS = ("_id", *RECEIPT_TIMES, *RECEIPT_NUMBERS,
                         "rewardsReceiptStatus", "userId", "bonusPointsEarnedReason")
CLEAN_ITEM_COLUMNS = ("receipt_id", "item_pos", "barcode", "description", *ITEM_NUMBERS,
                      "partnerItemId")
CLEAN_BRAND_COLUMNS = ("_id", "barcode", "brandCode", "category", "categoryCode", "cpg_id",
                       "cpg_ref", "topBrand", "name")
CLEAN_USER_COLUMNS = ("_id", "createdDate", "lastLogin", "state", "role", "active")

UNKNOWN = "UNKNOWN"
ITEM_NOT_FOUND = "ITEM NOT FOUND"
ITEM_LIST = "rewardsReceiptItemList"


RECEIPT_PATHS = {
    **{t: f"$.{t}.$date" for t in RECEIPT_TIMES},
    **{n: f"$.{n}" for n in RECEIPT_NUMBERS},
    "rewardsReceiptStatus": "$.rewardsReceiptStatus",
    "userId": "$.userId",
    "bonusPointsEarnedReason": "$.bonusPointsEarnedReason",
}
ITEM_PATHS = {
    "barcode": "$.barcode", "description": "$.description",
    **{n: f"$.{n}" for n in ITEM_NUMBERS},
    "partnerItemId": "$.partnerItemId",
}
BRAND_PATHS = {
    "_id": "$._id.$oid", "barcode": "$.barcode", "brandCode": "$.brandCode",
    "category": "$.category", "categoryCode": "$.categoryCode",
    "cpg_id": "$.cpg.$id.$oid", "cpg_ref": "$.cpg.$ref", "topBrand": "$.topBrand",
    "name": "$.name",
}
USER_PATHS = {
    "_id": "$._id.$oid", **{t: f"$.{t}.$date" for t in USER_TIMES},
    "state": "$.state", "active": "$.active",
}


def receipt_values(df: DataFrame, source: str = "v",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned receipt columns from the parsed documents in column ``source`` and their ``_id``."""
    staged = with_fields(df, source, RECEIPT_PATHS)
    return staged.select(
        "_id",
        *[epoch_millis_value(fv(t), fk(t)).alias(t) for t in RECEIPT_TIMES],
        *[number_value(fv(n), fk(n)).alias(n) for n in RECEIPT_NUMBERS],
        string_value(fv("rewardsReceiptStatus"), fk("rewardsReceiptStatus"))
        .alias("rewardsReceiptStatus"),
        string_value(fv("userId"), fk("userId")).alias("userId"),
        string_or_default(fv("bonusPointsEarnedReason"), UNKNOWN, fk("bonusPointsEarnedReason"))
        .alias("bonusPointsEarnedReason"),
        *keep)


def clean_receipts(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned receipt row per valid receipt line.

    ``keep`` names input columns (such as ``exported_at`` or ``doc``) to carry
    alongside the cleaned ones.
    """
    return receipt_values(valid_lines(parsed), "v", keep)


def item_list(v: Column) -> Column:
    """The item list as ``array<variant>``; NULL when absent, null or not a list."""
    return F.try_variant_get(v, f"$.{ITEM_LIST}", "array<variant>")


def item_values(exploded: DataFrame, source: str = "_item",
                keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned item columns from one list element per row in column ``source``."""
    staged = with_fields(exploded, source, ITEM_PATHS)
    return staged.select(
        *keep,
        string_value(fv("barcode"), fk("barcode")).alias("barcode"),
        string_or_default(fv("description"), ITEM_NOT_FOUND, fk("description"))
        .alias("description"),
        *[number_value(fv(n), fk(n)).alias(n) for n in ITEM_NUMBERS],
        string_value(fv("partnerItemId"), fk("partnerItemId")).alias("partnerItemId"))


def explode_items(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per item-list element of each line: ``receipt_id``, ``item_pos``,
    ``_item`` (the element as a variant) and the ``keep`` columns."""
    exploded = lines.select(
        F.col("_id").alias("receipt_id"), *keep,
        F.posexplode(item_list(F.col("v"))).alias("item_pos", "_item"))
    return exploded.withColumn("item_pos", F.col("item_pos").cast("int"))


def clean_items(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned item row per element of each valid receipt line's item list.

    An absent, null, non-list or empty list gives no rows; ``{}`` gives one row
    described 'ITEM NOT FOUND'.  ``item_pos`` is the 0-based list position.
    """
    exploded = explode_items(valid_lines(parsed), keep)
    return item_values(exploded, "_item", ["receipt_id", "item_pos", *keep])


def _truthy(x: Column, kind: Column) -> Column:
    """Python truthiness of a JSON value: non-empty string, non-zero number,
    true, non-empty object or array."""
    return F.coalesce(
        F.when(kind == "string", F.try_variant_get(x, "$", "string") != "")
        .when(kind == "number", F.try_variant_get(x, "$", "double") != 0)
        .when(kind == "boolean", F.try_variant_get(x, "$", "boolean"))
        .when(kind.isin("object", "array"), ~F.to_json(x).isin("{}", "[]")),
        F.lit(False))


def brand_values(df: DataFrame, source: str = "v", keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned brand columns, before the final UNKNOWN fill."""
    staged = with_fields(df, source, BRAND_PATHS)
    # Clean the two free-text fields once; codes derive from the cleaned values.
    texts = staged.select(
        "*",
        clean_text(string_value(fv("name"), fk("name"))).alias("_name"),
        clean_text(string_value(fv("category"), fk("category"))).alias("_category"),
        clean_text(string_value(fv("brandCode"), fk("brandCode"))).alias("_code"))
    code_text = string_value(fv("brandCode"), fk("brandCode"))
    usable_code = ((fk("brandCode") == "string") & (code_text != "")
                   & ~F.regexp_like(code_text, F.lit(r"^\p{Nd}+\z")))
    brand_code = F.when(usable_code, F.col("_code")).otherwise(F.upper(F.col("_name")))
    category_code = (
        F.when(_truthy(fv("categoryCode"), fk("categoryCode")),
               F.replace(text_value(fv("categoryCode"), fk("categoryCode")), F.lit(" "),
                         F.lit("_")))
        .otherwise(F.replace(F.upper(F.col("_category")), F.lit(" "), F.lit("_"))))
    ref = string_value(fv("cpg_ref"), fk("cpg_ref"))
    return texts.select(
        string_value(fv("_id"), fk("_id")).alias("_id"),
        text_value(fv("barcode"), fk("barcode")).alias("barcode"),
        brand_code.alias("brandCode"),
        F.col("_category").alias("category"),
        category_code.alias("categoryCode"),
        string_value(fv("cpg_id"), fk("cpg_id")).alias("cpg_id"),
        F.when(ref != "", F.lit("Cogs")).otherwise(ref).alias("cpg_ref"),
        F.when(fv("topBrand").isNull(), F.lit(False))
        .otherwise(boolean_value(fv("topBrand"), fk("topBrand"))).alias("topBrand"),
        F.col("_name").alias("name"),
        *keep)


def fill_unknown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every NULL or '' value of the given string columns becomes 'UNKNOWN'."""
    return df.select(*[
        (F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(UNKNOWN)).otherwise(F.col(c))
         .alias(c)) if c in columns else F.col(c)
        for c in df.columns])


def clean_brands(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned brand row per valid brand line; repeats kept."""
    rows = brand_values(valid_lines(parsed), "v", keep)
    strings = [c for c in CLEAN_BRAND_COLUMNS if c != "topBrand"]
    return fill_unknown(rows, strings)


def user_values(df: DataFrame, source: str = "v", keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned user columns from the parsed documents in column ``source``."""
    staged = with_fields(df, source, USER_PATHS)
    return staged.select(
        string_value(fv("_id"), fk("_id")).alias("_id"),
        *[epoch_millis_value(fv(t), fk(t)).alias(t) for t in USER_TIMES],
        string_or_default(fv("state"), UNKNOWN, fk("state")).alias("state"),
        F.lit("CONSUMER").alias("role"),
        boolean_value(fv("active"), fk("active")).alias("active"),
        *keep)


def clean_users(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned user row per valid user line; repeated users all kept."""
    return user_values(valid_lines(parsed), "v", keep)

"""The warehouse model: two fact and two dimension tables built from the exports.

* ``fct_receipts`` -- the current state of each receipt (latest ``modifyDate``,
  NULL oldest; then latest ``exported_at``; then greatest line text), renamed
  to snake_case, times rounded to whole seconds, numbers typed, 'FINISHED'
  remapped to 'ACCEPTED'.
* ``fct_items``    -- the item lines of each current receipt state, with a
  stable surrogate key ``item_id`` = ``<receipt_id>:<item_pos>``.
* ``dim_users``    -- whole-row deduplicated users; two different rows for one
  user id fail the build with a key violation.
* ``dim_brands``   -- one row per barcode: a record confirmed by an item
  description first, then the lowest ``_id``.

``Warehouse`` bundles the parsed export lines with lazily built model tables.
Query plans share subtrees (the current-state shuffle, the brand build), so
Spark reuses those exchanges instead of recomputing them within one query.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.functions.json import epoch_millis_value, field
from tillslip.functions.time import round_to_second
from tillslip.operators.relational import fail_on_repeated_key, keep_first
from tillslip.operators.sizing import SizeBound, bound_lines, maybe_broadcast
from tillslip.plans import clean as C
from tillslip.plans.current import (lines_of_tied, newest_by_time, newest_items_by_time,
                                    tied_slots)
from tillslip.session import scratch_path
from tillslip.sources.tables import materialize
from tillslip.sources.raw import (BRANDS, EXPORT_TABLES, RECEIPTS, USERS, parse_lines,
                                  read_export_table, valid_lines)

MODEL_TABLES = ("dim_users", "fct_receipts", "fct_items", "dim_brands")

TIME_COLUMNS = {
    "createDate": "create_date", "dateScanned": "date_scanned",
    "finishedDate": "finished_date", "modifyDate": "modify_date",
    "pointsAwardedDate": "points_awarded_date", "purchaseDate": "purchase_date",
}
INT_COLUMNS = {
    "bonusPointsEarned": "bonus_points_earned", "pointsEarned": "points_earned",
    "purchasedItemCount": "purchased_item_count",
}
FCT_RECEIPT_COLUMNS = ("receipt_id", *TIME_COLUMNS.values(), *INT_COLUMNS.values(),
                       "total_spent", "rewards_receipt_status", "user_id",
                       "bonus_points_earned_reason")
FCT_ITEM_COLUMNS = ("item_id", "receipt_id", "item_pos", "barcode", "description",
                    "final_price", "item_price", "quantity_purchased", "partner_item_id")
DIM_USER_COLUMNS = ("user_id", "created_date", "last_login", "state", "role", "active")
DIM_BRAND_COLUMNS = ("barcode", "brand_id", "brand_code", "category", "category_code",
                     "cpg_id", "cpg_ref", "top_brand", "name")
MODEL_KEYS = {"dim_users": "user_id", "fct_receipts": "receipt_id",
              "fct_items": "item_id", "dim_brands": "barcode"}

# Stored documents stay whole: spreading their fields over columns, and putting the item lists
# together again for every reader, takes longer than parsing them.
WHOLE_DOCUMENTS = {"spark.sql.variant.inferShreddingSchema": "false"}


def to_int(c) -> F.Column:
    """Round half away from zero to an integer; NULL when outside int."""
    return F.round(c, 0).try_cast("int")


def to_money(c) -> F.Column:
    """Round half up to two decimals; NULL when it does not fit decimal(10,2)."""
    return F.round(c, 2).try_cast("decimal(10,2)")


def state_order() -> list[F.Column]:
    """Newest state first: modifyDate (NULL oldest), exported_at, line text."""
    return [F.col("_modified").desc_nulls_last(), F.col("exported_at").desc_nulls_last(),
            F.col("doc").desc_nulls_last()]


def current_receipt_lines(parsed_receipts: DataFrame) -> DataFrame:
    """The line holding each receipt's current state, re-parsed as ``v``.

    This shuffles the text of every line, so the fact tables use it only for
    receipts whose state the text decides.
    """
    keyed = valid_lines(parsed_receipts).select(
        "_id", "exported_at", "doc",
        epoch_millis_value(field(F.col("v"), "$.modifyDate.$date")).alias("_modified"))
    winners = keep_first(keyed, ["_id"], state_order())
    return winners.select("_id", "exported_at", "doc", F.parse_json("doc").alias("v"))


def fct_receipts_from_clean(cleaned: DataFrame, keep=()) -> DataFrame:
    """Rename and type cleaned receipt columns into the fact table's shape
    (``keep`` names extra columns to carry along)."""
    status = F.col("rewardsReceiptStatus")
    return cleaned.select(
        F.col("_id").alias("receipt_id"),
        *[round_to_second(F.col(src)).alias(dst) for src, dst in TIME_COLUMNS.items()],
        *[to_int(F.col(src)).alias(dst) for src, dst in INT_COLUMNS.items()],
        to_money(F.col("totalSpent")).alias("total_spent"),
        F.when(status == "FINISHED", F.lit("ACCEPTED")).otherwise(status)
        .alias("rewards_receipt_status"),
        F.col("userId").alias("user_id"),
        F.col("bonusPointsEarnedReason").alias("bonus_points_earned_reason"),
        *keep,
    )


def item_id(receipt_id: F.Column, item_pos: F.Column) -> F.Column:
    """Surrogate item key: unique (the position follows the last ':') and the
    same on every rerun."""
    return F.concat(receipt_id, F.lit(":"), item_pos.cast("string"))


def fct_items_from_clean(items: DataFrame, keep=()) -> DataFrame:
    """Type cleaned item rows into the fact table's shape (``keep`` names
    extra columns to carry along)."""
    partner = F.regexp_replace(F.col("partnerItemId"), r"^\s+|\s+$", "")
    return items.select(
        item_id(F.col("receipt_id"), F.col("item_pos")).alias("item_id"),
        "receipt_id", "item_pos", "barcode", "description",
        to_money(F.col("finalPrice")).alias("final_price"),
        to_money(F.col("itemPrice")).alias("item_price"),
        to_int(F.col("quantityPurchased")).alias("quantity_purchased"),
        F.when(F.regexp_like(partner, F.lit(r"^[+-]?[0-9]+$")), partner.try_cast("int"))
        .alias("partner_item_id"),
        *keep,
    )


def build_fct_receipts(parsed_receipts: DataFrame, tied: DataFrame | None = None,
                       cleaned: DataFrame | None = None) -> DataFrame:
    """Receipt fact table: one row per receipt id, its current state.

    ``tied`` is the result of ``tied_slots`` and ``cleaned`` the cleaned receipts with their
    ``exported_at``, for callers that have them already.
    """
    tied = tied_slots(parsed_receipts) if tied is None else tied
    cleaned = C.clean_receipts(parsed_receipts, keep=("exported_at",)) if cleaned is None else cleaned
    every = fct_receipts_from_clean(cleaned, keep=("modifyDate", "exported_at"))
    by_text = current_receipt_lines(lines_of_tied(parsed_receipts, tied))
    return newest_by_time(every, tied).select(*FCT_RECEIPT_COLUMNS).unionByName(
        fct_receipts_from_clean(C.receipt_values(by_text)))


def _items_with_receipt(lines: DataFrame, columns: tuple[str, ...], keep=()) -> DataFrame:
    """An item row per list element, with ``columns`` of its receipt; one row with a null
    position for a line without items.  ``keep`` names other columns of the lines."""
    receipts = fct_receipts_from_clean(C.receipt_values(lines, keep=("v", "exported_at")),
                                       keep=("v", "modifyDate", "exported_at"))
    exploded = receipts.select(
        "receipt_id", *columns, *keep,
        F.posexplode_outer(C.item_list(F.col("v"))).alias("item_pos", "_item"))
    exploded = exploded.withColumn("item_pos", F.col("item_pos").cast("int"))
    cleaned = C.item_values(exploded, "_item", ["receipt_id", "item_pos", *columns, *keep])
    return fct_items_from_clean(cleaned, keep=(*columns, *keep))


def clean_items_with_state(parsed_receipts: DataFrame) -> DataFrame:
    """Cleaned items with ``modifyDate`` and ``exported_at`` of their line; a line without items
    has one row with a null position, since it replaces older states too."""
    state = ("modifyDate", "exported_at")
    lines = C.receipt_values(valid_lines(parsed_receipts), keep=("v", "exported_at"))
    exploded = lines.select(
        F.col("_id").alias("receipt_id"), *state,
        F.posexplode_outer(C.item_list(F.col("v"))).alias("item_pos", "_item"))
    exploded = exploded.withColumn("item_pos", F.col("item_pos").cast("int"))
    return C.item_values(exploded, "_item", ["receipt_id", "item_pos", *state])


def build_fct_items(parsed_receipts: DataFrame, tied: DataFrame | None = None,
                    receipt_columns: tuple[str, ...] = (), cleaned: DataFrame | None = None) -> DataFrame:
    """Item fact table: the items of each receipt's current state.

    ``receipt_columns`` of fct_receipts are added to each item; ``tied`` is as in
    ``build_fct_receipts``.  Without such columns, ``cleaned`` can be the result of
    ``clean_items_with_state``, for callers that have it already.
    """
    tied = tied_slots(parsed_receipts) if tied is None else tied
    state = ("modifyDate", "exported_at")
    every = (_items_with_receipt(valid_lines(parsed_receipts), receipt_columns, keep=state)
             if cleaned is None else fct_items_from_clean(cleaned, keep=state))
    by_text = _items_with_receipt(current_receipt_lines(lines_of_tied(parsed_receipts, tied)),
                                  receipt_columns).where(F.col("item_pos").isNotNull())
    return newest_items_by_time(every, tied, (*FCT_ITEM_COLUMNS, *receipt_columns)).unionByName(by_text)


def build_dim_users(clean_users: DataFrame) -> DataFrame:
    """User dimension: whole-row distinct after rounding times; a user id with
    two different rows fails the query with a key violation.

    Repartitioning by user id once serves the distinct, the key check and any
    later join on user id.
    """
    rounded = clean_users.select(
        F.col("_id").alias("user_id"),
        round_to_second(F.col("createdDate")).alias("created_date"),
        round_to_second(F.col("lastLogin")).alias("last_login"),
        "state", "role", "active")
    distinct_rows = rounded.repartition("user_id").distinct()
    return fail_on_repeated_key(distinct_rows, ["user_id"], "dim_users.user_id")


def brand_code_matches(codes: DataFrame, items: DataFrame,
                       brand_bound: SizeBound | None = None) -> DataFrame:
    """Item lines whose upper-cased description contains the upper-cased code
    of a brand record with the same barcode: (barcode, _code, _lines).

    When the brand side passed its size check, items meet the codes in a
    broadcast join on the map side -- items are never shuffled, and a barcode
    holding a large share of all items costs nothing extra.  Otherwise items
    are first narrowed to known barcodes and reduced to distinct (barcode,
    description) counts before a shuffled join.
    """
    lines = items.where(F.col("barcode").isNotNull() & F.col("description").isNotNull()).select(
        "barcode", F.upper("description").alias("_desc"))
    if brand_bound is not None and brand_bound.fits:
        matched = lines.join(F.broadcast(codes), "barcode").where(
            F.col("_desc").contains(F.col("_code")))
        return matched.groupBy("barcode", "_code").agg(F.count(F.lit(1)).alias("_lines"))
    known = codes.select("barcode").distinct()
    reduced = (lines.join(known, "barcode", "left_semi")
               .groupBy("barcode", "_desc").agg(F.count(F.lit(1)).alias("_n")))
    matched = reduced.join(codes, "barcode").where(F.col("_desc").contains(F.col("_code")))
    return matched.groupBy("barcode", "_code").agg(F.sum("_n").alias("_lines"))


def confirmed_brands(brands: DataFrame, items: DataFrame,
                     brand_bound: SizeBound | None = None) -> DataFrame:
    """Distinct (barcode, upper(brandCode)) pairs that some item line confirms."""
    codes = brands.select("barcode", F.upper("brandCode").alias("_code")).distinct()
    return brand_code_matches(codes, items, brand_bound).select("barcode", "_code")


def flag_confirmed(brands: DataFrame, items: DataFrame,
                   brand_bound: SizeBound | None = None) -> DataFrame:
    """Add ``confirmed`` (boolean) to each brand row."""
    confirmed = confirmed_brands(brands, items, brand_bound).withColumn(
        "confirmed", F.lit(True))
    keyed = brands.withColumn("_code", F.upper("brandCode"))
    return (keyed.join(confirmed, ["barcode", "_code"], "left")
            .withColumn("confirmed", F.coalesce("confirmed", F.lit(False)))
            .drop("_code"))


def build_dim_brands(clean_brands: DataFrame, clean_items: DataFrame,
                     brand_bound: SizeBound | None = None) -> DataFrame:
    """Brand dimension at barcode grain: confirmed record first, then lowest id.

    Exact repeats of a brand row count once.  A brand id chosen for two
    barcodes fails the query with a key violation.
    """
    distinct_brands = clean_brands.select(*C.CLEAN_BRAND_COLUMNS).distinct()
    flagged = flag_confirmed(distinct_brands, clean_items, brand_bound)
    chosen = keep_first(flagged, ["barcode"], [F.col("confirmed").desc(), F.col("_id").asc()])
    shaped = chosen.select(
        "barcode", F.col("_id").alias("brand_id"), F.col("brandCode").alias("brand_code"),
        "category", F.col("categoryCode").alias("category_code"), "cpg_id", "cpg_ref",
        F.col("topBrand").alias("top_brand"), "name")
    return fail_on_repeated_key(shaped, ["brand_id"], "dim_brands.brand_id")


class Warehouse:
    """Parsed export lines plus the model built from them, all lazy.

    ``Warehouse.from_exports`` reads the three export tables; each property is a
    DataFrame built on first use.  ``with_model_tables`` swaps in model tables
    already written by the refresh job, so queries read them instead of
    rebuilding the model.
    """

    def __init__(self, spark: SparkSession, receipt_lines: DataFrame, user_lines: DataFrame,
                 brand_lines: DataFrame, model: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.receipt_lines = receipt_lines
        self.user_lines = user_lines
        self.brand_lines = brand_lines
        self._model = dict(model or {})

    @classmethod
    def from_exports(cls, spark: SparkSession, exports_dir: str) -> "Warehouse":
        return cls.from_raw(spark, read_export_table(spark, exports_dir, RECEIPTS, spread=True),
                            read_export_table(spark, exports_dir, USERS),
                            read_export_table(spark, exports_dir, BRANDS))

    @classmethod
    def from_raw(cls, spark: SparkSession, receipts: DataFrame, users: DataFrame,
                 brands: DataFrame) -> "Warehouse":
        """From raw ``(exported_at, doc)`` DataFrames of the three exports."""
        return cls(spark, parse_lines(receipts), parse_lines(users), parse_lines(brands))

    def materialized(self) -> "Warehouse":
        """The same warehouse with its model computed once and checkpointed.

        For jobs that read the model many times (the quality report, null
        profiles): the search for tied receipts runs once, the four tables are
        written to the session's shared checkpoint folder, and every later
        read starts from there instead of from the raw exports.  The tables
        are written as Parquet into the session's shared checkpoint folder.
        """
        staged = Warehouse(self.spark, self.receipt_lines, self.user_lines, self.brand_lines)
        staged.__dict__["tied_receipts"] = materialize(self.tied_receipts, "tied_receipts")
        staged.__dict__["brand_bound"] = self.brand_bound
        model = {name: materialize(getattr(staged, name), name) for name in MODEL_TABLES}
        return Warehouse(self.spark, self.receipt_lines, self.user_lines, self.brand_lines,
                         model)

    def write_parsed(self, root: str, exports: Sequence[str] = EXPORT_TABLES) -> None:
        """Write the parsed lines of these exports under ``root``, replacing what is there."""
        for name in exports:
            self._parsed(name).write.mode("overwrite").options(**WHOLE_DOCUMENTS).parquet(f"{root}/{name}")

    def read_parsed(self, root: str, exports: Sequence[str] = EXPORT_TABLES) -> "Warehouse":
        """The same warehouse over the parsed lines that ``write_parsed`` wrote, so that no job
        parses them again."""
        return Warehouse(self.spark, *(
            self.spark.read.parquet(f"{root}/{name}") if name in exports else self._parsed(name)
            for name in EXPORT_TABLES), self._model)

    def parsed_once(self) -> "Warehouse":
        """The same warehouse over stored parsed lines and tied receipts, for jobs that build
        several model tables: each would otherwise parse every line again."""
        root = scratch_path(self.spark, "parsed")
        self.write_parsed(root)
        stored = self.read_parsed(root)
        stored.__dict__["tied_receipts"] = materialize(stored.tied_receipts, "tied_receipts")
        return stored

    def _parsed(self, export: str) -> DataFrame:
        return {RECEIPTS: self.receipt_lines, USERS: self.user_lines, BRANDS: self.brand_lines}[export]

    def with_model_tables(self, tables_dir: str) -> "Warehouse":
        model = {name: self.spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}")
                 for name in MODEL_TABLES}
        return Warehouse(self.spark, self.receipt_lines, self.user_lines, self.brand_lines,
                         model)

    @cached_property
    def brand_bound(self) -> SizeBound:
        """Size check of the brand export; the brand tables derived from it are
        broadcast only when it is small."""
        return bound_lines(self.brand_lines)

    # cleaned rows -----------------------------------------------------------
    @cached_property
    def clean_receipts(self) -> DataFrame:
        return C.clean_receipts(self.receipt_lines)

    @cached_property
    def clean_receipts_with_export(self) -> DataFrame:
        """Cleaned receipts plus each line's ``exported_at``."""
        return C.clean_receipts(self.receipt_lines, keep=("exported_at",))

    @cached_property
    def clean_items(self) -> DataFrame:
        return C.clean_items(self.receipt_lines)

    @cached_property
    def clean_brands(self) -> DataFrame:
        return C.clean_brands(self.brand_lines)

    @cached_property
    def clean_users(self) -> DataFrame:
        return C.clean_users(self.user_lines)

    # model ------------------------------------------------------------------
    @cached_property
    def current_receipts(self) -> DataFrame:
        return current_receipt_lines(self.receipt_lines)

    @cached_property
    def tied_receipts(self) -> DataFrame:
        return tied_slots(self.receipt_lines)

    @cached_property
    def fct_receipts(self) -> DataFrame:
        if "fct_receipts" in self._model:
            return self._model["fct_receipts"]
        return build_fct_receipts(self.receipt_lines, self.tied_receipts)

    @cached_property
    def fct_items(self) -> DataFrame:
        if "fct_items" in self._model:
            return self._model["fct_items"]
        return build_fct_items(self.receipt_lines, self.tied_receipts)

    @cached_property
    def dim_users(self) -> DataFrame:
        if "dim_users" in self._model:
            return self._model["dim_users"]
        return build_dim_users(self.clean_users)

    @cached_property
    def dim_brands(self) -> DataFrame:
        if "dim_brands" in self._model:
            return self._model["dim_brands"]
        return build_dim_brands(self.clean_brands, self.clean_items, self.brand_bound)

    def model_table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # shared join shapes -----------------------------------------------------
    def brands_for_join(self, columns=("name",)) -> DataFrame:
        """``dim_brands`` narrowed to barcode plus ``columns``, hinted for
        broadcast only when the brand export passed its size check."""
        return maybe_broadcast(self.dim_brands.select("barcode", *columns), self.brand_bound)

    def receipt_items(self, receipt_columns=("receipt_id", "user_id", "date_scanned",
                                             "total_spent")) -> DataFrame:
        """fct_items rows with columns of their receipt (fct_receipts ⋈ fct_items).

        Built from the exports, an item and its receipt come from the same
        line, so the rows are produced by one explode of that line -- no join.  Over written model tables it is
        the join on receipt_id.
        """
        extra = [c for c in receipt_columns if c != "receipt_id"]
        if "fct_items" in self._model:
            return self.fct_items.join(
                self.fct_receipts.select("receipt_id", *extra), "receipt_id")
        return build_fct_items(self.receipt_lines, self.tied_receipts, tuple(extra))

    def brand_join(self, receipt_columns=("receipt_id", "user_id", "date_scanned",
                                          "total_spent"),
                   brand_columns=("name",)) -> DataFrame:
        """fct_receipts ⋈ fct_items ⋈ dim_brands, all inner; a NULL barcode never
        matches.  The brand side is broadcast only when its size check passed."""
        items = self.receipt_items(receipt_columns).where(F.col("barcode").isNotNull())
        return items.join(self.brands_for_join(brand_columns), "barcode")

"""The warehouse's building blocks, each applied on its own to the exports.

Every function takes ``(spark, exports_dir)`` and runs one operator of the
cleaning, modelling or query layers over the real export tables, so a block
can be run, timed and checked in isolation.  The composed jobs in
``tillslip.queries`` use the same library functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillslip.functions.json import (epoch_millis_value, fk, fv, number_value,
                                     string_or_default, text_value, with_fields)
from tillslip.functions.text import clean_text, keyword_label, money_label, percent_label
from tillslip.functions.time import month_start
from tillslip.operators.relational import (dense_rank_within, flatten_structs, keep_first,
                                           top_k, union_all)
from tillslip.operators.skew import join_around_hot_keys
from tillslip.plans import analytics as A
from tillslip.plans import clean as C
from tillslip.plans import pipeline as P
from tillslip.plans import profile as R
from tillslip.plans.model import MODEL_KEYS, MODEL_TABLES, Warehouse, confirmed_brands, item_id
from tillslip.session import output_root
from tillslip.sources import tables as T
from tillslip.sources.raw import RECEIPTS, parse_lines, read_export_table, valid_lines


def _wh(spark: SparkSession, exports_dir: str) -> Warehouse:
    return Warehouse.from_exports(spark, exports_dir)


def _out(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), "blocks", *parts])


def _valid_receipt_lines(spark: SparkSession, exports_dir: str) -> DataFrame:
    return valid_lines(_wh(spark, exports_dir).receipt_lines)


# --- scans and sinks -------------------------------------------------------------

def scan_jsonl(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Every receipt export line with its status and id (bad lines are kept
    and labelled, not fatal)."""
    parsed = parse_lines(read_export_table(spark, exports_dir, RECEIPTS))
    return parsed.select("exported_at", "line_status", "_id")


def scan_table(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The receipt fact table read back from its written Parquet copy."""
    return _wh(spark, exports_dir).materialized().fct_receipts


def sink_csv(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cleaned users written as CSV with a header, read back with the schema."""
    path = _out(spark, "csv_users")
    T.write_csv(_wh(spark, exports_dir).clean_users, path)
    return (spark.read.schema(T.CLEAN_SCHEMAS["users"]).option("header", True)
            .option("timestampFormat", T.ISO_MILLIS).csv(path))


def sink_json(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cleaned receipts written as JSON Lines, read back with the schema."""
    path = _out(spark, "json_receipts")
    T.write_json_lines(_wh(spark, exports_dir).clean_receipts, path)
    return T.read_json_lines(spark, path, T.CLEAN_SCHEMAS["receipts"])


def write_typed_table(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The typed receipt fact table written as a table version and read back."""
    root = _out(spark, "typed")
    version = T.new_version_id()
    T.write_version(_wh(spark, exports_dir).fct_receipts, root, "fct_receipts", version)
    return T.read_version(spark, root, "fct_receipts", version)


def enforce_keys(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Loads the four model tables under their key constraints; rows and key per table.

    A null or repeated key stops the load, and the table stored before stays.
    """
    wh, root = _wh(spark, exports_dir).parsed_once(), _out(spark, "keyed")
    return union_all([
        P.load_keyed(wh.model_table(name), root, name, MODEL_KEYS[name]).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(MODEL_KEYS[name]).alias("distinct_keys"))
        .select(F.lit(name).alias("table_name"), F.lit(MODEL_KEYS[name]).alias("key"), "rows", "distinct_keys",
                F.lit(0).cast("bigint").alias("null_keys"), (F.col("rows") == F.col("distinct_keys")).alias("key_holds"))
        for name in MODEL_TABLES])


def write_layout(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipt facts written partitioned by scan month, clustered by user."""
    return P.write_receipts_by_month(_wh(spark, exports_dir).fct_receipts,
                                     _out(spark, "receipts_by_month"))


def run_pipeline(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The whole batch: exports, staging, committed model; row counts."""
    return P.refresh_warehouse(_wh(spark, exports_dir), _out(spark, "warehouse")).counts


# --- projections and cleaning transforms -------------------------------------------

def project_rename(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Chosen receipt fields renamed to snake_case, with a literal label."""
    return _wh(spark, exports_dir).clean_receipts.select(
        F.col("_id").alias("receipt_id"), F.col("userId").alias("user_id"),
        F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
        F.lit("receipts").alias("source"))


def unwrap_object_id(spark: SparkSession, exports_dir: str) -> DataFrame:
    """``{"$oid": ...}`` ids unwrapped to text."""
    return _valid_receipt_lines(spark, exports_dir).select(
        F.try_variant_get("v", "$._id.$oid", "string").alias("_id"))


def unwrap_reference(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The brand's owning-company reference as id and collection."""
    staged = with_fields(valid_lines(_wh(spark, exports_dir).brand_lines), "v",
                         {"cpg_id": "$.cpg.$id.$oid", "cpg_ref": "$.cpg.$ref"})
    return staged.select("_id", text_value(fv("cpg_id"), fk("cpg_id")).alias("cpg_id"),
                         text_value(fv("cpg_ref"), fk("cpg_ref")).alias("cpg_ref"))


def parse_epoch_dates(spark: SparkSession, exports_dir: str) -> DataFrame:
    """``{"$date": ms}`` times to UTC timestamps (absent, null, {} give NULL)."""
    staged = with_fields(_valid_receipt_lines(spark, exports_dir), "v",
                         {t: f"$.{t}.$date" for t in C.RECEIPT_TIMES})
    return staged.select("_id", *[epoch_millis_value(fv(t), fk(t)).alias(t)
                                  for t in C.RECEIPT_TIMES])


def coerce_numeric(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Numbers given as JSON numbers or decimal strings; junk gives NULL."""
    staged = with_fields(_valid_receipt_lines(spark, exports_dir), "v",
                         {n: f"$.{n}" for n in C.RECEIPT_NUMBERS})
    return staged.select("_id", *[number_value(fv(n), fk(n)).alias(n)
                                  for n in C.RECEIPT_NUMBERS])


def default_if_absent(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Bonus reason 'UNKNOWN' only when the key is absent (null stays NULL)."""
    staged = with_fields(_valid_receipt_lines(spark, exports_dir), "v",
                         {"reason": "$.bonusPointsEarnedReason"})
    return staged.select("_id", string_or_default(fv("reason"), C.UNKNOWN, fk("reason"))
                         .alias("bonusPointsEarnedReason"))


def explode_items(spark: SparkSession, exports_dir: str) -> DataFrame:
    """One row per item-list element with its receipt id and position."""
    return C.explode_items(_valid_receipt_lines(spark, exports_dir)).select(
        "receipt_id", "item_pos", F.to_json("_item").alias("item"))


def flatten_brand_records(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Brand documents with nested objects as dotted columns."""
    schema = ("_id struct<`$oid`: string>, barcode string, name string, brandCode string, "
              "category string, categoryCode string, cpg struct<`$id`: struct<`$oid`: string>, `$ref`: string>, topBrand boolean")
    lines = valid_lines(_wh(spark, exports_dir).brand_lines)
    return flatten_structs(lines.select(F.from_json("doc", schema).alias("d")).select("d.*"))


def fill_unknown(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Brand text columns with NULL and '' replaced by 'UNKNOWN'."""
    rows = C.brand_values(valid_lines(_wh(spark, exports_dir).brand_lines))
    return C.fill_unknown(rows, [c for c in C.CLEAN_BRAND_COLUMNS if c != "topBrand"])


def derive_brand_code(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Brand codes: a usable code cleaned, otherwise the upper-cased name."""
    return _wh(spark, exports_dir).clean_brands.select("_id", "name", "brandCode")


def derive_category_code(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Category codes: the given code with '_' for spaces, otherwise derived."""
    return _wh(spark, exports_dir).clean_brands.select("_id", "category", "categoryCode")


def canonical_ref(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Every non-empty company collection reference becomes 'Cogs'."""
    return _wh(spark, exports_dir).clean_brands.select("_id", "cpg_ref")


def canonical_role(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Every user's role becomes 'CONSUMER'."""
    return _wh(spark, exports_dir).clean_users.select("_id", "role")


def remap_status(spark: SparkSession, exports_dir: str) -> DataFrame:
    """'FINISHED' becomes 'ACCEPTED'; other statuses and NULL pass through."""
    receipts = _wh(spark, exports_dir).clean_receipts
    status = F.col("rewardsReceiptStatus")
    return receipts.select("_id", status.alias("status"),
                           F.when(status == "FINISHED", F.lit("ACCEPTED")).otherwise(status)
                           .alias("remapped"))


def surrogate_key(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Stable item keys from receipt id and list position."""
    items = _wh(spark, exports_dir).fct_items
    return items.select(item_id(F.col("receipt_id"), F.col("item_pos")).alias("item_id"),
                        "receipt_id", "item_pos")


def keyword_attribution(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Brand labels read from description keywords (else the description)."""
    items = _wh(spark, exports_dir).fct_items
    return items.select("receipt_id", "item_pos", "description",
                        keyword_label(F.col("description")).alias("brand_label"))


# --- filters and subqueries ----------------------------------------------------------

def filter_in(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Accepted and rejected receipts."""
    return _wh(spark, exports_dir).fct_receipts.where(
        F.col("rewards_receipt_status").isin("ACCEPTED", "REJECTED")).select(
        "receipt_id", "rewards_receipt_status")


def filter_compare(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts scanned after they were finished or with negative spend."""
    r = F.col
    return _wh(spark, exports_dir).fct_receipts.where(
        (r("date_scanned") > r("finished_date")) | (r("total_spent") < 0)).select(
        "receipt_id", "date_scanned", "finished_date", "total_spent")


def filter_null(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item lines without a barcode."""
    return _wh(spark, exports_dir).fct_items.where(F.col("barcode").isNull()).select(
        "item_id", "description")


def filter_contains(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item lines whose upper-cased description contains their brand's code."""
    wh = _wh(spark, exports_dir)
    rows = wh.fct_items.join(wh.brands_for_join(("brand_code",)), "barcode")
    return rows.where(F.upper("description").contains(F.upper("brand_code"))).select(
        "item_id", "barcode", "brand_code")


def filter_latest_period(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts of the newest scan month."""
    wh = _wh(spark, exports_dir)
    return A.in_anchor_month(wh.fct_receipts, A.newest_month_anchor(wh.fct_receipts)).select(
        "receipt_id", "date_scanned", "latest_month")


def filter_trailing_window(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Users created in the six months up to the newest signup."""
    users = _wh(spark, exports_dir).dim_users
    newest = users.agg(F.max("created_date")).scalar()
    return users.where(F.col("created_date") >= newest - F.make_ym_interval(
        F.lit(0), F.lit(6))).select("user_id", "created_date")


def filter_having(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts whose summed item quantity differs from the stated count."""
    rows = _wh(spark, exports_dir).receipt_items(("receipt_id", "purchased_item_count"))
    return (rows.groupBy("receipt_id", "purchased_item_count")
            .agg(F.sum("quantity_purchased").alias("quantity"))
            .where(F.col("quantity") != F.col("purchased_item_count")))


def cte_chain(spark: SparkSession, exports_dir: str) -> DataFrame:
    """A named-intermediate SQL chain over the receipt facts: monthly receipts
    per status, then the share of each status within its month."""
    return spark.sql("""
        WITH monthly AS (
          SELECT trunc(date_from_unix_date(CAST(floor(unix_seconds(date_scanned) / 86400) AS INT)),
                       'MM') AS scan_month,
                 rewards_receipt_status, count(*) AS receipts
          FROM {receipts} WHERE date_scanned IS NOT NULL
          GROUP BY 1, 2),
        totals AS (SELECT scan_month, sum(receipts) AS total FROM monthly GROUP BY 1)
        SELECT m.scan_month, m.rewards_receipt_status, m.receipts,
               m.receipts / t.total AS share
        FROM monthly m JOIN totals t USING (scan_month)""",
                     receipts=_wh(spark, exports_dir).fct_receipts)


# --- joins ----------------------------------------------------------------------------

def join_inner(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts, items and brands joined along the key path."""
    return _wh(spark, exports_dir).brand_join().select("receipt_id", "item_pos", "name")


def join_left(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Every user with their receipt count (users without receipts kept)."""
    wh = _wh(spark, exports_dir)
    counts = wh.fct_receipts.groupBy("user_id").agg(F.count(F.lit(1)).alias("receipts"))
    return wh.dim_users.select("user_id").join(counts, "user_id", "left")


def join_anti(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts whose user is missing from the user dimension."""
    wh = _wh(spark, exports_dir)
    receipts = T.materialize(wh.fct_receipts.select("receipt_id", "user_id"), "receipt_users")
    return join_around_hot_keys(receipts, wh.dim_users.select("user_id"), "user_id", "left_anti").select(
        "receipt_id", "user_id")


def join_semi(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts of the months compared by the rank comparison."""
    wh = _wh(spark, exports_dir)
    months = F.broadcast(A.compared_months(wh.fct_receipts).select("scan_month").distinct())
    return wh.fct_receipts.withColumn("scan_month", month_start("date_scanned")).join(
        months, "scan_month", "left_semi").select("receipt_id", "scan_month")


def join_exists_flag(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Each brand record flagged when an item description confirms it."""
    wh = _wh(spark, exports_dir)
    brands = wh.clean_brands.select("_id", "barcode", "brandCode").distinct()
    confirmed = confirmed_brands(brands, wh.clean_items, wh.brand_bound).withColumn(
        "confirmed", F.lit(True))
    return brands.withColumn("_code", F.upper("brandCode")).join(
        confirmed, ["barcode", "_code"], "left").select(
        "_id", "barcode", "brandCode", F.coalesce("confirmed", F.lit(False)).alias("exists"))


def join_cross_anchor(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts of the newest scan month with that month attached: a one-row
    anchor joined by equality (broadcast, as it has exactly one row) rather
    than a cross join with a theta predicate."""
    wh = _wh(spark, exports_dir)
    anchor = A.newest_month_anchor(wh.fct_receipts)
    return A.in_anchor_month(wh.fct_receipts, anchor).select(
        "receipt_id", "date_scanned", "latest_month")


# --- aggregations ----------------------------------------------------------------------

def agg_global(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Row count, newest and oldest scan of all receipts."""
    return _wh(spark, exports_dir).fct_receipts.agg(
        F.count(F.lit(1)).alias("receipts"), F.max("date_scanned").alias("newest_scan"),
        F.min("date_scanned").alias("oldest_scan"))


def agg_group_count(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts per status and scan month."""
    return _wh(spark, exports_dir).fct_receipts.groupBy(
        "rewards_receipt_status", month_start("date_scanned").alias("scan_month")).agg(
        F.count(F.lit(1)).alias("receipts"))


def agg_sum_avg(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Total and mean spend per status (exact decimals)."""
    return _wh(spark, exports_dir).fct_receipts.groupBy("rewards_receipt_status").agg(
        F.sum("total_spent").alias("total_spent"), F.avg("total_spent").alias("mean_spent"))


def agg_count_distinct(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Distinct receipts and users per brand name."""
    return _wh(spark, exports_dir).brand_join().groupBy("name").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.count_distinct("user_id").alias("users"))


def distinct_rows(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Distinct whole cleaned user rows."""
    return _wh(spark, exports_dir).clean_users.distinct()


def agg_conditional_pivot(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per user, receipts in the two compared months side by side."""
    wh = _wh(spark, exports_dir)
    months = F.broadcast(A.compared_months(wh.fct_receipts))
    rows = wh.fct_receipts.withColumn("scan_month", month_start("date_scanned")).join(
        months, "scan_month")
    return rows.groupBy("user_id").agg(
        F.count_if(F.col("role") == "current").alias("current_month_receipts"),
        F.count_if(F.col("role") == "previous").alias("previous_month_receipts"))


# --- windows ----------------------------------------------------------------------------

def window_keep_best(spark: SparkSession, exports_dir: str) -> DataFrame:
    """One brand record per barcode: lowest id."""
    brands = _wh(spark, exports_dir).clean_brands
    return keep_first(brands, ["barcode"], [F.col("_id").asc()]).select("barcode", "_id")


def window_dense_rank(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Dense rank of brand names by distinct receipts within each scan month."""
    monthly = A.monthly_brand_receipts(_wh(spark, exports_dir).brand_join())
    return dense_rank_within(monthly, ["scan_month"], [F.col("receipts").desc()])


def window_share_of_total(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts per status beside the grand total (window over the few
    aggregated rows)."""
    counts = _wh(spark, exports_dir).fct_receipts.groupBy("rewards_receipt_status").agg(
        F.count(F.lit(1)).alias("receipts"))
    return counts.withColumn("total", F.sum("receipts").over(Window.partitionBy()))


# --- sorts, limits, unions ----------------------------------------------------------------

def sort_rows(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts ordered by scan time (NULL first) then id."""
    return _wh(spark, exports_dir).fct_receipts.select(
        "receipt_id", "date_scanned").orderBy(F.col("date_scanned").asc_nulls_first(),
                                              "receipt_id")


def top_k_spend(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The five receipts with the highest spend (ties by id)."""
    return top_k(_wh(spark, exports_dir).fct_receipts.select("receipt_id", "total_spent"), 5,
                 [F.col("total_spent").desc_nulls_last(), F.col("receipt_id").asc()])


def preview_rows(spark: SparkSession, exports_dir: str) -> DataFrame:
    """First and last five receipts by id."""
    return R.preview_receipts(_wh(spark, exports_dir))


def union_all_counts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Labelled row counts of the four model tables stacked."""
    wh = _wh(spark, exports_dir)
    return union_all([wh.model_table(n).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(n).alias("table_name"), "rows") for n in MODEL_TABLES])


# --- scalar functions -----------------------------------------------------------------------

def clean_brand_text(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Brand names before and after text cleaning."""
    staged = with_fields(valid_lines(_wh(spark, exports_dir).brand_lines), "v",
                         {"name": "$.name"})
    raw = F.when(fk("name") == "string", F.try_variant_get(fv("name"), "$", "string"))
    return staged.select("_id", raw.alias("raw_name"), clean_text(raw).alias("clean_name"))


def fn_case_fold(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Descriptions upper- and lower-cased."""
    return _wh(spark, exports_dir).fct_items.select(
        "item_id", F.upper("description").alias("upper"), F.lower("description").alias("lower"))


def fn_replace(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Category codes with spaces made '_' and descriptions trimmed."""
    wh = _wh(spark, exports_dir)
    return wh.clean_brands.select(
        "_id", F.replace("category", F.lit(" "), F.lit("_")).alias("category_underscored"),
        F.regexp_replace("name", r"^\s+|\s+$", "").alias("name_trimmed"))


def fn_is_digits(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Whether each brand code in the export is all digits or not a string."""
    staged = with_fields(valid_lines(_wh(spark, exports_dir).brand_lines), "v",
                         {"code": "$.brandCode"})
    text = F.try_variant_get(fv("code"), "$", "string")
    return staged.select("_id", fk("code").alias("json_type"),
                         F.regexp_like(text, F.lit(r"^\p{Nd}+\z")).alias("all_digits"))


def fn_concat_format(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Spend as a money label and each status's share as a percent label."""
    receipts = _wh(spark, exports_dir).fct_receipts
    counts = receipts.groupBy("rewards_receipt_status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_spent").alias("spent"))
    share = (F.col("n").cast("decimal(20,0)") * 100
             / F.sum("n").over(Window.partitionBy()).cast("decimal(20,0)"))
    return counts.select("rewards_receipt_status", money_label(F.col("spent")).alias("spent"),
                         percent_label(share).alias("share"))


def fn_cast_string(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item positions and quantities as text."""
    return _wh(spark, exports_dir).fct_items.select(
        "item_id", F.col("item_pos").cast("string").alias("item_pos"),
        F.col("quantity_purchased").cast("string").alias("quantity_purchased"))


def fn_month_bucket(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Scan month as a date and as 'yyyy-MM-01' text."""
    return _wh(spark, exports_dir).fct_receipts.select(
        "receipt_id", month_start("date_scanned").alias("scan_month"),
        F.date_format(month_start("date_scanned"), "yyyy-MM-01").alias("scan_month_text"))


def fn_month_subtract(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Each user's creation time six calendar months earlier (time kept)."""
    return _wh(spark, exports_dir).dim_users.select(
        "user_id", "created_date",
        (F.col("created_date") - F.make_ym_interval(F.lit(0), F.lit(6))).alias("six_months_before"))


def fn_round_arith(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipt spend minus its item prices, rounded to cents."""
    rows = _wh(spark, exports_dir).receipt_items(("receipt_id", "total_spent"))
    per_receipt = rows.groupBy("receipt_id", "total_spent").agg(
        F.sum("final_price").alias("items"))
    return per_receipt.select("receipt_id", F.round(F.col("total_spent") - F.col("items"), 2)
                              .alias("unexplained_spend"))


def fn_case_when(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts bucketed by spend with a conditional label."""
    spent = F.col("total_spent")
    return _wh(spark, exports_dir).fct_receipts.select(
        "receipt_id", F.when(spent < 0, "negative").when(spent < 10, "small")
        .when(spent >= 10, "large").alias("spend_band"))

"""Entry points: one function per job, each taking ``(spark, exports_dir)``.

``exports_dir`` holds the three raw exports as Parquet tables named
``receipt_docs``, ``user_docs`` and ``brand_docs`` (columns ``exported_at``,
``doc``).  Each function reads them, builds what it needs lazily and returns a
DataFrame; jobs whose purpose includes writing (cleaned exports, quarantine,
staging, the model, layouts) write under ``session.output_root(spark)``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.plans import analytics as A
from tillslip.plans import descriptions as D
from tillslip.plans import graph as G
from tillslip.plans import history as H
from tillslip.plans import learn as L
from tillslip.plans import marts as M
from tillslip.plans import merge
from tillslip.plans import pipeline as P
from tillslip.plans import purchases as U
from tillslip.plans import quality as Q
from tillslip.plans import sales
from tillslip.plans import trends as T
from tillslip.plans.model import Warehouse
from tillslip.session import output_root, scratch_path
from tillslip.sources.buckets import BucketStore
from tillslip.sources.raw import (BRANDS, NEW_RECEIPTS, RECEIPTS, USERS, parse_lines, read_export_table,
                                  spread_when_few_splits)
from tillslip.sources.tables import materialize
from tillslip.streaming import exports as S


def warehouse(spark: SparkSession, exports_dir: str) -> Warehouse:
    """The exports in ``exports_dir`` as a lazily built warehouse."""
    return Warehouse.from_exports(spark, exports_dir)


def warehouse_with_slice(spark: SparkSession, exports_dir: str) -> Warehouse:
    """The same with the newest slice of receipts added to the export."""
    receipts, new, users, brands = (read_export_table(spark, exports_dir, name)
                                    for name in (RECEIPTS, NEW_RECEIPTS, USERS, BRANDS))
    return Warehouse.from_raw(spark, spread_when_few_splits(receipts.unionByName(new)), users, brands)


def _out(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


# --- cleaning ----------------------------------------------------------------

def _clean_and_export(spark: SparkSession, exports_dir: str, name: str) -> DataFrame:
    return P.clean_export(warehouse(spark, exports_dir), name, output_root(spark))


def clean_receipts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cleaned receipt rows; writes the CSV and JSON Lines exports."""
    return _clean_and_export(spark, exports_dir, "receipts")


def clean_items(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cleaned item rows; writes the CSV and JSON Lines exports."""
    return _clean_and_export(spark, exports_dir, "items")


def clean_brands(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cleaned brand rows; writes the CSV and JSON Lines exports."""
    return _clean_and_export(spark, exports_dir, "brands")


def clean_users(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cleaned user rows; writes the CSV and JSON Lines exports."""
    return _clean_and_export(spark, exports_dir, "users")


def quarantine_bad_lines(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Lines that cannot be loaded; written to the quarantine table."""
    bad = P.quarantine_rows(warehouse(spark, exports_dir))
    P.write_quarantine(bad, _out(spark, "quarantine"))
    return bad


def load_json_array_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Write the cleaned tables as JSON arrays and load them again; returns the receipts."""
    return P.exchange_json_arrays(warehouse(spark, exports_dir), _out(spark, "exports", "json_arrays"))["receipts"]


def load_staging(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Write the cleaned exports, then replace the four staging tables."""
    exports, parsed = warehouse(spark, exports_dir), scratch_path(spark, "parsed")
    exports.write_parsed(parsed)
    wh = exports.read_parsed(parsed)
    own = _out(spark, "staging", "exports")  # cleaning jobs replace the shared ones
    for name in P.CLEAN_EXPORTS:
        P.write_clean_export(P.cleaned(wh, name), own, name)
    return P.load_staging(spark, own, _out(spark, "staging"))


# --- model -------------------------------------------------------------------
# Each build_* job replaces the table it returns, once its key is found to hold.

def build_dim_users(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The user dimension: whole-row deduplicated users; a user id with two different rows
    fails the query."""
    return P.build_table(warehouse(spark, exports_dir).dim_users, _out(spark, "tables"), "dim_users")


def build_fct_receipts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The receipt fact table: the current state of each receipt, renamed, typed, status
    remapped."""
    return P.build_table(warehouse(spark, exports_dir).fct_receipts, _out(spark, "tables"), "fct_receipts")


def build_fct_items(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The item fact table: the lines of each receipt's current state with stable item ids."""
    return P.build_table(warehouse(spark, exports_dir).fct_items, _out(spark, "tables"), "fct_items")


def build_dim_brands(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The brand dimension: one record per barcode, description-confirmed first, then lowest
    id."""
    return P.build_table(warehouse(spark, exports_dir).dim_brands, _out(spark, "tables"), "dim_brands")


def build_receipt_history(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Every state of every receipt with the time it held; replaces the history table."""
    return P.build_receipt_history(warehouse(spark, exports_dir), _out(spark, "tables"))


def refresh_warehouse(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Run the whole batch; returns the committed model tables' row counts."""
    return P.refresh_warehouse(warehouse(spark, exports_dir), output_root(spark)).counts


def write_receipts_by_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Rewrite the receipt facts partitioned by scan month, clustered by user."""
    fct = warehouse(spark, exports_dir).fct_receipts
    return P.write_receipts_by_month(fct, _out(spark, "receipts_by_month"))


def incremental_receipt_upsert(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Merge the later half of the export (by export time) into facts built
    from the earlier half; the result equals a full build."""
    wh = warehouse(spark, exports_dir)
    times = read_export_table(spark, exports_dir, RECEIPTS).select("exported_at")
    c0 = times.agg(F.percentile_approx("exported_at", 0.5)).scalar()
    c1 = times.agg(F.max("exported_at")).scalar()
    return merge.incremental_receipt_upsert(wh.receipt_lines, c0, c1)


def reconcile_raw_to_model(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Distinct ids and item lines in the raw export against model row counts."""
    return P.reconcile_raw_to_model(warehouse(spark, exports_dir))


# --- business questions --------------------------------------------------------

def top_brands_latest_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Top five brand names by item lines scanned in the newest scan month."""
    return A.top_brands_latest_month(warehouse(spark, exports_dir))


def top_brands_by_description(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Top five labels in the newest scan month, reading the brand from item description
    keywords instead of the brand table; counts distinct receipts."""
    return A.top_brands_by_description(warehouse(spark, exports_dir))


def top_brands_latest_branded_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Top five brand names by item lines in the newest month that has any branded line (a
    brand-join row with a scan date and a name)."""
    return A.top_brands_latest_branded_month(warehouse(spark, exports_dir))


def top_brands_latest_month_by_receipts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Top five brand names in the newest scan month by distinct receipts."""
    return A.top_brands_latest_month_by_receipts(warehouse(spark, exports_dir))


def brand_rank_month_over_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Dense ranks by distinct receipts in the newest scan month and the month before, for
    names ranked within ``top`` in either month."""
    return A.brand_rank_month_over_month(warehouse(spark, exports_dir))


def status_spend_comparison(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Total purchased item count and mean spend (as '$x.xx') per status."""
    return A.status_spend_comparison(warehouse(spark, exports_dir))


def new_user_top_brand_as_of(spark: SparkSession, exports_dir: str,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """``as_of`` defaults to the run time."""
    return A.new_user_top_brand_as_of(warehouse(spark, exports_dir), as_of)


def new_user_top_brand(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Top brand by receipt spend, then transactions, over all users."""
    return A.new_user_top_brand(warehouse(spark, exports_dir))


def new_user_top_brand_by_spend(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Top brand by receipt spend alone over all users."""
    return A.new_user_top_brand_by_spend(warehouse(spark, exports_dir))


def new_user_top_brand_by_transactions(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Top brand by joined item lines over all users."""
    return A.new_user_top_brand_by_transactions(warehouse(spark, exports_dir))


def new_user_cohort_top_brand(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Top brand by item spend, then distinct receipts, among users who signed up on or after
    the newest signup month minus ``months``."""
    return A.new_user_cohort_top_brand(warehouse(spark, exports_dir))


# --- quality -------------------------------------------------------------------

def dq_row_counts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Row count of each model table (a table with no rows gives 0)."""
    return Q.dq_row_counts(warehouse(spark, exports_dir))


def dq_duplicate_keys(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Rows minus distinct non-null key values, per model table."""
    return Q.dq_duplicate_keys(warehouse(spark, exports_dir))


def dq_orphan_receipts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts whose user is NULL or missing from the user dimension."""
    return Q.dq_orphan_receipts(warehouse(spark, exports_dir))


def dq_orphan_items(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item lines whose receipt is NULL or missing from the receipt facts."""
    return Q.dq_orphan_items(warehouse(spark, exports_dir))


def dq_items_without_brand(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item lines whose barcode is NULL or matches no brand record."""
    return Q.dq_items_without_brand(warehouse(spark, exports_dir))


def dq_date_order(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts created after their scan, scanned after their finish, or purchased after
    their scan (a comparison with NULL is no violation)."""
    return Q.dq_date_order(warehouse(spark, exports_dir))


def dq_negative_values(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts with negative spend, item count or points."""
    return Q.dq_negative_values(warehouse(spark, exports_dir))


def dq_status_distribution(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Count and percentage string per status (NULL is its own group)."""
    return Q.dq_status_distribution(warehouse(spark, exports_dir))


def dq_item_count_mismatch(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts whose stated item count differs from their summed quantities; NULL on either
    side is not a mismatch (so receipts without items never count). Items are summed per
    receipt before the comparison."""
    return Q.dq_item_count_mismatch(warehouse(spark, exports_dir))


def dq_report(spark: SparkSession, exports_dir: str) -> DataFrame:
    """All count checks; the report is appended to the quality history."""
    report = materialize(Q.dq_report(warehouse(spark, exports_dir).materialized()), "quality_report")
    Q.append_quality_history(report, _out(spark, "quality_history"))
    return report


def dq_key_violations(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Key values repeated in the cleaned rows; ``distinct_rows`` = 1 means exact repeats only,
    more means conflicting versions."""
    return Q.dq_key_violations(warehouse(spark, exports_dir))


def dq_rates_by_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Failing rows and their share per quality check and scan month."""
    return Q.dq_rates_by_month(warehouse(spark, exports_dir).materialized())


# --- profiling -------------------------------------------------------------------


def barcode_conflicts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Barcodes claimed by several brand ids: candidates, confirmed candidates, the id the
    brand dimension kept, and why."""
    return G.barcode_conflicts(warehouse(spark, exports_dir))


def brand_verification(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per distinct (brand id, barcode, brand code): whether an item with that barcode has the
    code in its upper-cased description, and how many lines."""
    return G.brand_verification(warehouse(spark, exports_dir))


def brand_family_clusters(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per brand record: its family id (smallest id in the family) and size."""
    return G.brand_family_clusters(warehouse(spark, exports_dir))


# --- marts -------------------------------------------------------------------------

def receipt_version_audit(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts exported more than once: lines, distinct line texts, first and last export, and
    the status of the oldest and of the current state."""
    return M.receipt_version_audit(warehouse(spark, exports_dir))


def late_exports_by_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per scan month: lines, lines exported more than ``late_after`` after the scan, and the
    largest delay in whole days (rounded down)."""
    return M.late_exports_by_month(warehouse(spark, exports_dir))


def top_users_by_receipts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The ``k`` users with most receipts, their share of all receipts and whether the user
    dimension knows them."""
    return M.top_users_by_receipts(warehouse(spark, exports_dir))


def unbranded_descriptions(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The ``k`` most frequent descriptions of item lines without a brand."""
    return M.unbranded_descriptions(warehouse(spark, exports_dir))


def brand_monthly_activity(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item lines, distinct receipts, distinct users and item spend per scan month and brand
    name."""
    return M.brand_monthly_activity(warehouse(spark, exports_dir))


def brand_rank_history(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per scan month, names ranked within ``top`` by distinct receipts, with their rank in the
    calendar month before (NULL without rows there)."""
    return M.brand_rank_history(warehouse(spark, exports_dir))


def user_monthly_spend(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts, accepted receipts and spend per user and scan month."""
    return M.user_monthly_spend(warehouse(spark, exports_dir))


def signup_cohort_activity(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Active users and receipts per signup-month cohort and months since signup."""
    return M.signup_cohort_activity(warehouse(spark, exports_dir))


def status_by_scan_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts and spend per scan month (NULL month kept) and status."""
    return M.status_by_scan_month(warehouse(spark, exports_dir))


def finish_latency_by_status(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Hours from scan to finish per status (negative when finished first)."""
    return M.finish_latency_by_status(warehouse(spark, exports_dir))


def category_spend_by_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item lines and item spend per scan month and brand category."""
    return M.category_spend_by_month(warehouse(spark, exports_dir))


def user_activity_summary(spark: SparkSession, exports_dir: str) -> DataFrame:
    """One row per user: receipts, first and last scan, spend, accepted share."""
    return M.user_activity_summary(warehouse(spark, exports_dir))


def bonus_points_by_reason(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts, receipts with points and bonus points per bonus reason."""
    return M.bonus_points_by_reason(warehouse(spark, exports_dir))


def spend_by_state(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Users, receipts and spend per user state and scan month."""
    return M.spend_by_state(warehouse(spark, exports_dir))


def repeat_brand_buyers(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Buyers per brand and how many bought it again in a later month."""
    return M.repeat_brand_buyers(warehouse(spark, exports_dir))


def brand_pair_affinity(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Unordered brand pairs bought on the same receipt at least ``min_receipts`` times, with
    each brand's own receipt count."""
    return M.brand_pair_affinity(warehouse(spark, exports_dir))


def approx_distinct_users_by_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct scanning users per scan month."""
    return M.approx_distinct_users_by_month(warehouse(spark, exports_dir))


def approx_spend_quantiles_by_status(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of spend per status (rank error
    1/accuracy)."""
    return M.approx_spend_quantiles_by_status(warehouse(spark, exports_dir))


def approx_brand_reach(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Estimated distinct users and receipts per brand name; exact line count."""
    return M.approx_brand_reach(warehouse(spark, exports_dir))


def user_reactivation(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Users who came back after at least ``idle_months`` calendar months without a scanned
    receipt, counted per month of return."""
    return M.user_reactivation(warehouse(spark, exports_dir))


def receipt_points_audit(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per status, receipts whose points contradict their status or dates, one column of counts
    per rule, in one pass over the receipts."""
    return M.receipt_points_audit(warehouse(spark, exports_dir))


def find_rescanned_receipts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts that show the same purchase as another receipt, to stop double points."""
    return H.find_rescanned_receipts(warehouse(spark, exports_dir))


def active_user_definitions(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Users per combination of marked active, logged in lately and scanned lately."""
    return H.active_user_definitions(warehouse(spark, exports_dir))


def find_account_rings(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Groups of users who hand in each other's purchases, the newest slice included."""
    return U.account_rings(warehouse_with_slice(spark, exports_dir))


def admit_receipt_batch(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load the newest slice of receipts into facts built from the export, without purchases that
    were handed in before; returns the decision for each receipt of the slice."""
    store = BucketStore(spark, scratch_path(spark, "receipt_store"))
    merge.merge_receipts(store, warehouse(spark, exports_dir).receipt_lines)
    return U.admit_receipts(store, parse_lines(read_export_table(spark, exports_dir, NEW_RECEIPTS, spread=True)),
                            "newest_slice")


# --- trends ------------------------------------------------------------------------

def build_sales_mart(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Replace the wide table of all item lines with their receipt, user and brand."""
    return sales.build_sales_mart(warehouse(spark, exports_dir), _out(spark, "marts"))


def top_brands_from_sales_mart(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Build the wide table, then answer from one month of it: the top five brands."""
    return sales.top_brands_of_newest_month(build_sales_mart(spark, exports_dir))


def trailing_active_users(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Users who scanned a receipt within the last 1, 7 and 30 days, for every day with scans."""
    return T.trailing_active_users(warehouse(spark, exports_dir))


def restated_month_totals(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Each scan month's figures as they stood at the end of every export month."""
    return T.restated_month_totals(warehouse(spark, exports_dir))


def price_outliers(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item lines whose price is far from the median of their barcode."""
    return T.price_outliers(warehouse(spark, exports_dir))


# --- brands in item descriptions ---------------------------------------------------

def attribute_unbranded_items(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item lines without a brand record, with the brand name found in their description."""
    return D.attribute_unbranded_items(warehouse(spark, exports_dir))


def barcode_description_variants(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The different descriptions of each branded barcode and their item lines."""
    return D.barcode_description_variants(warehouse(spark, exports_dir))


def brand_code_drift(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Brand records whose code has gone from the recent descriptions of their barcode."""
    return D.brand_code_drift(warehouse(spark, exports_dir))


def totals_ignoring_case(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Item lines and receipts per brand name and description, whatever their case."""
    return D.totals_ignoring_case(warehouse(spark, exports_dir))


# --- learned models ----------------------------------------------------------------

def learn_brand_from_description(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Predict brands of unbranded lines; the model is saved with its accuracy."""
    return L.learn_brand_from_description(warehouse(spark, exports_dir),
                                          _out(spark, "models", "brand_from_description"))


def predict_receipt_rejection(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Risk of rejection for submitted receipts, from a logistic regression trained on accepted
    (0) and rejected (1) receipts."""
    return L.predict_receipt_rejection(warehouse(spark, exports_dir).parsed_once())


# --- streaming -------------------------------------------------------------------

def _stream_run(spark: SparkSession, exports_dir: str, table: str, name: str) -> S.StreamRun:
    """A stream over ``<exports_dir>/<table>*.parquet``; its checkpoint and
    outputs are keyed by the source, so calling again resumes that stream."""
    source = f"{exports_dir.rstrip('/')}/{table}*.parquet"
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = _out(spark, "streams", f"{name}-{key}")
    return S.StreamRun(source=source, output=f"{base}/out", checkpoint=f"{base}/checkpoint")


def stream_clean_receipts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cleaned receipt rows appended by the streaming cleaner."""
    cleaned, _ = S.stream_clean_receipts(
        spark, _stream_run(spark, exports_dir, "receipt_docs", "clean_receipts"))
    return cleaned


def stream_daily_scan_counts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Receipts, lines and late lines per scan day, kept by the export stream."""
    return S.stream_daily_scan_counts(
        spark, _stream_run(spark, exports_dir, "receipt_docs", "daily_scan_counts"))


def stream_receipt_upsert(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The receipt facts kept current by merging each batch of the stream."""
    return S.stream_receipt_upsert(
        spark, _stream_run(spark, exports_dir, "receipt_docs", "receipt_upsert"))


def stream_user_upsert(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The user dimension kept current from the stream; conflicting rows stop it."""
    return S.stream_user_upsert(
        spark, _stream_run(spark, exports_dir, "user_docs", "user_upsert"))

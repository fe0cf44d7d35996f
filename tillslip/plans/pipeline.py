"""Batch jobs: exports, quarantine, staging, the warehouse refresh and its
layout variant.

Every job takes its input and output locations as arguments.  Writes replace
whole tables (or one run-date partition), so reruns give identical results;
the warehouse refresh additionally commits its four model tables together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.functions.time import month_start
from tillslip.operators.relational import fail_on_null_key, fail_on_repeated_key, union_all
from tillslip.plans import clean as C
from tillslip.plans.current import tied_slots
from tillslip.plans.history import receipt_history
from tillslip.plans.model import (MODEL_KEYS, MODEL_TABLES, Warehouse, build_dim_brands,
                                  build_dim_users, build_fct_items, build_fct_receipts,
                                  clean_items_with_state)
from tillslip.session import scratch_path
from tillslip.sources import tables as T
from tillslip.sources.journal import LAST, Journal, stopped_run
from tillslip.sources.raw import BRANDS, EXPORT_TABLES, RECEIPTS, USERS, valid_lines

CLEAN_EXPORTS = ("receipts", "items", "brands", "users")
SOURCES = {"receipts": RECEIPTS, "items": RECEIPTS, "brands": BRANDS, "users": USERS}
STAGING_TABLES = {"receipts": "stg_receipts", "items": "stg_items",
                  "brands": "stg_brands", "users": "stg_users"}


def cleaned(wh: Warehouse, name: str) -> DataFrame:
    """The cleaned rows of one export: 'receipts', 'items', 'brands' or 'users'."""
    return {"receipts": wh.clean_receipts, "items": wh.clean_items,
            "brands": wh.clean_brands, "users": wh.clean_users}[name]


def write_cleaned(wh: Warehouse, root: str, name: str) -> None:
    """Store the cleaned rows of one export under ``root``, replacing what is there.

    Receipts and items are stored with the times that tell a receipt's current state.
    """
    rows = {"receipts": lambda: wh.clean_receipts_with_export,
            "items": lambda: clean_items_with_state(wh.receipt_lines)}.get(name, lambda: cleaned(wh, name))()
    rows.write.mode("overwrite").parquet(f"{root}/{name}")


def stored_export(stored: DataFrame, name: str) -> DataFrame:
    """The rows and columns of one cleaned export, from what ``write_cleaned`` stored."""
    rows = stored.where(F.col("item_pos").isNotNull()) if name == "items" else stored
    return rows.select(*T.CLEAN_SCHEMAS[name].names)


def write_clean_export(df: DataFrame, exports_root: str, name: str) -> dict[str, str]:
    """Write one cleaned export as CSV and as JSON Lines; returns both paths."""
    root = exports_root.rstrip("/")
    paths = {"csv": f"{root}/csv/cleaned_{name}", "json": f"{root}/json/{name}"}
    T.write_csv(df, paths["csv"])
    T.write_json_lines(df, paths["json"])
    return paths


def quarantine_rows(wh: Warehouse, exports: Sequence[str] = EXPORT_TABLES) -> DataFrame:
    """Every non-blank line of these exports that cannot be loaded, with its table and reason."""
    frames = []
    for name, parsed in ((RECEIPTS, wh.receipt_lines), (USERS, wh.user_lines),
                         (BRANDS, wh.brand_lines)):
        if name not in exports:
            continue
        bad = parsed.where(F.col("line_status").isin("unparsable", "missing_id"))
        frames.append(bad.select(F.lit(name).alias("source_table"), "exported_at", "doc",
                                 F.col("line_status").alias("reason")))
    return union_all(frames)


def write_quarantine(bad: DataFrame, path: str, run_date: dt.date | None = None) -> None:
    """Write the quarantined lines into a table partitioned by ``run_date`` and source table.

    Only partitions of that run date and of the sources at hand are replaced, so a rerun on
    the same day does not duplicate them, and earlier days and other sources are kept.
    """
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    (bad.withColumn("run_date", F.lit(day.isoformat()))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date", "source_table").parquet(path))


def load_staging(spark: SparkSession, exports_root: str, staging_root: str) -> DataFrame:
    """Replace the four staging tables from the cleaned JSON exports.

    Every table is attempted; if any failed, the job raises at the end naming
    them.  Returns table_name and record_count per staging table, counted from
    the written tables.
    """
    failed: dict[str, str] = {}
    for name, table in STAGING_TABLES.items():
        try:
            df = T.read_json_lines(spark, f"{exports_root.rstrip('/')}/json/{name}",
                                   T.CLEAN_SCHEMAS[name])
            df.write.mode("overwrite").parquet(f"{staging_root.rstrip('/')}/{table}")
        except Exception as err:  # keep loading the other tables
            failed[table] = str(err).splitlines()[0] if str(err) else type(err).__name__
    if failed:
        raise RuntimeError("staging load failed for: " + ", ".join(
            f"{t} ({msg})" for t, msg in failed.items()))
    return union_all([
        spark.read.parquet(f"{staging_root.rstrip('/')}/{table}")
        .agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
        .select(F.lit(table).alias("table_name"), "record_count")
        for table in STAGING_TABLES.values()])


def read_staging(spark: SparkSession, staging_root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{staging_root.rstrip('/')}/{table}")
            for name, table in STAGING_TABLES.items()}


def check_keys(df: DataFrame, keys: list[str], label: str) -> None:
    """Raise when a key is NULL or repeated (one aggregation job)."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.greatest(*[F.col(k).isNull() for k in keys])).alias("nulls")
        if len(keys) > 1 else F.count_if(F.col(keys[0]).isNull()).alias("nulls"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct")).first()
    if row["nulls"] or row["rows"] - row["nulls"] != row["distinct"]:
        raise RuntimeError(f"key violation in {label}: {row['nulls']} null and "
                           f"{row['rows'] - row['nulls'] - row['distinct']} repeated keys")


@dataclass
class RefreshResult:
    version: str
    model_root: str
    counts: DataFrame


def model_from_staging(staging: Mapping[str, DataFrame], receipt_lines: DataFrame,
                       receipts: DataFrame, items: DataFrame, brand_bound=None) -> dict[str, DataFrame]:
    """The four model tables from staged cleaned rows.

    Receipts need each line's export time and text to pick the current state, so the facts come
    from ``receipts`` and ``items`` as ``write_cleaned`` stored them, and from the parsed receipt
    lines where the text decides, rather than from the staged rows.
    """
    tied = T.materialize(tied_slots(receipt_lines), "tied_receipts")
    return {
        "dim_users": build_dim_users(staging["users"]),
        "fct_receipts": build_fct_receipts(receipt_lines, tied, receipts),
        "fct_items": build_fct_items(receipt_lines, tied, cleaned=items),
        "dim_brands": build_dim_brands(staging["brands"], staging["items"], brand_bound),
    }


def clean_export(wh: Warehouse, name: str, output_root: str) -> DataFrame:
    """Write one cleaned export and the quarantined lines of its source; returns its rows.

    Only that source is read, and it is parsed once.
    """
    source, parsed = (SOURCES[name],), scratch_path(wh.spark, "parsed")
    wh.write_parsed(parsed, source)
    wh = wh.read_parsed(parsed, source)
    write_clean_export(cleaned(wh, name), f"{output_root}/exports", name)
    write_quarantine(quarantine_rows(wh, source), f"{output_root}/quarantine")
    return cleaned(wh, name)


def refresh_warehouse(wh: Warehouse, output_root: str, run_date: dt.date | None = None,
                      resume: bool = False) -> RefreshResult:
    """Raw exports → cleaned exports → staging → the four model tables.

    The exports are parsed once, into ``<output_root>/parsed``, and cleaned once, into
    ``<output_root>/cleaned``, which all later steps read.  Cleaned exports and staging
    tables have a folder per run, so that other jobs that write under the same root at the same
    time cannot take them away.
    The model tables are written as a new version, key-checked, and only then
    committed together; a failed check raises before the commit, so readers
    keep the previous version.

    Finished steps are kept in a journal.  With ``resume``, the newest run goes on after its
    last finished step if it was stopped, with the exports as it had read them; otherwise a
    new run starts.
    """
    root, spark = output_root.rstrip("/"), wh.spark
    journal = Journal(spark, f"{root}/journal", stopped_run(spark, f"{root}/journal") if resume else None)
    version, model_root, parsed = journal.run, f"{root}/model", f"{root}/parsed/run={journal.run}"
    exports, staging = f"{root}/exports/run={version}", f"{root}/staging/run={version}"
    clean = f"{root}/cleaned/run={version}"
    journal.once("parse", lambda: wh.write_parsed(parsed))
    wh = wh.read_parsed(parsed)
    for name in CLEAN_EXPORTS:
        journal.once(f"clean {name}", lambda: write_cleaned(wh, clean, name))
    stored = {name: spark.read.parquet(f"{clean}/{name}") for name in CLEAN_EXPORTS}
    for name, rows in stored.items():
        journal.once(f"export {name}", lambda: write_clean_export(stored_export(rows, name), exports, name))
    journal.once("quarantine", lambda: write_quarantine(quarantine_rows(wh), f"{root}/quarantine", run_date))
    journal.once("stage", lambda: load_staging(spark, exports, staging))
    if not {f"build {name}" for name in MODEL_TABLES} <= journal.done:
        model = model_from_staging(read_staging(spark, staging), wh.receipt_lines, stored["receipts"],
                                   stored["items"], wh.brand_bound)
        for name in MODEL_TABLES:
            journal.once(f"build {name}", lambda: T.write_version(model[name], model_root, name, version))

    def check_and_commit() -> None:
        for name in MODEL_TABLES:
            check_keys(T.read_version(spark, model_root, name, version), [MODEL_KEYS[name]], name)
        check_keys(T.read_version(spark, model_root, "dim_brands", version), ["brand_id"],
                   "dim_brands.brand_id")
        T.commit_versions(spark, model_root, version)

    journal.once(LAST, check_and_commit)
    counts = union_all([
        T.read_version(spark, model_root, name, version)
        .agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
        .select(F.lit(name).alias("table_name"), "record_count")
        for name in MODEL_TABLES])
    return RefreshResult(version, model_root, counts)


def build_table(table: DataFrame, root: str, name: str) -> DataFrame:
    """Replace one model table under ``root``: write a version, check its key, commit it.

    A null or repeated key raises before the commit, so readers keep the version
    before.  Returns the committed table read back.
    """
    spark, version, home = table.sparkSession, T.new_version_id(), f"{root.rstrip('/')}/{name}"
    T.write_version(table, home, name, version)
    written = T.read_version(spark, home, name, version)
    check_keys(written, [MODEL_KEYS[name]], name)
    T.commit_versions(spark, home, version)
    return written


def load_keyed(table: DataFrame, root: str, name: str, key: str) -> DataFrame:
    """Replace a table under ``root`` whose ``key`` must be present and unique.

    The key is checked while the rows are written: they are dealt by key, so every task sees
    all rows of its keys.  The first null or repeated key fails the write, which is then never
    committed, and readers keep the version before.  Returns the table read back.
    """
    spark, version, home = table.sparkSession, T.new_version_id(), f"{root.rstrip('/')}/{name}"
    present = fail_on_null_key(table, [key], f"{name}.{key}")
    T.write_version(fail_on_repeated_key(present, [key], f"{name}.{key}"), home, name, version)
    T.commit_versions(spark, home, version)
    return T.read_version(spark, home, name, version)


def build_receipt_history(wh: Warehouse, root: str) -> DataFrame:
    """Replace the table ``fct_receipt_history`` under ``root``; returns it read back."""
    spark, version, name = wh.spark, T.new_version_id(), "fct_receipt_history"
    T.write_version(receipt_history(wh), f"{root}/{name}", name, version)
    T.commit_versions(spark, f"{root}/{name}", version)
    return T.read_version(spark, f"{root}/{name}", name, version)


def exchange_json_arrays(wh: Warehouse, root: str) -> dict[str, DataFrame]:
    """Write the cleaned tables as JSON arrays of records, and load them from these files."""
    for name in CLEAN_EXPORTS:
        T.write_json_records(cleaned(wh, name), f"{root}/{name}")
    return {name: T.read_json_records(wh.spark, f"{root}/{name}", T.CLEAN_SCHEMAS[name]) for name in CLEAN_EXPORTS}


def read_model(spark: SparkSession, model_root: str) -> dict[str, DataFrame]:
    """The newest committed version of each model table."""
    version = T.latest_version(spark, model_root)
    if version is None:
        raise FileNotFoundError(f"no committed model under {model_root}")
    return {name: T.read_version(spark, model_root, name, version) for name in MODEL_TABLES}


def with_scan_month(fct_receipts: DataFrame) -> DataFrame:
    return fct_receipts.withColumn("scan_month", month_start("date_scanned"))


def write_receipts_by_month(fct_receipts: DataFrame, path: str,
                            partitions: int | None = None) -> DataFrame:
    """Rewrite the receipt facts partitioned by scan month, clustered by user.

    Rows are range-partitioned on (scan_month, user_id, receipt_id) and sorted
    within tasks, so each month's files hold contiguous user ranges and a hot
    user's receipts still spread over several tasks.  Returns the table read
    back from ``path``.
    """
    spark = fct_receipts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (with_scan_month(fct_receipts)
                .repartitionByRange(n, "scan_month", "user_id", "receipt_id")
                .sortWithinPartitions("scan_month", "user_id", "receipt_id"))
    laid_out.write.mode("overwrite").partitionBy("scan_month").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*[c for c in fct_receipts.columns],
                       F.col("scan_month").cast("date").alias("scan_month"))


def reconcile_raw_to_model(wh: Warehouse) -> DataFrame:
    """Distinct ids and item lines in the raw export against model row counts."""
    def pair(name: str, source: DataFrame, src_expr: Column, model: DataFrame) -> DataFrame:
        s = source.agg(src_expr.cast("bigint").alias("source_count"),
                       F.lit(None).cast("bigint").alias("model_count"))
        m = model.agg(F.lit(None).cast("bigint").alias("source_count"),
                      F.count(F.lit(1)).cast("bigint").alias("model_count"))
        both = s.union(m).agg(F.max("source_count").alias("source_count"),
                              F.max("model_count").alias("model_count"))
        return both.select(
            F.lit(name).alias("check_name"), "source_count", "model_count",
            (F.col("source_count") == F.col("model_count")).alias("matches"))

    receipts = valid_lines(wh.receipt_lines)
    users = valid_lines(wh.user_lines)
    list_sizes = wh.current_receipts.select(
        F.coalesce(F.size(C.item_list(F.col("v"))), F.lit(-1)).alias("_n"))
    return union_all([
        pair("receipt ids", receipts, F.count_distinct("_id"), wh.fct_receipts),
        pair("user ids", users, F.count_distinct("_id"), wh.dim_users),
        pair("barcodes", wh.clean_brands, F.count_distinct("barcode"), wh.dim_brands),
        pair("item lines", list_sizes, F.sum(F.greatest(F.col("_n"), F.lit(0))),
             wh.fct_items),
    ])

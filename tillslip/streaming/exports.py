"""Structured Streaming jobs over export lines as they arrive.

The source is a file stream of export files (Parquet with ``exported_at``
and ``doc``); any folder or glob of such files works, and each micro-batch
takes whatever files arrived.  Every job writes through ``foreachBatch`` and
keys what it writes by the micro-batch id (the epoch):

* appends go to an ``epoch=<id>`` partition replaced as a whole, so a batch
  replayed after a restart rewrites the same partition instead of adding
  rows twice;
* merges rewrite the buckets they change as a version named after the epoch and
  commit it last, so a replayed epoch that already committed is skipped and one
  that did not is redone from the previous versions.

Together with the query checkpoint (offsets and commits), results do not
depend on batch sizes or on how often a query was stopped and restarted.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.functions.time import day_of, round_to_second, utc_midnight
from tillslip.plans import clean as C
from tillslip.plans.merge import merge_receipts, read_facts
from tillslip.plans.model import DIM_USER_COLUMNS
from tillslip.sources import tables as T
from tillslip.sources.buckets import BucketStore
from tillslip.sources.raw import parse_lines

RAW_SCHEMA = "exported_at timestamp, doc string"
BAD = ("unparsable", "missing_id")


def read_export_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Export files under ``source`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Replace the ``epoch=<id>`` partition of a Parquet table with ``df``."""
    (df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All epoch partitions of a table (empty with ``schema`` before the first)."""
    found = T.read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found.drop("epoch")


def spread(batch: DataFrame) -> DataFrame:
    """The lines of a batch dealt over the cluster, however few row groups its files have.

    A row group is read by one task, which would otherwise parse and keep all of its lines.
    """
    spark = batch.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return batch.repartition(tasks, F.xxhash64("doc"))


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its outputs."""
    source: str
    output: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    available_now: bool = True


def _run(spark: SparkSession, run: StreamRun, name: str, handler) -> None:
    stream = read_export_stream(spark, run.source, run.max_files_per_trigger)
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", f"{run.checkpoint.rstrip('/')}/{name}"))
    writer = writer.trigger(availableNow=True) if run.available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if run.available_now:
        query.awaitTermination()


# --- cleaning -------------------------------------------------------------------

CLEAN_RECEIPT_SCHEMA = ", ".join(
    [f"`{f.name}` {f.dataType.simpleString()}" for f in T.CLEAN_SCHEMAS["receipts"].fields])
QUARANTINE_SCHEMA = "source_table string, exported_at timestamp, doc string, reason string"


def stream_clean_receipts(spark: SparkSession, run: StreamRun) -> tuple[DataFrame, DataFrame]:
    """Clean receipt lines as they arrive; returns (cleaned rows, quarantine)."""
    out = run.output.rstrip("/")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_lines(spread(batch)).persist()
        try:
            write_epoch(C.clean_receipts(parsed), f"{out}/clean_receipts", epoch_id)
            bad = parsed.where(F.col("line_status").isin(*BAD)).select(
                F.lit("receipt_docs").alias("source_table"), "exported_at", "doc",
                F.col("line_status").alias("reason"))
            write_epoch(bad, f"{out}/quarantine", epoch_id)
        finally:
            parsed.unpersist()

    _run(spark, run, "clean_receipts", handle)
    return (read_epochs(spark, f"{out}/clean_receipts", CLEAN_RECEIPT_SCHEMA),
            read_epochs(spark, f"{out}/quarantine", QUARANTINE_SCHEMA))


# --- daily scan counts -------------------------------------------------------------

LATE_AFTER = dt.timedelta(days=3)
DAILY_PARTIAL_SCHEMA = "scan_day date, _id string, lines bigint, late_lines bigint"
DAILY_COUNT_SCHEMA = "scan_day date, receipts bigint, lines bigint, late_lines bigint"
#: More buckets than batches usually have scan days.
DAY_BUCKETS = 64


def stream_daily_scan_counts(spark: SparkSession, run: StreamRun,
                             late_after: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Distinct receipts, lines and late lines per scan day, over all lines seen.

    The counts are current after every batch: a batch adds its lines to the stored counts per
    scan day and receipt, and writes the buckets of its days again, with their totals.  A
    receipt seen in several batches counts once, and nothing is dropped for lateness.
    """
    store = BucketStore(spark, f"{run.output.rstrip('/')}/daily_counts", DAY_BUCKETS)
    late_micros = int(late_after.total_seconds() * 1_000_000)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        version = epoch_version(epoch_id)
        if store.has(version):
            return
        cleaned = C.clean_receipts(parse_lines(batch), keep=("exported_at",)).where(
            F.col("dateScanned").isNotNull())
        day = day_of("dateScanned")
        day_end = utc_midnight(F.date_add(day, 1))
        late = (F.unix_micros("exported_at") - F.unix_micros(day_end)) > F.lit(late_micros)
        new = T.materialize(cleaned.groupBy(day.alias("scan_day"), "_id").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines")), "scanned")
        changed = sorted(r[0] for r in new.select(store.bucket("scan_day")).distinct().collect())
        written = {}
        if changed:
            merged = store.read("scanned", DAILY_PARTIAL_SCHEMA, changed).unionByName(new).groupBy(
                "scan_day", "_id").agg(F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))
            scanned = store.write("scanned", merged, "scan_day", version)
            written = {"scanned": scanned, "counts": store.write(
                "counts", daily_scan_counts(scanned), "scan_day", version)}
        store.commit(version, written, changed, {"epoch": str(epoch_id)})

    _run(spark, run, "daily_scan_counts", handle)
    return read_daily_scan_counts(spark, run)


def read_daily_scan_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The counts as of the newest batch; can be read while the stream runs."""
    store = BucketStore(spark, f"{run.output.rstrip('/')}/daily_counts", DAY_BUCKETS)
    return store.read("counts", DAILY_COUNT_SCHEMA)


def epoch_version(epoch_id: int) -> str:
    return f"e{epoch_id:015d}"


def daily_scan_counts(scanned: DataFrame) -> DataFrame:
    """Per scan day: distinct receipts, lines and late lines, from one row per day and receipt."""
    return scanned.groupBy("scan_day").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))


# --- receipt upsert ----------------------------------------------------------------

def stream_receipt_upsert(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Keep fct_receipts and fct_items current; returns the final fct_receipts.

    Each batch is merged into the stored facts as a version named after the epoch: a later
    state wins, older or repeated lines change nothing, and only buckets with a change are
    written again.  Bad lines go to the quarantine.
    """
    out = run.output.rstrip("/")
    store = BucketStore(spark, f"{out}/model")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_lines(spread(batch)).persist()
        try:
            bad = parsed.where(F.col("line_status").isin(*BAD)).select(
                F.lit("receipt_docs").alias("source_table"), "exported_at", "doc",
                F.col("line_status").alias("reason"))
            write_epoch(bad, f"{out}/quarantine", epoch_id)
            merge_receipts(store, parsed, epoch_version(epoch_id), {"epoch": str(epoch_id)})
        finally:
            parsed.unpersist()

    _run(spark, run, "receipt_upsert", handle)
    return read_facts(store)["fct_receipts"]


# --- user upsert ---------------------------------------------------------------------

DIM_USER_SCHEMA = ("user_id string, created_date timestamp, last_login timestamp, "
                   "state string, role string, active boolean")


def _same_row(a: str, b: str) -> F.Column:
    """Rows ``a`` and ``b`` agree on every non-key column (NULLs equal)."""
    cols = [c for c in DIM_USER_COLUMNS if c != "user_id"]
    return functools.reduce(operator.and_, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
                                            for c in cols])


def stream_user_upsert(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Keep dim_users current; a user id arriving with a different row stops
    the query with a key violation before that batch writes anything."""
    out = run.output.rstrip("/")
    table = f"{out}/dim_users"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        cleaned = C.clean_users(parse_lines(batch))
        rows = cleaned.select(
            F.col("_id").alias("user_id"), round_to_second("createdDate").alias("created_date"),
            round_to_second("lastLogin").alias("last_login"), "state", "role", "active"
        ).distinct().persist()
        try:
            repeated = rows.groupBy("user_id").count().where(F.col("count") > 1).limit(5)
            if _exists(spark, table):
                # Rows of earlier epochs only: a replayed epoch is checked and
                # written again exactly as the first time.
                stored = spark.read.parquet(table).where(F.col("epoch") != epoch_id).drop("epoch")
            else:
                stored = spark.createDataFrame([], DIM_USER_SCHEMA)
            clashes = (rows.alias("n").join(stored.alias("s"), "user_id")
                       .where(~_same_row("n", "s")).select("user_id").limit(5))
            bad_ids = [r["user_id"] for r in repeated.select("user_id").union(clashes).collect()]
            if bad_ids:
                raise RuntimeError(f"key violation in dim_users.user_id: {sorted(set(bad_ids))}")
            new_rows = rows.join(stored.select("user_id"), "user_id", "left_anti")
            write_epoch(new_rows, table, epoch_id)
        finally:
            rows.unpersist()

    _run(spark, run, "user_upsert", handle)
    return read_epochs(spark, table, DIM_USER_SCHEMA).select(*DIM_USER_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    return T.read_if_present(spark, path, "epoch long") is not None

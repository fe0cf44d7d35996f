"""Streaming jobs: arrival in several files, a stop and restart in between,
and the same results as the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import normalized, rows
from tillslip.plans.model import Warehouse
from tillslip.streaming import exports as S


def split_export(spark, exports_dir, table, landing, parts):
    """Write the export into ``parts`` files ordered by export time; returns
    their paths (not yet in the landing folder)."""
    df = spark.read.parquet(f"{exports_dir}/{table}.parquet").select(
        F.col("exported_at").cast("timestamp").alias("exported_at"), "doc")
    data = df.orderBy("exported_at", "doc").toPandas()
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    size = -(-len(data) // parts)
    for k in range(parts):
        chunk = data.iloc[k * size:(k + 1) * size]
        path = os.path.join(staged, f"{table}-{k:03d}.parquet")
        table_ = pa.Table.from_pandas(chunk, preserve_index=False).cast(pa.schema(
            [("exported_at", pa.timestamp("us", tz="UTC")), ("doc", pa.string())]))
        pq.write_table(table_, path)
        paths.append(path)
    return paths


def arrive(paths, landing):
    for path in paths:
        os.link(path, os.path.join(landing, os.path.basename(path)))


@pytest.fixture(scope="module")
def exports_dir(data_dir):
    return os.path.join(data_dir, "odd")


def new_run(table):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    return landing, S.StreamRun(source=landing, output=f"{base}/out",
                                checkpoint=f"{base}/checkpoint", max_files_per_trigger=1)


def test_stream_clean_and_upsert_match_batch(spark, exports_dir):
    wh = Warehouse.from_exports(spark, exports_dir)
    landing, run = new_run("receipt_docs")
    files = split_export(spark, exports_dir, "receipt_docs", landing, 4)
    arrive(files[:2], landing)
    S.stream_clean_receipts(spark, run)
    S.stream_receipt_upsert(spark, run)
    arrive(files[2:], landing)
    cleaned, bad = S.stream_clean_receipts(spark, run)
    upserted = S.stream_receipt_upsert(spark, run)
    assert normalized(rows(cleaned)) == normalized(rows(wh.clean_receipts))
    expected_bad = wh.receipt_lines.where(F.col("line_status").isin(*S.BAD)).select("doc")
    assert sorted(rows(bad.select("doc"))) == sorted(rows(expected_bad))
    assert normalized(rows(upserted)) == normalized(rows(wh.fct_receipts))
    # A third run with nothing new changes nothing.
    again, _ = S.stream_clean_receipts(spark, run)
    assert again.count() == wh.clean_receipts.count()


def test_stream_daily_counts_match_batch(spark, exports_dir):
    wh = Warehouse.from_exports(spark, exports_dir)
    landing, run = new_run("receipt_docs")
    files = split_export(spark, exports_dir, "receipt_docs", landing, 3)
    arrive(files[:1], landing)
    S.stream_daily_scan_counts(spark, run)
    arrive(files[1:], landing)
    got = S.stream_daily_scan_counts(spark, run)
    lines = wh.clean_receipts_with_export.where(F.col("dateScanned").isNotNull())
    day = F.col("dateScanned").cast("date")
    late = F.col("exported_at") > F.date_add(day, 4).cast("timestamp")
    want = lines.groupBy(day.alias("scan_day")).agg(
        F.count_distinct("_id").alias("receipts"), F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"))
    assert normalized(rows(got)) == normalized(rows(want))


def test_stream_user_upsert_and_key_violation(spark, exports_dir):
    wh = Warehouse.from_exports(spark, exports_dir)
    landing, run = new_run("user_docs")
    files = split_export(spark, exports_dir, "user_docs", landing, 3)
    arrive(files, landing)
    got = S.stream_user_upsert(spark, run)
    assert normalized(rows(got)) == normalized(rows(wh.dim_users))
    # A made-up line for an existing user with a different state: the query
    # must stop with a key violation and leave the table as it was.
    some_id = rows(wh.dim_users.select("user_id").orderBy("user_id").limit(1))[0][0]
    conflicting = '{"_id":{"$oid":"%s"},"state":"ZZ","createdDate":{"$date":0}}' % some_id
    path = os.path.join(landing, "user_docs-999.parquet")
    pq.write_table(pa.table({"exported_at": pa.array([0], pa.timestamp("us", tz="UTC")),
                             "doc": [conflicting]}), path)
    with pytest.raises(Exception, match="key violation"):
        S.stream_user_upsert(spark, run)
    after = S.read_epochs(spark, f"{run.output}/dim_users", S.DIM_USER_SCHEMA)
    assert normalized(rows(after.select(*got.columns))) == normalized(rows(got))


@pytest.mark.parametrize("job", ["stream_clean_receipts", "stream_receipt_upsert"])
def test_the_lines_of_one_file_are_parsed_by_several_tasks(spark, tmp_path, monkeypatch, job):
    lines = spark.range(500).selectExpr("timestamp'2024-01-01' AS exported_at", "concat('{broken ', id) AS doc")
    lines.coalesce(1).write.parquet(f"{tmp_path}/landing")
    parse, tasks = S.parse_lines, []

    def counted(batch):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())
        return parse(batch)

    monkeypatch.setattr(S, "parse_lines", counted)
    getattr(S, job)(spark, S.StreamRun(f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    assert tasks and min(tasks) > 4

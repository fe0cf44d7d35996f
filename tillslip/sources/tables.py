"""Writing exports and tables.

* Cleaned exports: CSV with header and JSON Lines (ISO times, explicit nulls),
  both overwritten whole.  JSON Lines rather than one JSON array, so the files
  split across tasks when read back.
* Declared schemas for reading the cleaned exports back: no re-inference, so
  digit-only barcodes stay strings.
* Versioned model tables: every refresh writes a new version of each table
  under ``<root>/<table>/version=<id>`` and then appends one row to the commit
  log ``<root>/_commits``.  Readers take the newest committed version, so the
  tables change together, and a run that fails before its commit leaves the
  previous version in place.
* JDBC publishing in batches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, StringType, StructField,
                               StructType, TimestampType)

_DEC = DecimalType(38, 10)


def _schema(fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CLEAN_SCHEMAS: Mapping[str, StructType] = {
    "receipts": _schema([("_id", StringType())]
                        + [(c, TimestampType()) for c in (
                            "createDate", "dateScanned", "finishedDate", "modifyDate",
                            "pointsAwardedDate", "purchaseDate")]
                        + [(c, _DEC) for c in ("bonusPointsEarned", "pointsEarned",
                                               "purchasedItemCount", "totalSpent")]
                        + [(c, StringType()) for c in ("rewardsReceiptStatus", "userId",
                                                       "bonusPointsEarnedReason")]),
    "items": _schema([("receipt_id", StringType()), ("item_pos", IntegerType()),
                      ("barcode", StringType()), ("description", StringType())]
                     + [(c, _DEC) for c in ("finalPrice", "itemPrice", "quantityPurchased")]
                     + [("partnerItemId", StringType())]),
    "brands": _schema([(c, StringType()) for c in ("_id", "barcode", "brandCode", "category",
                                                   "categoryCode", "cpg_id", "cpg_ref")]
                      + [("topBrand", BooleanType()), ("name", StringType())]),
    "users": _schema([("_id", StringType()), ("createdDate", TimestampType()),
                      ("lastLogin", TimestampType()), ("state", StringType()),
                      ("role", StringType()), ("active", BooleanType())]),
}

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, replacing whatever was at ``path``."""
    df.write.mode("overwrite").option("header", True).option(
        "timestampFormat", ISO_MILLIS).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines with ISO times and explicit nulls, replacing ``path``."""
    (df.write.mode("overwrite").option("ignoreNullFields", False)
     .option("timestampFormat", ISO_MILLIS).json(path))


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with a declared schema (no type inference)."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampFormat", ISO_MILLIS).json(path))


def write_json_records(df: DataFrame, path: str) -> None:
    """Files that each hold one JSON array with a record per row, replacing ``path``.

    Every task writes its rows as one file, record after record.
    """
    def as_array(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"value": ["["]})
        first = True
        for records in (batch["value"] for batch in batches if len(batch)):
            lines = "," + records
            if first:
                lines.iloc[0] = records.iloc[0]
                first = False
            yield pd.DataFrame({"value": lines})
        yield pd.DataFrame({"value": ["]"]})

    options = {"ignoreNullFields": "false", "timestampFormat": ISO_MILLIS, "timeZone": "UTC"}
    df.select(F.to_json(F.struct("*"), options).alias("value")).mapInPandas(
        as_array, "value string").write.mode("overwrite").text(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of files that each hold one JSON array of flat records.

    A file that holds anything else fails the read with its name.  An array cannot be split,
    so each file is one task; prefer JSON Lines for large exports.
    """
    text = spark.read.text(path).where(F.trim("value") != "").select(
        F.left(F.trim("value"), F.lit(1)).alias("start"), F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    other = text.groupBy("file").agg(F.min_by("start", "place").alias("start")).where("start != '['").first()
    if other:
        raise ValueError(f"{other['file']} holds no JSON array of objects")
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
            .option("timestampFormat", ISO_MILLIS).option("timeZone", "UTC").json(path))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into a fresh folder under the session's
    shared checkpoint directory and return the table read back.

    This cuts the lineage like ``checkpoint()`` but computes the input once
    (a reliable checkpoint recomputes it for the write), and the written
    files give the planner real sizes for join decisions.
    """
    from tillslip.session import scratch_path
    path = scratch_path(df.sparkSession, name)
    df.write.mode("error").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such folder.

    Any other failure to read is raised: taking it for a missing table would let
    a job start over and replace what is stored.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_version_id() -> str:
    """A sortable, unique version id (UTC time plus a random suffix)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v{stamp}{uuid.uuid4().hex[:6]}"


def write_version(df: DataFrame, root: str, table: str, version: str) -> str:
    """Write one table version; returns its path."""
    path = f"{root.rstrip('/')}/{table}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def commit_versions(spark: SparkSession, root: str, version: str,
                    info: Mapping[str, str] | None = None) -> None:
    """Append the commit record that makes ``version`` current."""
    row = {"version": version, "committed_at": dt.datetime.now(dt.timezone.utc)
           .replace(tzinfo=None), **(info or {})}
    schema = ", ".join(["version string", "committed_at timestamp"]
                       + [f"`{k}` string" for k in (info or {})])
    spark.createDataFrame([row], schema).write.mode("append").parquet(
        f"{root.rstrip('/')}/_commits")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None."""
    commits = read_if_present(spark, f"{root.rstrip('/')}/_commits", "version string")
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_version(spark: SparkSession, root: str, table: str, version: str) -> DataFrame:
    """One committed table version."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}/version={version}")


def publish_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                 batch_size: int = 1000) -> None:
    """Replace a table in a relational database over JDBC, ``batch_size`` rows
    per insert batch; one connection per task."""
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))

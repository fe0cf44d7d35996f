"""Tables stored in buckets, of which a change rewrites only those it touches.

Rows are dealt into a fixed number of buckets by a hash of their key.  A change writes the
new content of its buckets under a version of its own, ``<root>/<table>/version=<v>/bucket=<b>``,
and then appends one row to the log ``<root>/_changes``, which makes all of it current at once.
The log tells for each bucket which version holds it, so readers open exactly the current
files, and a change that fails before its last step leaves everything as it was.

Files of replaced versions stay, for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillslip.sources.tables import read_if_present

#: Choose so many that a bucket holds about a gigabyte when the table is full-grown.
BUCKETS = 64
LOG = ("version string, changed_at timestamp, buckets int, info map<string, string>, "
       "changed array<struct<table: string, bucket: int, filled: boolean>>")


class BucketStore:
    """The tables under one folder.  The number of buckets is fixed by the first change."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self._asked = spark, root.rstrip("/"), buckets

    def log(self) -> DataFrame:
        """One row per change, oldest versions first by name."""
        found = read_if_present(self.spark, f"{self.root}/_changes", LOG)
        return self.spark.createDataFrame([], LOG) if found is None else found

    @cached_property
    def buckets(self) -> int:
        first = self.log().select("buckets").first()
        return first[0] if first else self._asked

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def has(self, version: str) -> bool:
        return bool(self.log().where(F.col("version") == version).take(1))

    def current(self) -> list[Row]:
        """(table, bucket, version, filled) of every bucket: as many rows as there are buckets."""
        held = F.max_by(F.struct("version", "change.filled"), "version")
        return self.log().select("version", F.explode("changed").alias("change")).groupBy(
            "change.table", "change.bucket").agg(held.alias("held")).select("table", "bucket", "held.*").collect()

    def holds(self, table: str, buckets: Iterable[int]) -> bool:
        """Whether any of these buckets has rows of the table."""
        wanted = set(buckets)
        return any(row.table == table and row.filled and row.bucket in wanted for row in self.current())

    def read(self, table: str, schema: str | StructType, buckets: Iterable[int] | None = None) -> DataFrame:
        """Current rows of a table, or of some of its buckets."""
        wanted = None if buckets is None else set(buckets)
        home = f"{self.root}/{table}"
        paths = [f"{home}/version={row.version}/bucket={row.bucket}" for row in self.current()
                 if row.table == table and row.filled and (wanted is None or row.bucket in wanted)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", home).parquet(*paths).drop("version", "bucket")

    def write(self, table: str, rows: DataFrame, key: str, version: str) -> DataFrame:
        """Writes new content of some buckets, not yet current; returns it read back."""
        path = f"{self.root}/{table}/version={version}"
        rows.withColumn("bucket", self.bucket(key)).repartition("bucket").write.mode("overwrite").option(
            "compression", "zstd").partitionBy("bucket").parquet(path)
        schema = StructType([*rows.schema.fields, StructField("bucket", IntegerType())])
        return self.spark.read.schema(schema).parquet(path)

    def commit(self, version: str, written: Mapping[str, DataFrame], changed: Iterable[int],
               info: Mapping[str, str] | None = None) -> None:
        """Makes the ``changed`` buckets of the written tables current, all at once."""
        files = []
        for table, rows in written.items():
            filled = {row.bucket for row in rows.select("bucket").distinct().collect()}
            files += [(table, bucket, bucket in filled) for bucket in changed]
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(version, now, self.buckets, dict(info or {}), files)], LOG).coalesce(
            1).write.mode("append").parquet(f"{self.root}/_changes")

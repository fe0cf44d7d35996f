"""Test helpers: collect DataFrames into comparable Python values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def as_micros(df: DataFrame) -> DataFrame:
    """Timestamps as epoch microseconds, so results do not depend on the
    Python process's time zone."""
    def col(name):
        return F.col("`" + name.replace("`", "``") + "`")
    return df.select(*[F.unix_micros(col(f.name)).alias(f.name)
                       if isinstance(f.dataType, TimestampType) else col(f.name)
                       for f in df.schema.fields])


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in as_micros(df).collect()]


def norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value.normalize()
    return value


def normalized(records) -> list[tuple]:
    """Sort tuples with None-safe ordering and normalised decimals."""
    out = [tuple(norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def cleaned_brands(wh) -> list[dict]:
    df = wh.clean_brands
    return [dict(zip(df.columns, r)) for r in rows(df)]


def load_lines(spark, exports_dir: str, table: str) -> list[dict]:
    """The export's rows as dicts with exported_at as epoch micros."""
    df = spark.read.parquet(f"{exports_dir}/{table}.parquet").select(
        F.unix_micros(F.col("exported_at").cast("timestamp")).alias("exported_at"), "doc")
    return [r.asDict() for r in df.collect()]

"""Reading raw export lines and classifying them.

An export is a stream of lines, each normally one JSON object in extended JSON
(``{"$oid": ...}`` ids, ``{"$date": <ms>}`` times).  Exports arrive either as
Parquet tables with columns ``exported_at`` and ``doc`` or as JSON Lines text
files; both are read into the same two-column shape.

``parse_lines`` parses each line exactly once into a VARIANT and classifies it:

* ``blank``       -- empty or white space only; skipped everywhere;
* ``unparsable``  -- not exactly one JSON object (broken, truncated, an array,
  a scalar, or trailing content after the object);
* ``missing_id``  -- a JSON object without a string at ``_id.$oid``;
* ``valid``       -- everything else; the cleaning jobs use only these.

The single-object test parses ``[<line>,0]``: a lone object yields exactly two
elements, the object and the sentinel ``0``; trailing content either breaks the
parse or adds elements.  The whole test is one JVM-side parse per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.functions.json import field, json_kind

RECEIPTS = "receipt_docs"
USERS = "user_docs"
BRANDS = "brand_docs"
#: The slice of the receipt export that follows ``RECEIPTS``.
NEW_RECEIPTS = "receipt_batch_docs"
EXPORT_TABLES = (RECEIPTS, USERS, BRANDS)

VALID = "valid"
BLANK = "blank"
UNPARSABLE = "unparsable"
MISSING_ID = "missing_id"


def read_export_table(spark: SparkSession, exports_dir: str, name: str,
                      spread: bool = False) -> DataFrame:
    """One export stream stored as Parquet ``<exports_dir>/<name>.parquet``.

    With ``spread``, a source with few input splits is spread over the cluster
    before parsing (see ``spread_when_few_splits``).
    """
    lines = (spark.read.parquet(f"{exports_dir.rstrip('/')}/{name}.parquet")
             .select(F.col("exported_at").cast("timestamp").alias("exported_at"),
                     F.col("doc").cast("string").alias("doc")))
    return spread_when_few_splits(lines) if spread else lines


def spread_when_few_splits(lines: DataFrame) -> DataFrame:
    """Hash-spread the lines over the cluster when the source has fewer input
    splits than the session's default parallelism.

    JSON parsing is the CPU-heavy step; an export stored as one large row
    group would otherwise be parsed by a single task.  Large exports arrive in
    many splits and pass through untouched (no extra shuffle).  Spreading by a
    hash of the line keeps the placement deterministic under task retries.
    """
    spark = lines.sparkSession
    target = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= target:
        return lines
    return lines.repartition(target, F.xxhash64("doc"))


def read_jsonl_export(spark: SparkSession, path: str) -> DataFrame:
    """An export stored as JSON Lines text files (one document per line).

    Lines are kept as text, not parsed by the reader, so that bad lines can be
    quarantined instead of failing the read; the file's modification time
    stands in for the export time.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_modification_time").alias("exported_at"),
                    F.col("value").alias("doc")))


def _line_status(doc: Column, wrapped: Column) -> Column:
    blank = F.regexp_like(F.coalesce(doc, F.lit("")), F.lit(r"(?U)^\s*$"))
    single_object = (F.regexp_like(doc, F.lit(r"^\s*\{"))
                     & (json_kind(field(wrapped, "$[1]")) == "number")
                     & (F.try_variant_get(wrapped, "$[1]", "int") == 0)
                     & field(wrapped, "$[2]").isNull())
    # A line that closes the list around it would parse with anything after that.
    # Such lines must also parse inside an object, which they cannot close as well.
    closes = F.regexp_like(doc, F.lit(r"\}\s*,\s*0\s*\]"))
    inside = F.try_parse_json(F.concat(F.lit('{"line":'), doc, F.lit(',"end":0}')))
    single_object = single_object & (~closes | json_kind(field(inside, "$.end")).isNotNull())
    oid_kind = json_kind(field(wrapped, "$[0]._id.$oid"))
    return (F.when(blank, F.lit(BLANK))
            .when(wrapped.isNull() | ~F.coalesce(single_object, F.lit(False)),
                  F.lit(UNPARSABLE))
            .when(F.coalesce(oid_kind, F.lit("")) != "string", F.lit(MISSING_ID))
            .otherwise(F.lit(VALID)))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add ``line_status``, the parsed object ``v`` and its ``_id`` to export lines.

    Input columns ``exported_at`` and ``doc`` pass through unchanged.  ``v`` and
    ``_id`` are NULL unless the line is valid.

    The parse is produced by a one-row generator: filters on the status (or on
    anything derived from the parse) then stay above it, instead of being pushed
    below it with the parse copied into the filter, so each line is parsed once.
    """
    parse = F.try_parse_json(F.concat(F.lit("["), F.col("doc"), F.lit(",0]")))
    wrapped = raw.select("*", F.inline(F.array(F.struct(parse.alias("_w")))))
    status = _line_status(F.col("doc"), F.col("_w"))
    classified = wrapped.select("*", status.alias("line_status"))
    is_valid = F.col("line_status") == VALID
    return classified.select(
        *[c for c in raw.columns],
        "line_status",
        F.when(is_valid, field(F.col("_w"), "$[0]")).alias("v"),
        F.when(is_valid, F.try_variant_get(F.col("_w"), "$[0]._id.$oid", "string")).alias("_id"),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Only the valid lines of a ``parse_lines`` result."""
    return parsed.where(F.col("line_status") == VALID)

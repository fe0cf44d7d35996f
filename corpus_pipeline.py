"""Raw documents to training tokens, one stage after the other.

Each stage takes the documents that the one before kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.llm import bpe, leaks, near_duplicates, personal_data, quality
from tillslip.llm.common import new_name, read_table
from tillslip.session import scratch_path

#: Documents with a lower chance of being good are dropped.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    score = new_name(docs, "score")
    scored = quality.with_quality(docs, model, score)
    return scored.where(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    return leaks.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts the characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds token ids and their number to each document."""
    return bpe.encode_texts(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("personal_data", mask_people),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over a folder's documents; returns the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Each corpus operator applied to a whole folder, as (spark, folder) -> rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.llm import (alignment, bpe, fingerprints, leaks, main_text, manifest, near_duplicates,
                          personal_data, quality, repeats, secret_scan, sharding, toxicity)
from tillslip.llm.common import digest, read_table
from tillslip.llm.spans import listed, of_kind
from tillslip.llm.training import held_out


def shuffle_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen training shards whose row counts differ by one at most."""
    shards = sharding.shuffled_shards(read_table(spark, folder, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text's tokens and of the text read back."""
    docs = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"),
                            read_back=True)
    return docs.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       digest(F.col("decoded")).alias("decoded_sha256"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being worth training on."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality.with_quality(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of holding abuse."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _span_counts(spans: str, kinds: tuple[str, ...]) -> list:
    """One count per kind, the digest of the spans of these kinds, and all spans."""
    found = F.col(spans)
    return [*(F.size(of_kind(found, k)).cast("long").alias(f"n_{k}") for k in kinds),
            digest(listed(of_kind(found, *kinds))).alias("base_sha256"), listed(found).alias("spans")]


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds addresses, card numbers and other personal data."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_span_counts("personal_data", ("email", "ip", "card", "phone")))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials or strings that look like them."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_span_counts("secrets", ("assign", "access", "hex")))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they contain."""
    return leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or over others."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that several documents share."""
    return repeats.repeated_passages(read_table(spark, folder, "documents"))


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents by source, and whether each document still fits it.

    Half of the documents are checked after a change that loses their line feeds.
    """
    docs = read_table(spark, folder, "documents")
    whole = ("doc_id", "source", "lang", "n_chars")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0,
                     F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", manifest.row_hash(*map(F.col, whole), F.col("text")).alias("leaf"),
                       manifest.row_hash(*map(F.col, whole), changed).alias("now"))
    proven = manifest.manifest(rows, "source", "doc_id", "leaf").withColumn(
        "folded_root", manifest.folded(F.col("now"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.siblings_hash(F.col("path")).alias(
        "proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model correspond."""
    return alignment.align_tokens(read_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = main_text.with_main_text(pages, main_text.fit_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

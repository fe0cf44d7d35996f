"""Benchmark items that occur inside training documents.

Items are partitioned by their number of five-word shingles, and each keeps its smallest
shingle hashes: so many that a document holding ``LEAST_CONTAINED`` of the item's shingles
cannot miss all of them.  A document is a candidate for an item if it holds one of these
hashes.  Candidates are then compared exactly, by the share of the item's shingles that the
document contains.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.common import checkpointed, let, new_name, text_of

WORDS_IN_SHINGLE = 5
#: Share of an item's shingles that a document must hold, in hundredths.
LEAST_CONTAINED = 80
#: Tables of up to this many rows of a few numbers are sent to every task.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, shorter: Iterable[int] = ()) -> Column:
    """Hashes of every five words in a row; of all words if there are fewer.

    ``shorter`` adds those of every run of fewer words, of each of these lengths.
    """
    none = F.expr("cast(array() as array<bigint>)")

    def short_runs(w: Column, size: int) -> Column:
        return F.when(F.size(w) > size, F.transform(F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(
            F.array_join(F.slice(w, i, size), " ")))).otherwise(none)

    def runs(w: Column) -> Column:
        last = F.size(w) - WORDS_IN_SHINGLE
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
            *(F.get(w, i + k) for k in range(WORDS_IN_SHINGLE))))).when(
            F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(none)
    return let(words(text), lambda w: F.concat(runs(w), *(short_runs(w, size) for size in shorter)))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def signatures(items: DataFrame) -> DataFrame:
    """(item_id, hash): the smallest hashes of each item, by the size of its partition."""
    size = F.size("item_shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2(size.cast("double"))) + 1) - 1
    kept = largest - F.ceil(largest * LEAST_CONTAINED / 100) + 1
    return items.where(size > 0).select("item_id", F.explode(F.slice(
        F.array_sort("item_shingles"), F.lit(1), kept.cast("int"))).alias("hash"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, contained) for each document that contains a benchmark item.

    ``contained`` is the share of the item's shingles in the document.  Items of fewer than
    five words are contained where their words stand in a row.  Null and empty texts
    contain nothing; documents without an id are left out; pairs are returned once, with
    the largest share if an id repeats.
    """
    items = checkpointed(benchmark.select(
        "item_id", F.array_distinct(shingles(text_of())).alias("item_shingles")))
    keys = checkpointed(signatures(items))
    # Four lengths at most.
    length = F.size(words(text_of()))
    shorter = sorted(r[0] for r in benchmark.select(length.alias("n")).where(
        (F.col("n") > 0) & (F.col("n") < WORDS_IN_SHINGLE)).distinct().collect())
    own = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", shingles(text_of(), shorter).alias("found"))
    pairs = checkpointed(own.select("doc_id", F.explode("found").alias("hash")).join(
        _small(keys, keys.count()), "hash").select("doc_id", "item_id").distinct())
    n_pairs = pairs.count()
    open_docs = own.join(_small(pairs.select("doc_id").distinct(), n_pairs), "doc_id", "left_semi")
    opened = open_docs.join(_small(pairs, n_pairs), "doc_id").join(
        _small(items, keys.count()), ["item_id"])
    contained = F.size(F.array_intersect("found", "item_shingles")) / F.size("item_shingles")
    return opened.select("doc_id", "item_id", contained.alias("contained")).where(
        F.col("contained") * 100 >= LEAST_CONTAINED).groupBy("doc_id", "item_id").agg(
        F.max("contained").alias("contained"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item.

    Texts are told apart by their hash, so ids may be null or occur with several texts.
    """
    name, key = F.xxhash64(text_of()), new_name(docs, "text_hash")
    leaks = checkpointed(find_leaks(docs.select(name.alias("doc_id"), "text"), benchmark).select(
        F.col("doc_id").alias(key)).distinct())
    return docs.withColumn(key, name).join(
        _small(leaks, leaks.count()), key, "left_anti").select(*docs.columns)

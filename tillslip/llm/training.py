"""Labelled rows for the classifiers: which may be learned from, and how many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.common import text_of

#: About how many labelled documents a classifier is fitted on at most.
TRAINING_ROWS = 100_000


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids, never learned from."""
    return F.crc32(text_of(doc_id).cast("binary")) % 4 == 2


def training_texts(docs: DataFrame, labels: DataFrame, label: str,
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label) of labelled documents outside the held-out quarter.

    Beyond ``rows`` labels an even share of them is kept, chosen by a hash of the
    id, so the labels stay small enough to be sent to every task and the texts
    need no shuffle.  Rows without a label are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                         & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = rows / max(rows, known.count())
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(spread < share).dropDuplicates(["doc_id", "label"])
    return docs.select("doc_id", text_of().alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "label")

"""Connected components of an edge list, in rounds that grow with the logarithm of the
longest chain.

Two steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond"):
every node hands the smallest node it knows to its larger neighbours, then to its smaller
ones.  Components shrink to stars around their smallest node.  Only edges and one minimum
per node are joined, so a node with many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.session import checkpoint_dir


def _kept(edges: DataFrame) -> DataFrame:
    checkpoint_dir(edges.sparkSession)
    return edges.where("a != b").distinct().checkpoint()


def _handed_on(links: DataFrame, takes: Column) -> DataFrame:
    """Links each node's chosen neighbours to the smallest node next to it, or itself."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.where(takes).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node with an edge; the label is the component's smallest node.

    ``edges`` has two columns of one type that can be ordered.
    """
    one, two = edges.columns
    edges = _kept(edges.select(F.col(one).alias("a"), F.col(two).alias("b")))
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _kept(_handed_on(both, F.col("b") > F.col("a")))
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("b"))
        edges = _kept(_handed_on(down, F.lit(True)).unionByName(least))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
    return stars.unionByName(stars.select(F.col("label").alias("node"), "label").distinct())

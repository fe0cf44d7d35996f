"""Brand record relationships: verification, barcode conflicts, families.

Brand families are connected components of brand records linked by a shared
barcode or a shared name.  They are found by label propagation on the
record-to-group bipartite graph: each group (a barcode, or a lower-cased
name) takes the smallest label of its records, each record the smallest label
of its groups, until nothing changes.  Only record-group memberships are
joined -- never all pairs of records in a group -- so a barcode or name shared
by many records costs one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillslip.operators.components import component_labels
from tillslip.plans import clean as C
from tillslip.plans.model import Warehouse, brand_code_matches, flag_confirmed

UNKNOWN = C.UNKNOWN


def brand_verification(wh: Warehouse) -> DataFrame:
    """Per distinct (brand id, barcode, brand code): whether an item with that
    barcode has the code in its upper-cased description, and how many lines."""
    brands = wh.clean_brands.select("_id", "barcode", "brandCode").distinct()
    codes = brands.select("barcode", F.upper("brandCode").alias("_code")).distinct()
    matches = brand_code_matches(codes, wh.clean_items, wh.brand_bound).withColumnRenamed(
        "_lines", "_matching")
    joined = brands.withColumn("_code", F.upper("brandCode")).join(
        matches, ["barcode", "_code"], "left")
    matching = F.coalesce(F.col("_matching"), F.lit(0)).cast("bigint")
    return joined.select(F.col("_id").alias("brand_id"), "barcode",
                         F.col("brandCode").alias("brand_code"),
                         (matching > 0).alias("is_verified"),
                         matching.alias("matching_lines"))


def barcode_conflicts(wh: Warehouse) -> DataFrame:
    """Barcodes claimed by several brand ids: candidates, confirmed candidates,
    the id the brand dimension kept, and why."""
    distinct_brands = wh.clean_brands.select(*C.CLEAN_BRAND_COLUMNS).distinct()
    flagged = flag_confirmed(distinct_brands, wh.clean_items, wh.brand_bound)
    per_barcode = flagged.groupBy("barcode").agg(
        F.count_distinct("_id").cast("bigint").alias("candidates"),
        F.count_distinct(F.when(F.col("confirmed"), F.col("_id"))).cast("bigint")
        .alias("confirmed_candidates")).where(F.col("candidates") > 1)
    chosen = wh.dim_brands.select("barcode", F.col("brand_id").alias("chosen_brand_id"))
    by_confirmation = ((F.col("confirmed_candidates") > 0)
                       & (F.col("confirmed_candidates") < F.col("candidates")))
    return per_barcode.join(chosen, "barcode").select(
        "barcode", "candidates", "confirmed_candidates", "chosen_brand_id",
        F.when(by_confirmation, F.lit("confirmed")).otherwise(F.lit("lowest_id"))
        .alias("chosen_by"))


def brand_memberships(clean_brands: DataFrame) -> DataFrame:
    """(node, group) links: a record belongs to its barcode group and to its
    lower-cased name group; 'UNKNOWN' barcodes and names link nothing."""
    rows = clean_brands.select(F.col("_id").alias("node"), "barcode", "name")
    by_barcode = rows.where(F.col("barcode") != UNKNOWN).select(
        "node", F.concat(F.lit("b:"), F.col("barcode")).alias("grp"))
    by_name = rows.where(F.col("name") != UNKNOWN).select(
        "node", F.concat(F.lit("n:"), F.lower("name")).alias("grp"))
    return by_barcode.unionByName(by_name).distinct()


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Smallest node id of each node's component in a node-group graph.

    ``nodes`` has column ``node``; ``memberships`` has ``node`` and ``grp``.  Every
    node is linked to the smallest node of its groups; chains of any length are
    followed.
    """
    smallest = memberships.groupBy("grp").agg(F.min("node").alias("first"))
    links = memberships.join(smallest, "grp").select("node", "first")
    return nodes.select("node").distinct().join(component_labels(links), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def brand_family_clusters(wh: Warehouse) -> DataFrame:
    """Per brand record: its family id (smallest id in the family) and size."""
    nodes = wh.clean_brands.select(F.col("_id").alias("node")).distinct()
    labels = connected_components(nodes, brand_memberships(wh.clean_brands))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("brand_id"), F.col("label").alias("cluster_id"), "cluster_size")

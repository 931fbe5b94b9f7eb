"""Products linked through shared named reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.graph import connected_components

# Product node text: platform, '|', item id shifted by 2^63 and zero-padded to
# 20 digits, so that text order within a platform is numeric item-id order.
OFFSET = str(2 ** 63)


def product_node():
    shifted = F.col("item_id").cast("decimal(20,0)") + F.lit(OFFSET).cast("decimal(20,0)")
    return F.concat(F.col("platform"), F.lit("|"), F.lpad(shifted.cast("string"), 20, "0"))


def node_item_id(node):
    digits = F.substring_index(node, "|", -1).cast("decimal(20,0)")
    return (digits - F.lit(OFFSET).cast("decimal(20,0)")).cast("bigint")


def eligible_reviewer(name_col: str = "reviewer_name"):
    """A named, unmasked reviewer: not null, not 'anon', no '*' in the name."""
    name = F.trim(F.col(name_col))
    return name.isNotNull() & (name != F.lit("anon")) & ~F.contains(name, F.lit("*"))


def reviewer_product_components(gated: DataFrame) -> DataFrame:
    """Per product: its component's least item id, products and reviewers.

    Reviewers are not graph nodes here: each reviewer links all of its
    products to its least product (a star), which keeps the same components
    while the edge count stays the number of (reviewer, product) pairs --
    never all pairs of a reviewer's products.
    """
    links = (gated.where(eligible_reviewer())
             .select(product_node().alias("product"), "platform",
                     F.trim("reviewer_name").alias("reviewer"))
             .distinct())
    hubs = links.groupBy("platform", "reviewer").agg(F.min("product").alias("hub"))
    star = links.join(hubs, ["platform", "reviewer"]).select(
        F.col("hub").alias("src"), F.col("product").alias("dst"))
    products = gated.select("platform", "item_id", product_node().alias("node")).distinct()
    comp = connected_components(products.select("node"), star)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_products"))
    reviewers = (hubs.join(comp.withColumnRenamed("node", "hub"), "hub")
                 .groupBy("component").agg(F.count(F.lit(1)).alias("component_reviewers")))
    out = (comp.join(products, "node").join(sizes, "component")
           .join(reviewers, "component", "left"))
    return out.select(
        "platform", "item_id", node_item_id(F.col("component")).alias("component_id"),
        "component_products",
        F.coalesce("component_reviewers", F.lit(0)).cast("long").alias("component_reviewers"))

"""Graph jobs on the purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small
from feedlake.operators import graph
from feedlake.plans.common import table


def basket_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought together in at least two orders."""
    return graph.copurchase_pairs(table(spark, tables_dir, "order_lines"), min_orders=2)


def product_copurchase_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of products in the co-purchase graph (edge weight = shared orders)."""
    pairs = graph.copurchase_pairs(table(spark, tables_dir, "order_lines"), min_orders=1)
    edges = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"),
                         F.col("n_orders").cast("double").alias("weight"))
    return graph.pagerank(edges).select(F.col("v").alias("product_id"), "rank")


def buyer_seller_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of persons and sellers linked by purchases."""
    orders = table(spark, tables_dir, "shop_orders").select("order_id", "customer_id").distinct()
    buyers = table(spark, tables_dir, "buyers").select("customer_id", "customer_unique_id")
    lines = table(spark, tables_dir, "order_lines").select("order_id", "seller_id").distinct()
    edges = (lines.join(orders, "order_id")
             .join(broadcast_if_small(buyers), "customer_id")
             .select(F.col("customer_unique_id").alias("left"), F.col("seller_id").alias("right")))
    comps = graph.min_label_components(edges)
    return comps.select(
        F.when(F.col("side") == "left", "person").otherwise("seller").alias("vertex_type"),
        F.col("id").alias("vertex_id"), F.col("label").alias("component_seller_id"))

"""Approximate reports and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import approx
from feedlake.plans.common import table


def approx_distinct_buyers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct persons buying per day."""
    return approx.distinct_buyers_daily(table(spark, tables_dir, "shop_orders"),
                                        table(spark, tables_dir, "buyers"))


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item price per category."""
    return approx.price_quantiles_by_category(table(spark, tables_dir, "order_lines"),
                                              table(spark, tables_dir, "products"))


def approx_delivery_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per buyer state."""
    return approx.delivery_time_percentiles(table(spark, tables_dir, "shop_orders"),
                                            table(spark, tables_dir, "buyers"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products carrying at least 0.1% of all order lines."""
    return approx.heavy_hitters(table(spark, tables_dir, "order_lines"))


def stratified_order_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A 1% sample of orders from every buyer state, reproducible by seed."""
    return approx.stratified_sample(table(spark, tables_dir, "shop_orders"),
                                    table(spark, tables_dir, "buyers"), seed=seed)

"""Learned jobs: review and delivery predictions, customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import learn, sales
from feedlake.plans.common import table


def _t(spark, tables_dir, *names):
    return [table(spark, tables_dir, n) for n in names]


def low_review_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict from order facts whether a held-out order's review will be low."""
    return learn.low_review_scores(*_t(spark, tables_dir, "shop_orders", "order_lines", "reviews",
                                       "buyers", "products", "sellers"))


def delivery_days_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict at purchase time how many days a held-out order takes to arrive."""
    return learn.delivery_days_predictions(*_t(spark, tables_dir, "shop_orders", "order_lines", "buyers",
                                               "sellers", "products", "geolocation"))


def review_text_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify held-out review comments as low or not from their text alone."""
    return learn.low_review_text_scores(*_t(spark, tables_dir, "reviews"))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment persons into four groups by recency, frequency and monetary value."""
    rfm = sales.customer_rfm(*_t(spark, tables_dir, "shop_orders", "buyers", "order_lines"))
    return learn.rfm_segments(rfm)

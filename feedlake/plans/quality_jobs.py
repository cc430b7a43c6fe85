"""Data-quality, review, delivery and geography reports over the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import quality, reviews
from feedlake.plans.common import table
from feedlake.schemas import LAKE_TABLES


def _all(spark, tables_dir):
    return {n: table(spark, tables_dir, n) for n in LAKE_TABLES}


def _t(spark, tables_dir, *names):
    return [table(spark, tables_dir, n) for n in names]


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and distinct counts for every column of every lake table."""
    return quality.column_profile(_all(spark, tables_dir))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows and conflicting first-column values in every lake table."""
    return quality.duplicate_rows(_all(spark, tables_dir))


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows and values of the lake that point to no parent row."""
    return quality.referential_integrity(_all(spark, tables_dir))


def order_timeline_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose lifecycle timestamps or status contradict each other."""
    return quality.timeline_checks(*_t(spark, tables_dir, "shop_orders"))


def city_name_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw city spelling mapped to one normalised form."""
    return quality.city_spellings(_t(spark, tables_dir, "buyers", "sellers", "geolocation"))


def geolocation_zip_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean point, city and state per zip prefix."""
    return quality.geolocation_centroids(*_t(spark, tables_dir, "geolocation"))


def freight_ratio_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose freight costs more than twice the item price."""
    return quality.freight_outliers(*_t(spark, tables_dir, "order_lines"))


def review_score_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review scores per product category of the reviewed order."""
    return reviews.score_by_category(*_t(spark, tables_dir, "reviews", "order_lines", "products"))


def review_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast reviews are answered, by score."""
    return reviews.response_time(*_t(spark, tables_dir, "reviews"))


def review_comment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most used words in review comments by low, middle and high scores."""
    return reviews.comment_terms(*_t(spark, tables_dir, "reviews"))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines, revenue, freight, mean score and late share per seller."""
    return reviews.seller_scorecard(*_t(spark, tables_dir, "shop_orders", "order_lines", "reviews"))


def delivery_delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery time and late share of delivered orders, by buyer state."""
    return reviews.delay_by_state(*_t(spark, tables_dir, "shop_orders", "buyers"))


def seller_buyer_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average seller-to-buyer great-circle distance per pair of states."""
    return reviews.seller_buyer_distance(
        *_t(spark, tables_dir, "order_lines", "shop_orders", "buyers", "sellers", "geolocation"))

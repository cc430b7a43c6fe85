"""Marketplace reports over the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import order_features, sales
from feedlake.plans.common import table


def _t(spark, tables_dir, *names):
    return [table(spark, tables_dir, n) for n in names]


def daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders, lines, item value and freight per purchase day."""
    return sales.daily_sales(*_t(spark, tables_dir, "shop_orders", "order_lines"))


def monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item revenue and orders per purchase month and product category."""
    return sales.monthly_category_revenue(*_t(spark, tables_dir, "shop_orders", "order_lines", "products"))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with the highest item revenue in each category."""
    return sales.top_products_per_category(*_t(spark, tables_dir, "shop_orders", "order_lines", "products"))


def seller_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and cumulative item revenue per seller."""
    return sales.seller_running_revenue(*_t(spark, tables_dir, "shop_orders", "order_lines"))


def seller_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how concentrated item revenue is among sellers."""
    return sales.seller_market_share(*_t(spark, tables_dir, "shop_orders", "order_lines"))


def state_trade_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue from each seller state to each buyer state."""
    return sales.state_trade_flows(*_t(spark, tables_dir, "shop_orders", "order_lines", "buyers", "sellers"))


def repeat_buyer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with more than one order, with first and last purchase and spend."""
    return sales.repeat_buyers(*_t(spark, tables_dir, "shop_orders", "buyers", "order_lines"))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    return sales.customer_rfm(*_t(spark, tables_dir, "shop_orders", "buyers", "order_lines"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of persons by month of first live order."""
    return sales.cohort_retention(*_t(spark, tables_dir, "shop_orders", "buyers"))


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that have no order line."""
    return sales.orders_without_lines(*_t(spark, tables_dir, "shop_orders", "order_lines"))


def category_translation_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the English name of their category."""
    return sales.category_translation_join(*_t(spark, tables_dir, "products", "category_names"))


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and value of payments per payment type, with value shares."""
    return sales.payment_type_mix(*_t(spark, tables_dir, "payments"))


def payment_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payments do not add up to their items plus freight."""
    return sales.payment_order_reconciliation(*_t(spark, tables_dir, "shop_orders", "order_lines", "payments"))


def installment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-card payments by number of installments."""
    return sales.installment_profile(*_t(spark, tables_dir, "payments"))


def order_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with its buyer, lines, payments, reviews and delivery."""
    return order_features.wide_orders(*_t(spark, tables_dir, "shop_orders", "buyers", "order_lines", "products", "payments", "reviews"))


def seller_record_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's sellers with their track record as known at the moment of purchase."""
    return order_features.seller_records(*_t(spark, tables_dir, "shop_orders", "order_lines", "reviews"))

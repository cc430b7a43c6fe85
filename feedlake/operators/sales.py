"""Sales, seller and buyer reports over the lake tables.

All reports start from :func:`feedlake.operators.orders.one_per_order` and
distinct lines.  Aggregations combine partially before their shuffle, so a
seller or product that holds a large share of the lines does not load one
task; dimension joins broadcast only behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small
from feedlake.operators.orders import clean_status, distinct_lines, is_live, one_per_order


def daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Live orders, their lines, item value and freight per purchase day."""
    live = (one_per_order(orders).where(is_live())
            .select("order_id", F.to_date("purchased_at").alias("day")))
    per_order = (distinct_lines(lines).groupBy("order_id")
                 .agg(F.count("*").alias("n_lines"), F.sum("price").alias("items_value"),
                      F.sum("freight_value").alias("freight_value")))
    return (live.join(per_order, "order_id", "left")
            .groupBy("day")
            .agg(F.count("*").alias("n_orders"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                 F.coalesce(F.sum("items_value"), F.lit(0.0)).alias("items_value"),
                 F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight_value")))


def _live_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    live = one_per_order(orders).where(is_live())
    return distinct_lines(lines).join(
        live.select("order_id", "customer_id", "purchased_at"), "order_id", "inner")


def monthly_category_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue, lines and orders per purchase month and product category."""
    cats = broadcast_if_small(products.select("product_id", "category").distinct())
    return (_live_lines(orders, lines)
            .join(cats, "product_id", "left")
            .withColumn("month", F.trunc(F.col("purchased_at").cast("date"), "month"))
            .groupBy("month", "category")
            .agg(F.countDistinct("order_id").alias("n_orders"), F.count("*").alias("n_lines"),
                 F.sum("price").alias("revenue")))


def top_products_per_category(orders: DataFrame, lines: DataFrame, products: DataFrame,
                              k: int = 5) -> DataFrame:
    """The ``k`` products with the highest live item revenue in each category."""
    revenue = (_live_lines(orders, lines).groupBy("product_id")
               .agg(F.sum("price").alias("revenue"), F.count("*").alias("n_lines")))
    cats = products.where(F.col("category").isNotNull()).select("product_id", "category")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (revenue.join(broadcast_if_small(cats), "product_id", "inner")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "revenue", "n_lines"))


def seller_running_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly and cumulative live item revenue per seller."""
    monthly = (_live_lines(orders, lines)
               .withColumn("month", F.trunc(F.col("purchased_at").cast("date"), "month"))
               .groupBy("seller_id", "month").agg(F.sum("price").alias("revenue")))
    w = (Window.partitionBy("seller_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def seller_market_share(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month: sellers with revenue, the top seller and its share, and the HHI."""
    per_seller = (_live_lines(orders, lines)
                  .withColumn("month", F.trunc(F.col("purchased_at").cast("date"), "month"))
                  .groupBy("month", "seller_id").agg(F.sum("price").alias("revenue")))
    # Highest revenue first, then the smallest seller id: the minimum of (-revenue, id).
    top = F.min(F.struct((-F.col("revenue")).alias("neg_revenue"), F.col("seller_id")))
    return (per_seller.groupBy("month").agg(
        F.count_if(F.col("revenue") > 0).alias("n_sellers"),
        top.alias("top"),
        F.sum("revenue").alias("total"),
        F.sum(F.col("revenue") * F.col("revenue")).alias("sum_sq"))
        .select("month", "n_sellers", F.col("top.seller_id").alias("top_seller_id"),
                (-F.col("top.neg_revenue") / F.col("total")).alias("top_share"),
                (F.col("sum_sq") / (F.col("total") * F.col("total"))).alias("hhi")))


def state_trade_flows(orders: DataFrame, lines: DataFrame, buyers: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """Live orders and item revenue from each seller state to each buyer state."""
    return (_live_lines(orders, lines)
            .join(broadcast_if_small(sellers.select("seller_id", F.col("state").alias("seller_state"))),
                  "seller_id", "inner")
            .join(broadcast_if_small(buyers.select("customer_id", F.col("state").alias("buyer_state"))),
                  "customer_id", "inner")
            .groupBy("seller_state", "buyer_state")
            .agg(F.countDistinct("order_id").alias("n_orders"), F.sum("price").alias("revenue")))


def _persons(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per order with a buyer, carrying the buyer's person id."""
    return one_per_order(orders).join(
        broadcast_if_small(buyers.select("customer_id", "customer_unique_id")), "customer_id", "inner")


def repeat_buyers(orders: DataFrame, buyers: DataFrame, lines: DataFrame) -> DataFrame:
    """Persons with two or more orders: first and last purchase and item spend."""
    spend = distinct_lines(lines).groupBy("order_id").agg(F.sum("price").alias("items_value"))
    return (_persons(orders, buyers).join(spend, "order_id", "left")
            .groupBy("customer_unique_id")
            .agg(F.count("*").alias("n_orders"), F.min("purchased_at").alias("first_purchase"),
                 F.max("purchased_at").alias("last_purchase"),
                 F.coalesce(F.sum("items_value"), F.lit(0.0)).alias("items_value"))
            .where(F.col("n_orders") >= 2))


def customer_rfm(orders: DataFrame, buyers: DataFrame, lines: DataFrame,
                 as_of: str = "2023-01-20") -> DataFrame:
    """Recency (days to ``as_of``), frequency and monetary value of live orders per person."""
    spend = distinct_lines(lines).groupBy("order_id").agg(F.sum("price").alias("value"))
    return (_persons(orders, buyers).where(is_live())
            .join(spend, "order_id", "left")
            .groupBy("customer_unique_id")
            .agg(F.max("purchased_at").alias("last"), F.count("*").alias("frequency"),
                 F.coalesce(F.sum("value"), F.lit(0.0)).alias("monetary"))
            .select("customer_unique_id",
                    F.datediff(F.lit(as_of).cast("date"), F.to_date("last")).alias("recency_days"),
                    "frequency", "monetary"))


def cohort_retention(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month."""
    active = (_persons(orders, buyers).where(is_live())
              .select("customer_unique_id",
                      F.trunc(F.col("purchased_at").cast("date"), "month").alias("month"))
              .distinct())
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (active.join(first, "customer_unique_id")
            .withColumn("months_since",
                        F.months_between("month", "cohort_month").cast("int"))
            .groupBy("cohort_month", "months_since").agg(F.count("*").alias("n_active"))
            .join(sizes, "cohort_month")
            .withColumn("retention", F.col("n_active") / F.col("cohort_size")))


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that no order line points to."""
    return (orders.join(lines.select("order_id"), "order_id", "left_anti")
            .groupBy("order_id")
            .agg(F.max(clean_status()).alias("order_status"),
                 F.min("purchased_at").alias("purchased_at")))


def category_translation_join(products: DataFrame, names: DataFrame) -> DataFrame:
    """Each product with the English name of its category (null when untranslated)."""
    return (products.select("product_id", "category")
            .join(broadcast_if_small(names.select("category", "category_en")), "category", "left")
            .select("product_id", "category", "category_en",
                    F.col("category_en").isNotNull().alias("translated")))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders and value per payment type, with each type's value share."""
    per_type = payments.groupBy("payment_type").agg(
        F.count("*").alias("n_payments"), F.countDistinct("order_id").alias("n_orders"),
        F.sum("payment_value").alias("total_value"))
    # The grand total is a scalar subquery, evaluated once and used as a constant.
    total = payments.select(F.sum("payment_value")).scalar()
    return per_type.withColumn("value_share", F.col("total_value") / total)


def payment_order_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                                 tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from their items plus freight by more than ``tolerance``."""
    ids = orders.select("order_id").distinct()
    items = (distinct_lines(lines).groupBy("order_id")
             .agg(F.sum(F.col("price") + F.col("freight_value")).alias("items_total")))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    return (ids.join(items, "order_id", "left").join(paid, "order_id", "left")
            .select("order_id", F.coalesce("items_total", F.lit(0.0)).alias("items_total"),
                    F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"))
            .withColumn("difference", F.col("paid_total") - F.col("items_total"))
            .where(F.abs("difference") > tolerance))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Credit-card payments per number of installments."""
    return (payments.where(F.col("payment_type") == "credit_card").groupBy("installments")
            .agg(F.count("*").alias("n_payments"), F.avg("payment_value").alias("avg_value"),
                 F.sum("payment_value").alias("total_value")))

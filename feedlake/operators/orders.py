"""Order-level views of the raw marketplace tables.

The raw ``shop_orders`` table repeats rows and re-sends orders with a newer
status, and ``order_lines`` repeats rows.  Reports work on one row per order
and on distinct lines; these helpers define those views once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIVE_EXCLUDED = ("canceled", "unavailable")


def clean_status(col: Column | str = "order_status") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def one_per_order(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: earliest purchase, latest non-null stage times,
    earliest estimate, greatest cleaned status, and the smallest customer id.

    A partial aggregate runs before the shuffle, so repeated rows of an order
    are combined where they are read.
    """
    return orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.max(clean_status()).alias("order_status"),
        F.min("purchased_at").alias("purchased_at"),
        F.max("approved_at").alias("approved_at"),
        F.max("carrier_at").alias("carrier_at"),
        F.max("delivered_at").alias("delivered_at"),
        F.min("estimated_delivery").alias("estimated_delivery"),
    )


def is_live(status: Column | str = "order_status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return ~c.isin(*LIVE_EXCLUDED)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats removed and a null freight counted as 0."""
    return lines.distinct().withColumn("freight_value", F.coalesce("freight_value", F.lit(0.0)))


def order_days(orders: DataFrame) -> DataFrame:
    """(order_id, feed_date): the calendar day of each order's earliest purchase."""
    return orders.groupBy("order_id").agg(F.to_date(F.min("purchased_at")).alias("feed_date"))


def with_parent_day(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line whose order exists, with its order's day as ``feed_date``.

    The per-order day is an aggregate hash-partitioned by ``order_id``, so the
    join shuffles only the lines; repeated order rows never multiply lines.
    """
    return lines.join(order_days(orders), "order_id", "inner")

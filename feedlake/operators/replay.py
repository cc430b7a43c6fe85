"""The lake's orders as a vendor would have sent them: day by day, as known at the end of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.orders import clean_status

_STAGES = ["approved_at", "carrier_at", "delivered_at"]


def order_moves(orders: DataFrame) -> DataFrame:
    """A row for each day on which an order moved, showing nothing later than that ``feed_date``.

    An order moves on the day it is bought and on every later day of a stage.  Stages yet to come are null and
    the status is that of the last stage shown; only the order's last row has its stored status.  Repeated and
    re-sent rows of an order are one.
    """
    one = orders.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max(clean_status()).alias("final"),
        F.min("purchased_at").alias("purchased_at"), *[F.max(c).alias(c) for c in _STAGES],
        F.min("estimated_delivery").alias("estimated_delivery"))
    bought = F.to_date("purchased_at")
    later = F.filter(F.array(*map(F.to_date, _STAGES)), lambda d: d > bought)
    moves = one.withColumn("days", F.array_distinct(F.concat(F.array(bought), later)))
    moves = moves.select("*", F.array_max("days").alias("last_day"), F.explode("days").alias("feed_date"))
    shown = {c: F.when(F.to_date(c) <= F.col("feed_date"), F.col(c)) for c in _STAGES}
    status = (F.when(F.col("feed_date") == F.col("last_day"), F.col("final"))
              .when(shown["delivered_at"].isNotNull(), "delivered").when(shown["carrier_at"].isNotNull(), "shipped")
              .when(shown["approved_at"].isNotNull(), "approved").otherwise("created"))
    return moves.select("feed_date", "order_id", "customer_id", status.alias("order_status"), "purchased_at",
                        *[v.alias(c) for c, v in shown.items()], "estimated_delivery")


def day_archives(moves: DataFrame, lines: DataFrame, payments: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
    """What each day's archive holds, by entry, with the day as ``k``: the orders that moved, lines and payments
    of those bought that day, and the reviews created that day."""
    day = F.date_format("feed_date", "yyyy-MM-dd").alias("k")
    bought = moves.where(F.col("feed_date") == F.to_date("purchased_at")).select("order_id", day)
    return {"orders.csv": moves.select(day, *moves.columns[1:]),
            "order_items.csv": lines.join(bought, "order_id").select("k", *lines.columns),
            "payments.csv": payments.join(bought, "order_id").select("k", *payments.columns),
            "reviews.csv": reviews.select(F.date_format("created_at", "yyyy-MM-dd").alias("k"), *reviews.columns)}

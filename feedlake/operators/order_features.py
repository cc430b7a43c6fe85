"""Wide tables for reports and models: all about an order, and what was known of its sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small
from feedlake.operators.orders import clean_status, distinct_lines


def wide_orders(orders: DataFrame, buyers: DataFrame, lines: DataFrame, products: DataFrame,
                payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per ``order_id`` of ``orders``.

    Lines, payments and reviews are each reduced to one row per order before they are joined, so none
    multiplies another.  Repeated lines and reviews count once, repeated payments as often as stored.
    """
    one = orders.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max(clean_status()).alias("order_status"),
        F.min("purchased_at").alias("purchased_at"), F.max("delivered_at").alias("delivered_at"),
        F.min("estimated_delivery").alias("estimated_delivery"))
    sold = (distinct_lines(lines).join(broadcast_if_small(products.select("product_id", "category")), "product_id", "left")
            .groupBy("order_id").agg(
                F.count("*").alias("n_lines"), F.size(F.collect_set("seller_id")).cast("long").alias("n_sellers"),
                F.sum("price").alias("items_value"), F.sum("freight_value").alias("freight_value"),
                F.sort_array(F.collect_set("category")).alias("categories")))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_value"),
                                            F.sort_array(F.collect_set("payment_type")).alias("payment_types"))
    scored = reviews.distinct().groupBy("order_id").agg(F.avg("score").alias("avg_score"))
    none = F.array().cast("array<string>")
    return (one.join(sold, "order_id", "left").join(paid, "order_id", "left").join(scored, "order_id", "left")
            .join(broadcast_if_small(buyers.select("customer_id", "customer_unique_id", "state")), "customer_id", "left")
            .select("order_id", "customer_id", "customer_unique_id", "state", "order_status", "purchased_at",
                    "delivered_at", "estimated_delivery",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lines", "n_sellers")],
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("items_value", "freight_value")],
                    F.coalesce("categories", none).alias("categories"),
                    F.coalesce("paid_value", F.lit(0.0)).alias("paid_value"),
                    F.coalesce("payment_types", none).alias("payment_types"), "avg_score",
                    (F.to_date("delivered_at") > F.col("estimated_delivery")).alias("is_late")))


_COUNTS = ("orders", "delivered", "late", "scores", "score_sum")


def seller_records(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order and seller, what the seller's other orders had shown strictly before the purchase.

    Purchases, deliveries and answered reviews are events of a seller in time.  A record is the sum of
    the events of earlier days, from daily totals, and of earlier moments of the same day.  So no task
    holds more of a seller than one day, however large the seller.  The order's own events are taken out
    where its dates contradict each other.
    """
    one = orders.groupBy("order_id").agg(F.min("purchased_at").alias("purchased_at"), F.max("delivered_at").alias("delivered_at"),
                                         F.min("estimated_delivery").alias("estimated_delivery"))
    sales = lines.select("order_id", "seller_id").distinct().join(one, "order_id")
    answers = reviews.distinct().where("answered_at is not null").select("order_id", "answered_at", "score")

    def events(df: DataFrame, *rows: tuple) -> DataFrame:
        """For every row of ``df`` some ``rows``, each an order_id, a moment and a value for each count."""
        values = [v for order, at, *counts in rows for v in (order, at, *[F.coalesce(c, F.lit(0)).cast("long") for c in counts])]
        return df.select("seller_id", F.stack(F.lit(len(rows)), *values).alias("order_id", "at", *_COUNTS))

    # Purchases carry their order_id, and so does what counts for one order alone: its own events before the purchase, taken out.
    zero, everyone = F.lit(0), F.lit(None).cast("string")
    late = F.coalesce((F.to_date("delivered_at") > F.col("estimated_delivery")).cast("long"), zero)
    delivered_before = (F.col("delivered_at") < F.col("purchased_at")).cast("long")
    answered_before = F.when(F.col("answered_at") < F.col("purchased_at"), F.col("purchased_at"))
    score, scores = F.col("score"), F.col("score").isNotNull().cast("long")
    every = (events(sales, ("order_id", "purchased_at", F.lit(1), -delivered_before, -delivered_before * late, zero, zero),
                    (everyone, "delivered_at", zero, F.lit(1), late, zero, zero))
             .unionByName(events(sales.join(answers, "order_id"), (everyone, "answered_at", zero, zero, zero, scores, score),
                                 ("order_id", answered_before, zero, zero, zero, -scores, -score)))
             .where("seller_id is not null and to_date(at) is not null")
             .repartition("seller_id", F.to_date("at")).withColumn("day", F.to_date("at")))  # one shuffle for both uses below
    shown = {c: F.when(F.col("order_id").isNull() | F.lit(c == "orders"), F.col(c)).otherwise(0) for c in _COUNTS}

    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past_days = (every.groupBy("seller_id", "day").agg(*[F.sum(v).alias(c) for c, v in shown.items()])
                 .select("seller_id", "day", *[F.coalesce(F.sum(c).over(earlier_days), zero).alias(f"past_{c}") for c in _COUNTS]))
    so_far = Window.partitionBy("seller_id", "day").orderBy("at")
    now = Window.partitionBy("seller_id", "day", "at")
    same_day = every.select("*", *[(F.sum(v).over(so_far) - F.sum(v).over(now)).alias(f"known_{c}") for c, v in shown.items()])
    own = {c: F.lit(0) if c == "orders" else F.sum(c) for c in _COUNTS}
    record = (same_day.where("order_id is not null").groupBy("seller_id", "day", "order_id", F.col("at").alias("purchased_at"))
              .agg(*[(F.max(f"known_{c}") + v).alias(c) for c, v in own.items()])
              .join(past_days, ["seller_id", "day"])
              .select("order_id", "seller_id", "purchased_at", *[(F.col(c) + F.col(f"past_{c}")).alias(c) for c in _COUNTS]))
    return record.select("order_id", "seller_id", "purchased_at", F.col("orders").alias("prior_orders"),
                         F.col("delivered").alias("prior_delivered"),
                         F.try_divide("late", "delivered").alias("prior_late_share"),
                         F.try_divide("score_sum", "scores").alias("prior_avg_score"))

"""Reviews, delivery performance and seller scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small
from feedlake.functions.geo import haversine_km
from feedlake.functions.text import letter_terms
from feedlake.functions.timeutil import days_between, hours_between
from feedlake.operators.orders import distinct_lines, one_per_order
from feedlake.operators.quality import clean_points


def _is_late():
    return F.to_date("delivered_at") > F.col("estimated_delivery")


def _delivered(orders: DataFrame) -> DataFrame:
    return one_per_order(orders).where(
        (F.col("order_status") == "delivered") & F.col("delivered_at").isNotNull())


def score_by_category(reviews: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Scores per product category of the reviewed order; a review counts once per category."""
    cats = (distinct_lines(lines).select("order_id", "product_id")
            .join(broadcast_if_small(products.select("product_id", "category")), "product_id", "left")
            .select("order_id", "category").distinct())
    return (reviews.distinct().join(cats, "order_id", "inner")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score"),
                 F.avg((F.col("score") <= 2).cast("double")).alias("low_share")))


def response_time(reviews: DataFrame) -> DataFrame:
    """How fast reviews are answered, by score."""
    hours = hours_between(F.col("created_at"), F.col("answered_at"))
    return (reviews.distinct().groupBy("score")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count("answered_at").alias("n_answered"),
                 F.avg(hours).alias("avg_hours"),
                 (F.count_if(hours <= 24) / F.count(F.lit(1))).alias("within_24h_share")))


def comment_terms(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Words of review comments per score class, kept when in at least ``min_reviews`` reviews.

    Each review contributes its distinct terms with their occurrence counts, so
    one shuffle by (class, term) gives both totals.
    """
    score = F.col("score")
    klass = F.when(score <= 2, "low").when(score == 3, "mid").otherwise("high")
    terms = (reviews.distinct().where(F.col("comment_text").isNotNull())
             .select(klass.alias("class"), letter_terms(F.col("comment_text")).alias("terms")))
    per_review = terms.select("class", F.explode(F.transform(
        F.array_distinct("terms"),
        lambda t: F.struct(t.alias("term"), F.size(F.filter("terms", lambda x: x == t)).alias("n"))))
        .alias("t"))
    return (per_review.groupBy("class", F.col("t.term").alias("term"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("t.n").cast("bigint").alias("n_occurrences"))
            .where(F.col("n_reviews") >= min_reviews))


def seller_scorecard(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, lines, revenue, freight, mean review score and late share."""
    dl = distinct_lines(lines)
    base = dl.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                       F.sum("price").alias("revenue"),
                                       F.sum("freight_value").alias("freight"))
    order_facts = one_per_order(orders).select(
        "order_id",
        F.when((F.col("order_status") == "delivered") & F.col("delivered_at").isNotNull(),
               _is_late()).alias("late"))
    seller_orders = dl.select("seller_id", "order_id").distinct().join(order_facts, "order_id", "inner")
    per_order = seller_orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(F.col("late").cast("double")).alias("late_share"))
    scores = (seller_orders.select("seller_id", "order_id")
              .join(reviews.distinct().select("order_id", "score"), "order_id", "inner")
              .groupBy("seller_id").agg(F.avg("score").alias("avg_score")))
    return (base.join(per_order, "seller_id", "left").join(scores, "seller_id", "left")
            .select("seller_id", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                    "n_lines", "revenue", "freight", "avg_score", "late_share"))


def delay_by_state(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Delivery time and late share of delivered orders, by buyer state."""
    return (_delivered(orders)
            .join(broadcast_if_small(buyers.select("customer_id", "state")), "customer_id", "inner")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.avg(days_between(F.col("purchased_at"), F.col("delivered_at"))).alias("avg_days"),
                 F.avg(_is_late().cast("double")).alias("late_share")))


def seller_buyer_distance(lines: DataFrame, orders: DataFrame, buyers: DataFrame,
                          sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Mean great-circle distance between seller and buyer, per pair of states."""
    cent = clean_points(geolocation).groupBy("zip_prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    s = (sellers.select("seller_id", "zip_prefix", F.col("state").alias("seller_state"))
         .join(cent, "zip_prefix").select("seller_id", "seller_state",
                                          F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    b = (buyers.select("customer_id", "zip_prefix", F.col("state").alias("buyer_state"))
         .join(cent, "zip_prefix").select("customer_id", "buyer_state",
                                          F.col("lat").alias("b_lat"), F.col("lng").alias("b_lng")))
    customers = orders.select("order_id", "customer_id").distinct()
    linked = (distinct_lines(lines).select("order_id", "seller_id")
              .join(broadcast_if_small(s), "seller_id", "inner")
              .join(customers, "order_id", "inner")
              .join(b, "customer_id", "inner"))
    return (linked.groupBy("seller_state", "buyer_state")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.avg(haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("b_lat"), F.col("b_lng")))
                 .alias("avg_km")))

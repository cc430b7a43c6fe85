"""Approximate answers and samples that stay cheap at any scale.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are merged map-side, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small
from feedlake.functions.timeutil import days_between
from feedlake.operators.orders import distinct_lines, one_per_order


def distinct_buyers_daily(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct persons with an order per purchase day.

    A HyperLogLog++ sketch cannot promise a small relative error on days with
    few buyers (Spark's sketch has no sparse mode, so two persons sharing a
    register already cost 8% on a day of twelve).  The count is therefore
    exact: Spark deduplicates (day, person) pairs map-side, shuffles them by
    that pair -- a busy day is spread over many tasks -- and counts per day.
    """
    persons = one_per_order(orders).join(
        broadcast_if_small(buyers.select("customer_id", "customer_unique_id")), "customer_id", "inner")
    return (persons.groupBy(F.to_date("purchased_at").alias("day"))
            .agg(F.count_distinct("customer_unique_id").cast("double").alias("n_persons_est")))


def price_quantiles_by_category(lines: DataFrame, products: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Exact line count and approximate p50/p90/p99 item price per category.

    ``percentile_approx`` returns prices that occur, with rank error at most
    ``n / accuracy``.
    """
    cats = products.where(F.col("category").isNotNull()).select("product_id", "category")
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (distinct_lines(lines).join(broadcast_if_small(cats), "product_id", "inner")
            .groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
            .select("category", "n_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def delivery_time_percentiles(orders: DataFrame, buyers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50/p90 delivery days of delivered orders per buyer state."""
    delivered = one_per_order(orders).where(
        (F.col("order_status") == "delivered") & F.col("delivered_at").isNotNull())
    days = days_between(F.col("purchased_at"), F.col("delivered_at"))
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (delivered.join(broadcast_if_small(buyers.select("customer_id", "state")), "customer_id", "inner")
            .groupBy("state").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
            .select("state", "n_orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def heavy_hitters(lines: DataFrame, key: str = "product_id", share: float = 0.001) -> DataFrame:
    """Keys carrying at least ``share`` of all rows, with their counts.

    Counts are combined map-side before one shuffle by key, so they are exact
    (an error of zero is within any tolerance); the total is a scalar subquery
    evaluated once.
    """
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("n_lines_est"))
    total = lines.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n_lines_est") >= F.lit(share) * total)


def stratified_sample(orders: DataFrame, buyers: DataFrame, fraction: float = 0.01,
                      seed: int = 42) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` orders from each buyer state of ``n`` orders.

    Every order gets a pseudo-random key from a hash of its id and ``seed``;
    a state's sample is its orders with the smallest keys.  Only candidates
    under a per-state key threshold (several standard deviations above the
    expected cut) are ranked, so the ranking never sorts a whole state; a
    state with too few candidates falls back to ranking all its orders.
    """
    per_order = one_per_order(orders).join(
        broadcast_if_small(buyers.select("customer_id", "state")), "customer_id", "inner")
    u = (F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
         / F.lit(float(2 ** 63)))
    keyed = per_order.select("order_id", "state", "purchased_at", u.alias("u"))
    sizes = keyed.groupBy("state").agg(F.count(F.lit(1)).alias("n")).select(
        "state", F.ceil(F.col("n") * fraction).cast("bigint").alias("k"), "n")
    cut = F.least(F.lit(1.0), (F.col("k") + 6 * F.sqrt(F.col("k")) + 20) / F.col("n"))
    sizes = sizes.withColumn("cut", cut)
    candidates = keyed.join(broadcast_if_small(sizes), "state").where(F.col("u") <= F.col("cut"))
    enough = candidates.groupBy("state").agg(F.count(F.lit(1)).alias("m"))
    final_cut = (sizes.join(enough, "state", "left")
                 .select("state", "k", F.when(F.coalesce("m", F.lit(0)) >= F.col("k"), F.col("cut"))
                         .otherwise(F.lit(1.0)).alias("cut")))
    pool = keyed.join(broadcast_if_small(final_cut), "state").where(F.col("u") <= F.col("cut"))
    from pyspark.sql import Window
    w = Window.partitionBy("state").orderBy("u", "order_id")
    return (pool.withColumn("r", F.row_number().over(w)).where(F.col("r") <= F.col("k"))
            .select("order_id", "state", "purchased_at"))

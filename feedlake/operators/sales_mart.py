"""A daily sales summary that follows every delivery and correction.

A refresh takes the deliveries that are newer than those applied before, replaces exactly
their folders' days in the lake, and computes anew the days whose orders were touched: the
purchase days, before and after, of all orders with a row in what was replaced.  A day is
always computed from the lake's rows by the one function that also makes a full rebuild, so
both agree.

Below the lake's root: ``daily/`` holds the delivered rows, ``sales_by_day/run=N`` the days
that refresh N computed, ``deliveries/run=N`` all archives it saw, with their verdicts, and
``touched/run=N`` the orders it changes.  ``deliveries`` is written last: a refresh that was
cut off runs again under its number, and still knows what it had touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small, cut_lineage
from feedlake.operators import deliveries, loads
from feedlake.operators.ingest import load_staged
from feedlake.operators.orders import clean_status, is_live
from feedlake.schemas import DAILY_ENTRIES, LAKE_SCHEMAS
from feedlake.sources import lake

_PARTS = ["feed_date", "shard"]


def _lake_rows(history: DataFrame, lake_root: str, table: str) -> DataFrame:
    """The table's history (without a feed day) and its delivered rows."""
    columns = LAKE_SCHEMAS[table].names
    delivered = lake.read_delivered(history.sparkSession, lake_root, table)
    return history.select(*columns, F.lit(None).cast("date").alias("feed_date")).unionByName(
        delivered.select(*columns, "feed_date"))


def daily_sales(orders: DataFrame, lines: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """``n_orders``, ``n_lines`` and ``items_value`` of the live orders of each purchase ``day``.

    ``orders`` and ``lines`` are rows with ``feed_date``, null for those of the lake's history.  Of an
    order only the rows of its latest feed day count; repeated lines count once.  With ``days`` (a column
    ``day``) only these days are computed, from the rows of orders that were ever bought on them.
    """
    if days is not None:
        near = (orders.select("order_id", F.to_date("purchased_at").alias("day"))
                .join(broadcast_if_small(days), "day", "left_semi").select("order_id").distinct())
        orders, lines = (t.join(broadcast_if_small(near), "order_id", "left_semi") for t in (orders, lines))
    age = -F.coalesce(F.unix_date("feed_date"), F.lit(-(1 << 30)))
    bought = F.min(F.struct(age, F.col("purchased_at").isNull(), "purchased_at"))
    current = orders.groupBy("order_id").agg(
        F.to_date(bought["purchased_at"]).alias("day"), F.max(F.struct(-age, clean_status().alias("status")))["status"].alias("status"))
    sold = (lines.select(*LAKE_SCHEMAS["order_lines"].names).distinct().groupBy("order_id")
            .agg(F.count("*").alias("n"), F.sum("price").alias("value")))
    sales = (current.where(is_live("status") & F.col("day").isNotNull()).join(sold, "order_id", "left").groupBy("day")
             .agg(F.count("*").alias("n_orders"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_lines"),
                  F.coalesce(F.sum("value"), F.lit(0.0)).alias("items_value")))
    if days is None:
        return sales
    zero = {"n_orders": 0, "n_lines": 0, "items_value": 0.0}
    return days.select("day").distinct().join(sales, "day", "left").fillna(zero)


def _finished_runs(spark: SparkSession, lake_root: str) -> int:
    path = f"{lake_root}/deliveries"
    if not lake.exists(spark, path):
        return 0
    return spark.read.parquet(path).agg(F.max("run")).first()[0] + 1


def refresh(feed: DataFrame, orders: DataFrame, lines: DataFrame, lake_root: str) -> DataFrame:
    """Apply the deliveries of ``feed`` to the lake and bring the summary up to date.

    ``orders`` and ``lines`` are the lake's history.  ``feed`` may have a ``delivery_no``; a feed
    without is older than all with one.  Returns every archive of the feed with ``status``, ``error``
    and whether it was ``applied``: only the newest sound delivery of a path is, and only once.
    """
    spark = feed.sparkSession
    run = _finished_runs(spark, lake_root)
    staged = deliveries.stage(loads.daily_archives(feed), list(DAILY_ENTRIES))
    judged, keys = deliveries.verdicts(staged), ["archive_path", "delivery_no"]
    chosen = deliveries.newest_sound(judged)
    if run:
        old = (spark.read.parquet(f"{lake_root}/deliveries").where("applied").groupBy("shard", "feed_date")
               .agg(F.max("delivery_no").alias("applied_no")))
        chosen = (chosen.join(broadcast_if_small(old), ["shard", "feed_date"], "left")
                  .where("applied_no is null or delivery_no > applied_no").select(*chosen.columns))
    chosen = cut_lineage(chosen)
    if not run or not chosen.isEmpty():
        touched = f"{lake_root}/touched/run={run}"
        _note_touched(spark, lake_root, chosen, touched)
        load_staged(staged, chosen, lake_root, DAILY_ENTRIES)
        _note_touched(spark, lake_root, chosen, touched)
        every = {t: _lake_rows(h, lake_root, t) for t, h in (("shop_orders", orders), ("order_lines", lines))}
        days = None
        if run:
            changed = spark.read.parquet(touched)
            now = (every["shop_orders"].join(broadcast_if_small(changed.select("order_id").distinct()), "order_id", "left_semi")
                   .select(F.to_date("purchased_at").alias("day")))
            days = cut_lineage(changed.select("day").unionByName(now).where("day is not null").distinct())
        daily_sales(every["shop_orders"], every["order_lines"], days).write.mode("overwrite").parquet(
            f"{lake_root}/sales_by_day/run={run}")
    report = judged.join(broadcast_if_small(chosen.select(*keys, F.lit(True).alias("applied"))), keys, "left")
    report.withColumn("applied", F.coalesce("applied", F.lit(False))).write.mode("overwrite").parquet(
        f"{lake_root}/deliveries/run={run}")
    return spark.read.parquet(f"{lake_root}/deliveries/run={run}")


def _note_touched(spark: SparkSession, lake_root: str, chosen: DataFrame, path: str) -> None:
    """Add the orders that the stored partitions of the ``chosen`` deliveries hold, with their purchase days."""
    parts = broadcast_if_small(chosen.select(*_PARTS))
    orders, lines = (lake.read_delivered(spark, lake_root, t).join(parts, _PARTS, "left_semi")
                     for t in ("shop_orders", "order_lines"))
    (orders.select("order_id", F.to_date("purchased_at").alias("day"))
     .unionByName(lines.select("order_id", F.lit(None).cast("date").alias("day"))).distinct()
     .write.mode("append").parquet(path))


def read_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """The current summary: each day as the last refresh that computed it left it."""
    rows = spark.read.parquet(f"{lake_root}/sales_by_day")
    return (rows.groupBy("day").agg(F.max_by(F.struct("n_orders", "n_lines", "items_value"), "run").alias("v"))
            .select("day", "v.*").where("n_orders > 0"))

"""Running totals that are put right when an archive is delivered again.

Three stateful aggregations follow the same arrivals: the newest sound delivery of each
archive, the newest delivery that holds each of its orders, and the lines of each delivery.
What an earlier delivery added is taken back by the first: only what belongs to an archive's
newest sound delivery counts, so the totals do not depend on order, batches or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.paths import delivery_key, shard, strict_date
from feedlake.operators import loads
from feedlake.schemas import ENTRY_TABLES, FEED_SCHEMA, LAKE_SCHEMAS
from feedlake.sources.archives import VERDICT, read_deliveries
from feedlake.streaming.feed_stream import latest_updates, start_updates


def numbered_arrivals(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of the delivered files in the Parquet files that arrive in ``folder``, with their ``delivery_no``."""
    schema = T.StructType([*FEED_SCHEMA, T.StructField("delivery_no", T.LongType())])
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def redelivery_queries(arrivals: DataFrame, checkpoint: str, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the aggregations; their state lives in ``checkpoint``, their updates go to ``root``."""
    entries = ["orders.csv", "order_items.csv"]
    found = read_deliveries(loads.daily_archives(arrivals), {e: LAKE_SCHEMAS[ENTRY_TABLES[e]].names for e in entries})
    verdicts = found.where(F.col("entry_name") == VERDICT).groupBy("archive_path").agg(
        F.max(F.when(F.col("c0") == "ok", F.col("delivery_no"))).alias("delivery_no"),
        F.max_by(F.struct("delivery_no", F.col("c0").alias("status"), F.col("c1").alias("error")), "delivery_no").alias("last"))
    orders, lines = (loads.good_rows(loads.type_records(found, e), ENTRY_TABLES[e], ("archive_path", "delivery_no"))
                     for e in entries)
    held = orders.groupBy("archive_path", "order_id").agg(F.max("delivery_no").alias("delivery_no"))
    sums = lines.groupBy("archive_path", "delivery_no").agg(F.count("*").alias("n_lines"), F.sum("price").alias("items_value"))
    return [start_updates(df, f"{checkpoint}/{name}", f"{root}/{name}", available_now)
            for name, df in (("archives", verdicts), ("orders", held), ("lines", sums))]


def read_archive_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per archive the number of its newest sound delivery (null if none), and status and error of its last one."""
    return latest_updates(spark, f"{root}/archives", "archive_path").select("archive_path", "delivery_no", "last.status", "last.error")


def read_redelivery_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per feed day with a sound delivery: folders, distinct orders, order lines and their value."""
    newest = read_archive_verdicts(spark, root).where("delivery_no is not null").select("archive_path", "delivery_no")
    day, keys = strict_date(delivery_key("archive_path")).alias("feed_date"), ["archive_path", "delivery_no"]
    orders = (latest_updates(spark, f"{root}/orders", "archive_path", "order_id").join(newest, keys, "left_semi")
              .groupBy(day).agg(F.count_distinct("order_id").alias("n_orders")))
    lines = latest_updates(spark, f"{root}/lines", *keys)
    return (newest.join(lines, keys, "left").groupBy(day)
            .agg(F.count_distinct(shard("archive_path")).alias("n_folders"), F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
                 F.coalesce(F.sum("items_value"), F.lit(0.0)).alias("items_value"))
            .join(orders, "feed_date", "left")
            .select("feed_date", "n_folders", F.coalesce("n_orders", F.lit(0)).alias("n_orders"), "n_lines", "items_value"))

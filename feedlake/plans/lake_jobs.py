"""Jobs over the lake: day-partitioned orders, day and range reads, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import fresh_dir, shared_root
from feedlake.operators.orders import with_parent_day
from feedlake.plans.common import table
from feedlake.sources import lake

# Day and range used by the scan jobs.
SCAN_DAY = "2022-06-01"
RANGE_START, RANGE_END = "2022-11-01", "2022-11-30"


# Lakes built by this process, by shared folder, source table and the state of its files.
_BUILT: dict[tuple, str] = {}


def _file_state(orders: DataFrame) -> int:
    """A digest of the paths, sizes and times of a table's files, wherever they are stored."""
    files = orders.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]


def daily_orders_lake(spark: SparkSession, tables_dir: str) -> str:
    """Lake root holding ``shop_orders`` partitioned by purchase day.

    Built into a fresh folder under the shared checkpoint folder (so concurrent builders never
    write one table), and used again by this process until the source table's files change.
    """
    orders = table(spark, tables_dir, "shop_orders")
    key = (shared_root(spark), tables_dir, _file_state(orders))
    if key not in _BUILT:
        root = fresh_dir(spark, "lake")
        lake.write_days(orders, root, "shop_orders", "purchased_at")
        _BUILT[key] = root
    return _BUILT[key]


def whole_day_scan(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """All orders of a day, by default the latest, with their lines, payments and reviews.

    The four tables are first stored by the day of their orders; the read then opens one day.
    """
    orders = table(spark, tables_dir, "shop_orders")
    day = day or str(orders.agg(F.max(F.to_date("purchased_at"))).first()[0])
    root = fresh_dir(spark, "lake")
    lake.write_days(orders, root, "shop_orders", "purchased_at")
    days = orders.select("order_id", F.to_date("purchased_at").alias("feed_date")).distinct()
    for name in lake.DAILY_TABLES[1:]:
        lake.write_days(table(spark, tables_dir, name).join(days, "order_id"), root, name)
    return lake.read_whole_day(spark, root, day)


def daily_partition_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write shop_orders partitioned by purchase day; rows per day, read back."""
    root = fresh_dir(spark, "lake")
    lake.write_days(table(spark, tables_dir, "shop_orders"), root, "shop_orders", "purchased_at")
    written = spark.read.parquet(lake.daily_path(root, "shop_orders"))
    return written.groupBy("feed_date").agg(F.count("*").alias("n_rows"))


def daily_partition_scan(spark: SparkSession, tables_dir: str, day: str = SCAN_DAY) -> DataFrame:
    """All lake orders of one purchase day, read from that day's partition only."""
    return lake.read_day(spark, daily_orders_lake(spark, tables_dir), "shop_orders", day)


def day_range_scan(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                   end: str = RANGE_END) -> DataFrame:
    """All lake orders purchased between two days inclusive; other days are pruned."""
    return lake.read_day_range(spark, daily_orders_lake(spark, tables_dir), "shop_orders",
                               start, end)


def _snapshot(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return lake.read_snapshot(spark, tables_dir, name)
    job.__name__ = f"{name}_snapshot"
    job.__doc__ = f"The whole {name} snapshot, exactly as stored."
    return job


customers_snapshot = _snapshot("customers")
products_snapshot = _snapshot("products")
sellers_snapshot = _snapshot("sellers")
geolocation_snapshot = _snapshot("geolocation")
category_translation_snapshot = _snapshot("product_category_name_translation")


def child_rows_by_parent_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its order's purchase day, for splitting by the parent's day."""
    return with_parent_day(table(spark, tables_dir, "order_lines"),
                           table(spark, tables_dir, "shop_orders"))

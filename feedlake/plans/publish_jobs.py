"""Jobs that write deliveries or files: packing, publishing, extracting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import cut_lineage, fresh_dir
from feedlake.operators import catalog, extract, loads, replay
from feedlake.operators.orders import order_days
from feedlake.operators.publish import entry_lines, header_of, pack
from feedlake.plans.common import feed, table
from feedlake.schemas import SNAPSHOTS
from feedlake.sources.archives import read_landing


def _written_counts(spark: SparkSession, root: str, entry_names: list[str]) -> DataFrame:
    """Records per (delivery_key, entry_name), read back from the written archives."""
    store = read_landing(spark, f"{root}/*.zip")
    raw = loads.raw_records(store, entry_names)
    return (raw.groupBy(F.regexp_extract("archive_path", r"([^/]*)\.zip$", 1).alias("delivery_key"),
                        "entry_name").agg(F.count(F.lit(1)).alias("n_rows")))


def archive_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack lake orders and their lines into one ZIP per purchase day; count records read back."""
    orders = table(spark, tables_dir, "shop_orders")
    lines = table(spark, tables_dir, "order_lines")
    days = order_days(orders).select("order_id", F.date_format("feed_date", "yyyy-MM-dd").alias("k"))
    o = orders.join(days, "order_id").select("k", *orders.columns)
    li = lines.join(days, "order_id").select("k", *lines.columns)
    root = fresh_dir(spark, "store")
    parts = entry_lines(o, "k", "orders.csv").unionByName(entry_lines(li, "k", "order_items.csv"))
    report = pack(parts, {"orders.csv": header_of(o, "k"), "order_items.csv": header_of(li, "k")}, root)
    report.write.mode("overwrite").parquet(f"{root}/_report")
    return _written_counts(spark, root, ["orders.csv", "order_items.csv"])


def vendor_feed_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the vendor's delivery store from the lake and return its manifest."""
    orders = table(spark, tables_dir, "shop_orders")
    o = orders.select(F.date_format(F.to_date("purchased_at"), "yyyy-MM-dd").alias("k"), *orders.columns)
    day_ids = o.select("k", "order_id").distinct()
    parts, headers = [entry_lines(o, "k", "orders.csv")], {"orders.csv": header_of(o, "k")}
    for child, entry in (("order_lines", "order_items.csv"), ("payments", "payments.csv"),
                         ("reviews", "reviews.csv")):
        c = table(spark, tables_dir, child)
        rows = c.join(day_ids, "order_id").select("k", *c.columns)
        parts.append(entry_lines(rows, "k", entry))
        headers[entry] = header_of(rows, "k")
    for key, name in SNAPSHOTS.items():
        s = table(spark, tables_dir, name)
        rows = s.select(F.lit(key).alias("k"), *s.columns)
        parts.append(entry_lines(rows, "k", f"{key}.csv"))
        headers[f"{key}.csv"] = header_of(rows, "k")
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    root = fresh_dir(spark, "store")
    pack(lines, headers, root).write.mode("overwrite").parquet(f"{root}/_report")
    published = catalog.manifest(read_landing(spark, f"{root}/*.zip"))
    return published.select("delivery_key", "kind", "feed_date", "download_name", "content_type")


def vendor_day_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one archive per day as the vendor would have sent it, and return the orders they hold."""
    moves = cut_lineage(replay.order_moves(table(spark, tables_dir, "shop_orders")))
    held = replay.day_archives(moves, *(table(spark, tables_dir, t) for t in ("order_lines", "payments", "reviews")))
    root = fresh_dir(spark, "replay")
    lines = reduce(DataFrame.unionByName, [entry_lines(rows, "k", entry) for entry, rows in held.items()])
    pack(lines, {e: header_of(rows, "k") for e, rows in held.items()}, root).write.mode("overwrite").parquet(f"{root}/_report")
    return moves


def archive_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack every sound archive under a fresh extraction root; one row per file written."""
    root = fresh_dir(spark, "extract")
    report = cut_lineage(extract.extract(feed(spark, tables_dir), root, with_content=True))
    return extract.written_files(report)

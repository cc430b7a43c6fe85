"""Inputs shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.archives import read_feed_table
from feedlake.sources.lake import read_table

# Delivery window of the vendor's daily archives.
WINDOW_START = "2023-01-20"
WINDOW_END = "2023-02-28"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, f"{tables_dir}/feed_files.parquet")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered after those of the feed, numbered in order of their delivery."""
    path = f"{tables_dir}/feed_updates.parquet"
    return read_feed_table(spark, path, "delivery_no")

"""Versions of the four daily tables: each delivery changes all of them at once, or none.

Below the lake's root::

    versions/rows/<table>/<batch>/   rows as delivered, written once and never changed
    versions/log/run=N/              one file: the archives that commit N saw, with their versions

A commit writes its rows first and its log last.  The log is a single file that Spark's committer
moves into place, and readers find rows through it alone: before that move every reader sees the
version before, after it all four tables of the new one.  Rows of a commit that was cut off are
never read.  A version is, for each archive's path, the latest delivery up to it, so earlier
versions stay readable in full without copies.  One writer commits at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.config import broadcast_if_small, cut_lineage
from feedlake.operators import deliveries, loads
from feedlake.schemas import DAILY_ENTRIES, LAKE_SCHEMAS
from feedlake.sources import lake

LOG = ("archive_path string, delivery_no long, status string, error string, version long, "
       "batch string, head long, run int")
_DELIVERY = ["archive_path", "delivery_no"]


def _log(spark: SparkSession, lake_root: str) -> DataFrame:
    path = f"{lake_root}/versions/log"
    return spark.read.schema(LOG).parquet(path) if lake.exists(spark, path) else spark.createDataFrame([], LOG)


def head(spark: SparkSession, lake_root: str) -> int:
    """The newest version; 0 before the first commit."""
    return _log(spark, lake_root).agg(F.max("head")).first()[0] or 0


def commit(feed: DataFrame, lake_root: str) -> DataFrame:
    """Add the sound daily archives of ``feed`` as new versions.

    Each ``delivery_no`` makes one version, in ascending order; a feed without that column makes one
    version of all its archives.  A delivery replaces what its path held.  Deliveries that are not newer
    than the path's last one are passed over, so a rerun adds nothing.  The very first commit makes a
    version even of no archive.  Returns every archive of the feed with ``status``, ``error`` and its
    ``version``, null if it made none.
    """
    spark = feed.sparkSession
    log = _log(spark, lake_root)
    newest, last_run = log.agg(F.coalesce(F.max("head"), F.lit(0)), F.coalesce(F.max("run"), F.lit(-1))).first()
    staged = deliveries.stage(loads.daily_archives(feed), list(DAILY_ENTRIES))
    judged = deliveries.verdicts(staged).select(*_DELIVERY, "status", "error")
    known = log.where("version is not null").groupBy("archive_path").agg(F.max("delivery_no").alias("known_no"))
    new = (judged.where("status = 'ok'").join(broadcast_if_small(known), "archive_path", "left")
           .where("known_no is null or delivery_no > known_no").select(*_DELIVERY))
    # One row a delivery number: the order of versions is a single sequence.
    numbers = new.select("delivery_no").distinct().withColumn(
        "version", F.row_number().over(Window.orderBy("delivery_no")) + F.lit(newest))
    chosen = cut_lineage(new.join(broadcast_if_small(numbers), "delivery_no").select(*_DELIVERY, "version"))
    reached = chosen.agg(F.max("version")).first()[0] or max(newest, 1)
    batch = uuid.uuid4().hex
    _write_rows(staged, chosen, f"{lake_root}/versions/rows", batch)
    seen = judged.join(broadcast_if_small(chosen), _DELIVERY, "left")
    mark = spark.createDataFrame([(None, None, "commit", None, None)], seen.select(*_DELIVERY, "status", "error", "version").schema)
    path = f"{lake_root}/versions/log/run={last_run + 1}"
    _publish(seen.unionByName(mark).withColumns({"batch": F.lit(batch), "head": F.lit(reached).cast("long")}), path)
    return spark.read.parquet(path).where("archive_path is not null").select(*_DELIVERY, "status", "error", "version")


def _write_rows(staged: DataFrame, chosen: DataFrame, root: str, batch: str) -> None:
    for entry, table in DAILY_ENTRIES.items():
        typed = loads.type_records(staged, entry).join(broadcast_if_small(chosen), _DELIVERY)
        loads.good_rows(typed, table, ("archive_path", "version")).write.parquet(f"{root}/{table}/{batch}")


def _publish(log: DataFrame, path: str) -> None:
    """Make a commit visible: one task writes one file, whose move into place is the commit."""
    log.coalesce(1).write.mode("overwrite").parquet(path)


def _rows(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """All rows ever committed to a table, with the path and version that brought them."""
    # One batch a commit.
    batches = [r.batch for r in _log(spark, lake_root).where("archive_path is null").select("batch").collect()]
    schema = T.StructType([*LAKE_SCHEMAS[table], T.StructField("archive_path", T.StringType()), T.StructField("version", T.LongType())])
    return spark.read.schema(schema).parquet(*[f"{lake_root}/versions/rows/{table}/{b}" for b in batches])


def read_version(spark: SparkSession, lake_root: str, table: str, version: int) -> DataFrame:
    """A daily table as ``version`` left it; an unknown version raises :class:`lake.DeliveryNotFound`."""
    if not 1 <= version <= head(spark, lake_root):
        raise lake.DeliveryNotFound(f"no version {version} of the lake")
    live = (_log(spark, lake_root).where(F.col("version") <= version)
            .groupBy("archive_path").agg(F.max("version").alias("version")))
    return (_rows(spark, lake_root, table).where(F.col("version") <= version)
            .join(broadcast_if_small(live), ["archive_path", "version"], "left_semi")
            .select(*LAKE_SCHEMAS[table].names))


def version_history(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows of each version and table, and how many were added and removed since the version before.

    Whole rows are compared, nulls equal, repeats counted.  Only deliveries that replace others are
    compared row by row: what a version adds under new paths alone is counted where it is read.
    """
    by_path = Window.partitionBy("archive_path").orderBy("version")
    log = _log(spark, lake_root).where("version is not null")
    spans = log.select("archive_path", "delivery_no", "version", F.lead("version").over(by_path).alias("until"),
                       F.lag("version").over(by_path).isNotNull().alias("replaces"))
    mixed = spans.groupBy("version").agg(F.max("replaces").alias("compared"), F.max("delivery_no").alias("delivery_no"))
    spans = cut_lineage(spans.join(broadcast_if_small(mixed.select("version", "compared")), "version")
                        .select("archive_path", "version", "until", "compared"))
    changes = None
    for table in lake.DAILY_TABLES:
        columns = LAKE_SCHEMAS[table].names
        rows = _rows(spark, lake_root, table).join(broadcast_if_small(spans), ["archive_path", "version"])
        plain = rows.where(~F.col("compared")).groupBy("version").agg(
            F.count("*").alias("n_added"), F.lit(0).cast("long").alias("n_removed"))
        signed = (rows.where("compared").select("version", *columns, F.lit(1).alias("sign"))
                  .unionByName(rows.where("until is not null").select(F.col("until").alias("version"), *columns, F.lit(-1).alias("sign"))))
        compared = (signed.groupBy("version", *columns).agg(F.sum("sign").alias("n")).groupBy("version")
                    .agg(F.sum(F.greatest("n", F.lit(0))).alias("n_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_removed")))
        both = plain.unionByName(compared).withColumn("table_name", F.lit(table))
        changes = both if changes is None else changes.unionByName(both)
    every = spark.range(1, head(spark, lake_root) + 1).select(
        F.col("id").alias("version"), F.explode(F.array(*map(F.lit, lake.DAILY_TABLES))).alias("table_name"))
    upto = Window.partitionBy("table_name").orderBy("version")
    return (every.join(changes, ["version", "table_name"], "left").fillna(0, ["n_added", "n_removed"])
            .join(broadcast_if_small(mixed), "version", "left")
            .select("version", "table_name", F.when(F.col("delivery_no") >= 0, F.col("delivery_no")).alias("delivery_no"),
                    F.sum(F.col("n_added") - F.col("n_removed")).over(upto).alias("n_rows"), "n_added", "n_removed"))

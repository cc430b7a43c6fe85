"""The Parquet lake: whole tables, daily partitions and snapshots.

Layout under a lake root::

    <lake>/<table>.parquet                     whole tables (dimensions, snapshots)
    <lake>/daily/<table>/feed_date=yyyy-MM-dd/ daily tables, one folder per day
    .../feed_date=yyyy-MM-dd/shard=<folder>/   delivered daily tables, one per day and shard

Reading one day opens that day's folder directly, so its cost does not grow
with the number of stored days; a day range is a partition filter that Spark
prunes before reading any file.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.schemas import LAKE_SCHEMAS, SNAPSHOTS

#: Tables kept by day; the others belong to rows of the first.
DAILY_TABLES = ("shop_orders", "order_lines", "payments", "reviews")
_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")

# Characters that a partition folder's name holds as %XX.
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class DeliveryNotFound(LookupError):
    """A well-formed day or known snapshot with nothing stored for it."""


class InvalidDeliveryKey(ValueError):
    """A day that is not a real date in strict yyyy-MM-dd form, or an unknown snapshot."""


def parse_day(text: str) -> dt.date:
    """Strict ``yyyy-MM-dd``; anything else raises :class:`InvalidDeliveryKey`."""
    if not isinstance(text, str) or not _DAY.match(text):
        raise InvalidDeliveryKey(f"invalid day {text!r}: expected yyyy-MM-dd")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise InvalidDeliveryKey(f"invalid day {text!r}: {exc}") from None


def table_path(lake: str, table: str) -> str:
    return f"{lake}/{table}.parquet"


def daily_path(lake: str, table: str) -> str:
    return f"{lake}/daily/{table}"


def read_table(spark: SparkSession, lake: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(lake, table))


def with_feed_date(df: DataFrame, day: Column | str) -> DataFrame:
    """Add ``feed_date``: the calendar day of ``day`` as it is written (no zone shift)."""
    col = F.col(day) if isinstance(day, str) else day
    return df.withColumn("feed_date", F.to_date(col))


def write_days(df: DataFrame, lake: str, table: str, day: Column | str | None = None,
               within: tuple[str, ...] = ()) -> str:
    """Write ``df`` into ``<lake>/daily/<table>`` partitioned by ``feed_date``.

    ``day`` names the column whose calendar day becomes ``feed_date``; without it
    ``df`` must already carry ``feed_date``.  Columns ``within`` divide each day further.
    Only the partitions present in ``df`` are replaced (dynamic partition overwrite); others stay as they are.  A null
    day fails the job before anything is committed.  Rows are rebalanced by day,
    so each day is written by as few tasks as its size allows (AQE splits a
    day that is too large instead of sending it to one task).
    """
    if day is not None:
        df = with_feed_date(df, day)
    checked = df.withColumn(
        "feed_date",
        F.when(F.col("feed_date").isNull(), F.raise_error(F.lit("feed_date is null: a row has no day")))
        .otherwise(F.col("feed_date")).cast("date"))
    target = daily_path(lake, table)
    spread = checked.hint("rebalance", "feed_date", *within)
    writer = spread.write.partitionBy("feed_date", *within)
    if _existing(df.sparkSession, [target]):
        # Replace only the days present; the commit moves each written day into place.
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    else:
        # A new table has nothing to preserve: a plain write commits much faster.
        writer.mode("errorifexists").parquet(target)
    return target


def replace_deliveries(df: DataFrame, lake: str, table: str, delivered: DataFrame,
                       within: tuple[str, ...] = ("shard",)) -> None:
    """Replace the partitions that ``delivered`` names by the rows of ``df``, and no others.

    Partitions are a ``feed_date`` and the columns ``within``.  A stored partition that was
    delivered again without rows becomes empty; other shards of the day stay as they are.
    """
    spark, target, keys = df.sparkSession, daily_path(lake, table), ["feed_date", *within]
    emptied = []
    if _existing(spark, [target]):
        stored = spark.read.schema(df.schema).parquet(target).select(*keys).distinct()
        emptied = (stored.join(delivered.select(*keys), keys, "left_semi")
                   .join(df.select(*keys).distinct(), keys, "left_anti").collect())
    write_days(df, lake, table, within=within)
    nothing = df.drop(*keys).limit(0)
    for row in emptied:
        folder = "/".join(f"{k}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', str(row[k]))}" for k in keys)
        nothing.write.mode("overwrite").parquet(f"{target}/{folder}")


def read_day(spark: SparkSession, lake: str, table: str, day: str) -> DataFrame:
    """All rows of one stored day.  Invalid text raises :class:`InvalidDeliveryKey`;
    a day with nothing stored raises :class:`DeliveryNotFound`."""
    parsed = parse_day(day)
    base = daily_path(lake, table)
    try:
        return (spark.read.option("basePath", base)
                .parquet(f"{base}/feed_date={parsed.isoformat()}"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise DeliveryNotFound(f"no {table} data for {parsed.isoformat()}") from None
        raise


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_existing(spark, [path]))


def read_delivered(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """All delivered rows of a daily table, with ``feed_date`` and ``shard``; none before the first load."""
    schema = T.StructType([*LAKE_SCHEMAS[table], T.StructField("feed_date", T.DateType()), T.StructField("shard", T.StringType())])
    path = daily_path(lake, table)
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def read_whole_day(spark: SparkSession, lake: str, day: str) -> DataFrame:
    """All stored orders, order lines, payments and reviews of one day, told apart by ``table_name``.

    Opens that day's folders only.  Columns that a table lacks are null.  Raises as :func:`read_day` for
    a day without orders.
    """
    parts = [read_day(spark, lake, "shop_orders", day).withColumn("table_name", F.lit("shop_orders"))]
    for table in DAILY_TABLES[1:]:
        try:
            parts.append(read_day(spark, lake, table, day).withColumn("table_name", F.lit(table)))
        except DeliveryNotFound:
            parts.append(spark.createDataFrame([], LAKE_SCHEMAS[table]))
    columns = dict.fromkeys(c for table in DAILY_TABLES for c in LAKE_SCHEMAS[table].names)
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            .select("table_name", "feed_date", *columns))


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        jp = jvm.org.apache.hadoop.fs.Path(p)
        if jp.getFileSystem(conf).exists(jp):
            out.append(p)
    return out


def read_day_range(spark: SparkSession, lake: str, table: str, start: str, end: str) -> DataFrame:
    """Rows of the days ``start``..``end`` inclusive; only those day folders are listed and read.

    Each day folder in the range is probed once on the driver, so neither the
    listing nor the scan grows with the days stored outside the range.  When
    no day of the range is stored the result is empty (with the table's schema).
    """
    first, last = parse_day(start), parse_day(end)
    if first > last:
        raise InvalidDeliveryKey(f"start {start} is after end {end}")
    base = daily_path(lake, table)
    n = (last - first).days + 1
    wanted = [f"{base}/feed_date={(first + dt.timedelta(days=i)).isoformat()}" for i in range(n)]
    present = _existing(spark, wanted)
    if present:
        return spark.read.option("basePath", base).parquet(*present)
    return (spark.read.parquet(base)
            .where(F.col("feed_date").between(F.lit(first), F.lit(last))))


def snapshot_table(name: str) -> str:
    """Lake table that stores the named snapshot; an unknown name raises."""
    try:
        return SNAPSHOTS[name]
    except KeyError:
        raise InvalidDeliveryKey(f"unknown snapshot {name!r}; known: {', '.join(SNAPSHOTS)}") from None


def read_snapshot(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The whole stored snapshot, rows and columns exactly as stored."""
    table = snapshot_table(name)
    try:
        return read_table(spark, lake, table)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise DeliveryNotFound(f"snapshot {name} is not stored") from None
        raise


def write_table(df: DataFrame, lake: str, table: str) -> str:
    """Replace a whole (unpartitioned) lake table."""
    target = table_path(lake, table)
    df.write.mode("overwrite").parquet(target)
    return target


def write_snapshot(df: DataFrame, lake: str, name: str) -> str:
    """Replace the stored snapshot ``name`` (an unknown name raises) with ``df``."""
    return write_table(df, lake, snapshot_table(name))

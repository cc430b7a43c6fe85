"""Data-quality reports over the lake tables: profiles, repeats, orphans, contradictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.text import normalize_name
from feedlake.operators.orders import clean_status


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _value_text(col, dtype) -> "F.Column":
    """A column's value as exact text; -0.0 and 0.0 meet, as they do by value."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)
    return col.cast("string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column of every table.

    All tables are unpivoted into one stream of (table, column, value) and
    counted per value with a map-side partial aggregate, then per column: two
    shuffles for the whole lake, and a value repeated in a third of the rows is
    still one row per task after the partial aggregate.
    """
    cells = _union_all([
        df.select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), _value_text(F.col(f.name), f.dataType).alias("v"))
            for f in df.schema.fields])).alias("cell"))
        .select("table_name", "cell.column_name", "cell.v")
        for name, df in tables.items()])
    per_value = cells.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    names = [(name, column) for name, df in tables.items() for column in df.columns]
    columns = cells.sparkSession.createDataFrame(names, "table_name string, column_name string")
    per_value = per_value.unionByName(columns.select("*", F.lit(None).cast("string").alias("v"), F.lit(0).alias("n")))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("v").alias("n_distinct"))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows and first-column values carried by differing rows, per table."""
    frames = []
    for name, df in tables.items():
        first = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_first = per_row.groupBy(first).agg(F.sum("__n").alias("__rows"),
                                               F.count(F.lit(1)).alias("__variants"))
        frames.append(per_first.agg(
            F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("__variants"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
            F.count(F.col(first)).alias("n_distinct_first"),
            F.count_if(F.col(first).isNotNull() & (F.col("__variants") >= 2)).alias("n_conflicting_first"))
            .select(F.lit(name).alias("table_name"), "*"))
    return _union_all(frames)


# Child column -> parent column relations of the lake, by name.
RELATIONS = [
    ("shop_orders", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("reviews", "order_id", "shop_orders", "order_id"),
    ("products", "category", "category_names", "category"),
    ("buyers", "zip_prefix", "geolocation", "zip_prefix"),
    ("sellers", "zip_prefix", "geolocation", "zip_prefix"),
]


def referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct values of each child column that match no parent value.

    Child values are counted per value before the join (so a hot value is one
    row), then joined to the distinct parent values.
    """
    frames = []
    for child, ccol, parent, pcol in RELATIONS:
        counts = (tables[child].where(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).alias("v")).agg(F.count(F.lit(1)).alias("n")))
        parents = tables[parent].select(F.col(pcol).alias("v")).distinct().withColumn("hit", F.lit(True))
        joined = counts.join(parents, "v", "left")
        orphan = F.col("hit").isNull()
        frames.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
            F.count_if(orphan).alias("n_orphan_values"))
            .select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"), "*"))
    return _union_all(frames)


def timeline_checks(orders: DataFrame) -> DataFrame:
    """Orders with at least one row whose lifecycle times or status contradict each other."""
    status = clean_status()
    p, a, c, d = (F.col(x) for x in ("purchased_at", "approved_at", "carrier_at", "delivered_at"))
    checks = {
        "approved_before_purchase": a < p,
        "carrier_before_approval": c < a,
        "delivered_before_carrier": d < c,
        "delivered_without_carrier": d.isNotNull() & c.isNull(),
        "delivered_without_date": (status == "delivered") & d.isNull(),
        "date_without_delivered": d.isNotNull() & (status != "delivered"),
        "estimate_before_purchase": F.col("estimated_delivery") < F.to_date(p),
    }
    per_order = orders.groupBy("order_id").agg(
        *[F.bool_or(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    totals = per_order.agg(*[F.count_if(F.col(n)).alias(n) for n in checks])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n_orders")) for n in checks])).alias("s")
    ).select("s.check_name", "s.n_orders")


def city_spellings(frames: list[DataFrame]) -> DataFrame:
    """Every raw city spelling with its normalised form and row count.

    Rows are counted per spelling first; normalisation then runs once per
    distinct spelling.
    """
    cities = _union_all([f.select(F.col("city").alias("raw_city")) for f in frames])
    counts = cities.where(F.col("raw_city").isNotNull()).groupBy("raw_city").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_city", normalize_name(F.col("raw_city")).alias("normalized_city"), "n_rows")


# Bounding box of plausible coordinates for the marketplace's country.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-75.0, -33.0)


def clean_points(geolocation: DataFrame) -> DataFrame:
    """Distinct geolocation rows inside the country's bounding box."""
    return geolocation.distinct().where(
        F.col("lat").between(*LAT_RANGE) & F.col("lng").between(*LNG_RANGE))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean point of the distinct in-country coordinates of each zip prefix."""
    pts = clean_points(geolocation).select("zip_prefix", "lat", "lng").distinct()
    return pts.groupBy("zip_prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
                                         F.count(F.lit(1)).alias("n_points"))


def _mode(df: DataFrame, key: str, col: str) -> DataFrame:
    """Most frequent ``col`` per ``key``, ties to the smallest value."""
    counts = df.groupBy(key, col).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col(col).alias("v"))).getField("v").alias(col))


def geolocation_centroids(geolocation: DataFrame) -> DataFrame:
    """One clean point, city and state per zip prefix."""
    kept = clean_points(geolocation)
    names = kept.select("city").distinct().select(
        "city", normalize_name(F.col("city")).alias("norm_city"))
    kept_norm = kept.join(names, "city").select("zip_prefix", F.col("norm_city").alias("city"), "state")
    return (zip_centroids(geolocation)
            .join(_mode(kept_norm, "zip_prefix", "city"), "zip_prefix")
            .join(_mode(kept_norm, "zip_prefix", "state"), "zip_prefix")
            .select("zip_prefix", "lat", "lng", "n_points", "city", "state"))


def freight_outliers(lines: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Distinct lines whose freight costs more than ``ratio`` times the item price."""
    return (lines.distinct()
            .where((F.col("price") > 0) & F.col("freight_value").isNotNull())
            .withColumn("ratio", F.col("freight_value") / F.col("price"))
            .where(F.col("ratio") > ratio)
            .select("order_id", "line_no", "product_id", "seller_id", "price", "freight_value", "ratio"))

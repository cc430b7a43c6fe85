"""Declared schemas of the lake tables and how deliveries map onto them.

Archives are read with these schemas: nothing is inferred from the CSV.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.TimestampNTZType(), T.DateType())


def _schema(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LAKE_SCHEMAS: dict[str, T.StructType] = {
    "buyers": _schema(("customer_id", S), ("customer_unique_id", S), ("zip_prefix", I),
                      ("city", S), ("state", S)),
    "shop_orders": _schema(("order_id", S), ("customer_id", S), ("order_status", S),
                           ("purchased_at", TS), ("approved_at", TS), ("carrier_at", TS),
                           ("delivered_at", TS), ("estimated_delivery", DT)),
    "order_lines": _schema(("order_id", S), ("line_no", I), ("product_id", S), ("seller_id", S),
                           ("shipping_limit_at", TS), ("price", D), ("freight_value", D)),
    "payments": _schema(("order_id", S), ("payment_seq", I), ("payment_type", S),
                        ("installments", I), ("payment_value", D)),
    "reviews": _schema(("review_id", S), ("order_id", S), ("score", I), ("comment_title", S),
                       ("comment_text", S), ("created_at", TS), ("answered_at", TS)),
    "products": _schema(("product_id", S), ("category", S), ("name_length", I),
                        ("description_length", I), ("photos", I), ("weight_g", D),
                        ("length_cm", D), ("height_cm", D), ("width_cm", D)),
    "sellers": _schema(("seller_id", S), ("zip_prefix", I), ("city", S), ("state", S)),
    "geolocation": _schema(("zip_prefix", I), ("lat", D), ("lng", D), ("city", S), ("state", S)),
    "category_names": _schema(("category", S), ("category_en", S)),
}

# The nine lake tables in the order reports list them.
LAKE_TABLES = list(LAKE_SCHEMAS)

# Daily archive entries and the lake table each one loads into.
DAILY_ENTRIES: dict[str, str] = {
    "order_items.csv": "order_lines",
    "orders.csv": "shop_orders",
    "payments.csv": "payments",
    "reviews.csv": "reviews",
}

# Snapshot deliveries: archive key -> lake table.  The key is also the CSV
# entry name (``<key>.csv``) inside the archive.
SNAPSHOTS: dict[str, str] = {
    "customers": "buyers",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "product_category_name_translation": "category_names",
}

# Every CSV entry a delivery may carry, with the table that declares its columns.
ENTRY_TABLES: dict[str, str] = {**DAILY_ENTRIES, **{f"{k}.csv": v for k, v in SNAPSHOTS.items()}}

# Vendor's download-name prefix and media type of every delivery.
DOWNLOAD_PREFIX = "brazilian-ecommerce-"
CONTENT_TYPE = "application/zip"

# Binary-file listing of a landing folder, as Spark's ``binaryFile`` source gives it,
# with the column names the feed jobs use.
FEED_SCHEMA = _schema(("path", S), ("modification_time", TS), ("length", L),
                      ("content", T.BinaryType()))

import math

import duckdb

LAKE = ["buyers", "shop_orders", "order_lines", "payments", "reviews", "products", "sellers",
        "geolocation", "category_names", "feed_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LAKE:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)

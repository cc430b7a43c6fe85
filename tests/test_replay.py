"""The day-by-day replay against brute force, and its archives."""

import datetime as dt
import io
import zipfile

import pyarrow.parquet as pq

from feedlake.config import shared_root
from feedlake.operators import loads
from feedlake.plans.publish_jobs import vendor_day_replay
from feedlake.sources.archives import read_landing

from .helpers import canon

STAGES = ["approved_at", "carrier_at", "delivered_at"]


def _expected(tables_dir):
    orders = {}
    for r in pq.read_table(f"{tables_dir}/shop_orders.parquet").to_pylist():
        orders.setdefault(r["order_id"], []).append(r)
    out = []
    for key, rows in orders.items():
        def most(column, pick=max, rows=rows):
            return pick((r[column] for r in rows if r[column] is not None), default=None)

        stages, bought = {c: most(c) for c in STAGES}, most("purchased_at", min)
        days = {bought.date()} | {t.date() for t in stages.values() if t and t.date() > bought.date()}
        for day in days:
            shown = {c: t if t and t.date() <= day else None for c, t in stages.items()}
            status = max(r["order_status"].strip().lower() for r in rows) if day == max(days) else (
                "delivered" if shown["delivered_at"] else "shipped" if shown["carrier_at"]
                else "approved" if shown["approved_at"] else "created")
            out.append((day, key, most("customer_id"), status, bought, *shown.values(), most("estimated_delivery", min)))
    return out


def test_replay(spark, sf01):
    before = set(_archives(spark))
    got = vendor_day_replay(spark, sf01).collect()
    assert canon(got) == canon(_expected(sf01))
    root = next(iter(set(_archives(spark)) - before)).rsplit("/", 1)[0]
    sent = loads.load_table(read_landing(spark, f"{root}/*.zip"), "orders.csv").drop("archive_path")
    assert canon(sent.select(got[0].__fields__).collect()) == canon(got)
    reviews = pq.read_table(f"{sf01}/reviews.parquet").to_pylist()
    day = min(r["created_at"] for r in reviews if r["created_at"] > dt.datetime(2022, 1, 1)).date()
    (content,) = [r.content for r in read_landing(spark, f"{root}/{day}.zip").collect()]
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        assert zf.testzip() is None and sorted(zf.namelist()) == zf.namelist()
        assert len(zf.read("reviews.csv")) > sum(len(r["review_id"]) for r in reviews if r["created_at"].date() == day)


def _archives(spark):
    from feedlake.sources.storage import filesystem
    import pyarrow.fs as pafs

    fs, path = filesystem(f"{shared_root(spark)}/feedlake")
    found = fs.get_file_info(pafs.FileSelector(path, recursive=True, allow_not_found=True))
    return [f.path for f in found if "/replay-" in f.path and f.path.endswith(".zip")]

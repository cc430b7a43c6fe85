"""Day-partitioned lake tables: writes, reruns, single-day and range reads (rows made up for the tests)."""

import datetime as dt

import pytest

from feedlake.sources import lake


def _rows(spark, days):
    data = [(f"o{i}", dt.datetime.combine(d, dt.time(12, 0))) for i, d in enumerate(days)]
    return spark.createDataFrame(data, "order_id string, purchased_at timestamp_ntz")


def test_rerun_replaces_only_its_days(spark, tmp_root):
    d1, d2, d3 = dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 1, 3)
    lake.write_days(_rows(spark, [d1, d2, d2]), tmp_root, "t", "purchased_at")
    lake.write_days(_rows(spark, [d2, d3]), tmp_root, "t", "purchased_at")
    got = {r.feed_date: r["count"] for r in
           spark.read.parquet(lake.daily_path(tmp_root, "t")).groupBy("feed_date").count().collect()}
    assert got == {d1: 1, d2: 1, d3: 1}


def test_null_day_fails(spark, tmp_root):
    df = spark.createDataFrame([("o1", None)], "order_id string, purchased_at timestamp_ntz")
    with pytest.raises(Exception, match="feed_date is null"):
        lake.write_days(df, tmp_root, "t", "purchased_at")


def test_read_day_and_its_errors(spark, tmp_root):
    lake.write_days(_rows(spark, [dt.date(2023, 1, 1), dt.date(2023, 1, 2)]), tmp_root, "t", "purchased_at")
    df = lake.read_day(spark, tmp_root, "t", "2023-01-02")
    assert [r.order_id for r in df.collect()] == ["o1"]
    assert df.columns[-1] == "feed_date"
    files = df.inputFiles()
    assert files and all("feed_date=2023-01-02" in f for f in files)
    with pytest.raises(lake.DeliveryNotFound):
        lake.read_day(spark, tmp_root, "t", "1990-01-01")
    for bad in ("2023-02-30", "2023-1-2", "yesterday"):
        with pytest.raises(lake.InvalidDeliveryKey):
            lake.read_day(spark, tmp_root, "t", bad)


def test_range_reads_only_its_days(spark, tmp_root):
    days = [dt.date(2023, 1, i) for i in range(1, 11)]
    lake.write_days(_rows(spark, days), tmp_root, "t", "purchased_at")
    df = lake.read_day_range(spark, tmp_root, "t", "2023-01-03", "2023-01-05")
    assert sorted(r.feed_date.day for r in df.collect()) == [3, 4, 5]
    assert all(any(f"feed_date=2023-01-0{d}" in f for d in (3, 4, 5)) for f in df.inputFiles())
    with pytest.raises(lake.InvalidDeliveryKey):
        lake.read_day_range(spark, tmp_root, "t", "2023-01-05", "2023-01-03")


def test_unknown_snapshot_is_an_error(spark, sf01):
    with pytest.raises(lake.InvalidDeliveryKey):
        lake.read_snapshot(spark, sf01, "orders")
    assert lake.read_snapshot(spark, sf01, "customers").columns[0] == "customer_id"


def test_snapshot_write_and_read(spark, tmp_root):
    df = spark.createDataFrame([("p1", "cama")], "product_id string, category string")
    lake.write_snapshot(df, tmp_root, "products")
    assert [tuple(r) for r in lake.read_snapshot(spark, tmp_root, "products").collect()] == [("p1", "cama")]
    with pytest.raises(lake.InvalidDeliveryKey):
        lake.write_snapshot(df, tmp_root, "nope")
    with pytest.raises(lake.DeliveryNotFound):
        lake.read_snapshot(spark, tmp_root, "sellers")

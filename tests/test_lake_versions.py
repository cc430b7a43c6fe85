"""Versions of the daily tables, against brute force and on small made-up deliveries."""

import pytest
from pyspark.sql import functions as F

from feedlake.operators import lake_versions
from feedlake.sources.archives import read_landing
from feedlake.sources.lake import DAILY_TABLES, DeliveryNotFound
from .zips import orders_csv, write, zip_bytes


def _archive(*keys):
    rows = [f'"{k}","c","created","2023-01-01 10:00:00",,,,"2023-02-01"' for k in keys]
    paid = "order_id,payment_seq,payment_type,installments,payment_value\n" + "".join(f"{k},1,card,1,5.0\n" for k in keys)
    return zip_bytes([("orders.csv", orders_csv(rows)), ("payments.csv", paid)])


def test_interrupted_commit_leaves_the_version_before(spark, tmp_root, monkeypatch):
    lake = f"{tmp_root}/lake"

    def delivery(number, data, name="2023-01-01"):
        write(f"{tmp_root}/{number}", f"s0/{name}.zip", data)
        return (read_landing(spark, f"{tmp_root}/{number}/*/*").withColumn("delivery_no", F.lit(number))
                .withColumn("path", F.lit(f"in/s0/{name}.zip")))

    def state(version):
        return [sorted(r.order_id for r in lake_versions.read_version(spark, lake, t, version).collect()) for t in DAILY_TABLES]

    first, second = delivery(1, _archive("a", "b", "b")), delivery(2, _archive("b", "c"))
    lake_versions.commit(first, lake)
    old, new = [["a", "b", "b"], [], ["a", "b", "b"], []], [["b", "c"], [], ["b", "c"], []]
    assert state(1) == old

    def cut_off(log, path):
        raise OSError("made-up loss of the job before its log is in place")

    with monkeypatch.context() as broken:
        broken.setattr(lake_versions, "_publish", cut_off)
        with pytest.raises(OSError):
            lake_versions.commit(second, lake)
    assert lake_versions.head(spark, lake) == 1 and state(1) == old
    with pytest.raises(DeliveryNotFound):
        lake_versions.read_version(spark, lake, "payments", 2)

    for expected in (2, None):  # the rerun completes, a further one adds nothing
        assert [r.version for r in lake_versions.commit(second, lake).collect()] == [expected]
        assert lake_versions.head(spark, lake) == 2 and state(1) == old and state(2) == new
    report = lake_versions.commit(delivery(3, b"no archive", "2023-01-02"), lake).collect()
    assert [(r.status, r.version) for r in report] == [("corrupt", None)] and lake_versions.head(spark, lake) == 2
    assert lake_versions.commit(first, lake).first().version is None  # older than what its path holds
    counts = {(r.version, r.table_name): r[2:] for r in lake_versions.version_history(spark, lake).collect()}
    assert counts[2, "shop_orders"] == (2, 2, 1, 2) and counts[2, "reviews"] == (2, 0, 0, 0)


def test_first_commit_of_nothing(spark, tmp_root):
    write(tmp_root, "in/s0/notes.txt", b"made up")
    lake_versions.commit(read_landing(spark, f"{tmp_root}/in/*/*"), f"{tmp_root}/lake")
    assert [r[2:] for r in lake_versions.version_history(spark, f"{tmp_root}/lake").collect()] == [(None, 0, 0, 0)] * 4

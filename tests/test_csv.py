"""CSV fidelity of packed and loaded deliveries (all rows are made up for the tests)."""

import csv
import datetime as dt
import glob
import io
import os
import zipfile
import zlib

from pyspark.sql import functions as F

from feedlake.operators import loads
from feedlake.operators.publish import dealt_into_blocks, entry_lines, header_of, joined_crc, pack
from feedlake.schemas import LAKE_SCHEMAS
from feedlake.sources.archives import read_landing

from .zips import ORDERS_HEADER, orders_csv, write, zip_bytes

TS = dt.datetime(2023, 1, 5, 10, 11, 12, 123456)
ODD_ROWS = [
    ("o1", "c1", 'say "hi"', TS, None, None, None, dt.date(2023, 2, 1)),
    ("o2", "", "line\nbreak", TS, TS, None, None, dt.date(2023, 2, 1)),
    ("o3", None, "ação ünï", dt.datetime(2023, 1, 5, 0, 0, 0), None, TS, TS, dt.date(2023, 2, 1)),
    ("o4", "NA", "  padded  ", dt.datetime(2023, 1, 6, 23, 59, 59, 1), None, None, None, dt.date(2023, 2, 2)),
    ("o5", "back\\slash", ",comma,", dt.datetime(2023, 1, 6, 1, 2, 3), None, None, None, dt.date(2023, 2, 2)),
    ("o5", "back\\slash", ",comma,", dt.datetime(2023, 1, 6, 1, 2, 3), None, None, None, dt.date(2023, 2, 2)),
]


def _orders(spark):
    return spark.createDataFrame(ODD_ROWS, LAKE_SCHEMAS["shop_orders"])


def _pack(spark, df, root, parts):
    keyed = df.repartition(parts).withColumn("k", F.date_format(F.to_date("purchased_at"), "yyyy-MM-dd"))
    keyed = keyed.select("k", *df.columns)
    return pack(entry_lines(keyed, "k", "orders.csv"), {"orders.csv": header_of(keyed, "k")}, root).collect()


def test_round_trip_is_exact(spark, tmp_root):
    df = _orders(spark)
    _pack(spark, df, tmp_root, 3)
    back = loads.load_table(read_landing(spark, f"{tmp_root}/*.zip"), "orders.csv")
    back = back.select(*df.columns)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_written_archives_read_by_plain_zipfile(spark, tmp_root):
    _pack(spark, _orders(spark), tmp_root, 2)
    with zipfile.ZipFile(os.path.join(tmp_root, "2023-01-06.zip")) as zf:
        assert zf.namelist() == ["orders.csv"]
        text = zf.read("orders.csv").decode("utf-8")
    records = list(csv.reader(io.StringIO(text, newline="")))
    assert records[0] == [c.strip('"') for c in ORDERS_HEADER.split(",")]
    assert len(records) == 4 and records[1][0] == "o4"


def test_same_bytes_whatever_the_partitioning(spark, tmp_root):
    a, b = os.path.join(tmp_root, "a"), os.path.join(tmp_root, "b")
    _pack(spark, _orders(spark), a, 1)
    _pack(spark, _orders(spark).union(_orders(spark).limit(0)), b, 5)
    for path in glob.glob(f"{a}/*.zip"):
        with open(path, "rb") as x, open(os.path.join(b, os.path.basename(path)), "rb") as y:
            assert x.read() == y.read()
    assert not glob.glob(f"{a}/_tmp-*")


def test_many_blocks_make_one_sound_entry(spark, tmp_root):
    """Entries compressed in many blocks by many tasks are whole to ordinary tools, and the same however dealt out."""
    lines = [("2023-01-05", e, f"{i % 700},é{i}") for e in ("b.csv", "a.csv") for i in range(5000)]
    frame = spark.createDataFrame(lines, "delivery_key string, entry_name string, line string")
    for root, parts in (("x", 1), ("y", 7)):
        report = pack(frame.repartition(parts), {"a.csv": "n,t", "b.csv": "n,t"}, f"{tmp_root}/{root}", parts, block_bytes=2000)
        assert {(r.entry_name, r.n_rows) for r in report.collect()} == {("a.csv", 5000), ("b.csv", 5000)}
    with open(f"{tmp_root}/x/2023-01-05.zip", "rb") as x, open(f"{tmp_root}/y/2023-01-05.zip", "rb") as y:
        assert x.read() == y.read()
    with zipfile.ZipFile(f"{tmp_root}/x/2023-01-05.zip") as zf:
        assert zf.testzip() is None and zf.namelist() == ["a.csv", "b.csv"]
        header, *body = zf.read("a.csv").decode().splitlines()
    assert header == "n,t" and sorted(body) == sorted(line for _, e, line in lines if e == "a.csv")
    assert joined_crc(zlib.crc32(b"some"), zlib.crc32(b" text"), 5) == zlib.crc32(b"some text")


def test_lines_are_dealt_into_blocks_without_a_shuffle(spark, tmp_root):
    """The lines of two joined tables meet the sizes of large entries by broadcast; lines without a key are left out."""
    rows = [(i, "2023-01-05" if i % 3 else None, "a.csv" if i % 2 else "b.csv", f"{i:07}") for i in range(3000)]
    frame = spark.createDataFrame(rows, "id long, delivery_key string, entry_name string, line string")
    frame.select("id", "line").write.parquet(f"{tmp_root}/lines")
    frame.drop("line").write.parquet(f"{tmp_root}/keys")
    lines = spark.read.parquet(f"{tmp_root}/lines").join(spark.read.parquet(f"{tmp_root}/keys"), "id").drop("id")
    dealt = dealt_into_blocks(lines, 4000)
    assert "LeftOuter" in (plan := dealt._jdf.queryExecution().optimizedPlan().toString())
    assert "rightHint=(strategy=broadcast)" in next(x for x in plan.splitlines() if "LeftOuter" in x)
    got = dealt.collect()
    assert sorted(r.line for r in got) == [line for _, key, _, line in rows if key]
    assert {(r.entry_name, r.block) for r in got} == {(e, b) for e in ("a.csv", "b.csv") for b in (0, 1)}
    assert {r.block for r in dealt_into_blocks(lines, 1 << 20).collect()} == {0}


def test_reader_handles_bom_crlf_reordered_and_extra_columns(spark, tmp_root):
    swapped = '"customer_id","order_id","order_status","purchased_at","approved_at","carrier_at","delivered_at","estimated_delivery","channel"'
    rows = ['"c9","o9","shipped","2023-01-07 08:00:00.000001",,,,"2023-02-01","web"']
    write(tmp_root, "s/2023-01-07.zip", zip_bytes([("orders.csv", orders_csv(rows, swapped, "\r\n", bom=True))]))
    got = loads.load_table(read_landing(spark, f"{tmp_root}/*/*.zip"), "orders.csv").collect()
    assert len(got) == 1 and got[0].order_id == "o9" and got[0].customer_id == "c9"
    assert got[0].purchased_at == dt.datetime(2023, 1, 7, 8, 0, 0, 1)
    assert got[0].feed_date == dt.date(2023, 1, 7)


def test_quarantine_names_record_column_and_value(spark, tmp_root):
    rows = [
        '"o1","c1","created","2023-01-07 08:00:00",,,,"2023-02-01"',
        '"o2","c2","note\nwith newline","2023-01-07 09:00:00",,,,"2023-02-01"',
        '"o3","c3","created","N/A",,,,"2023-02-01"',
        '"o4","c4","created"',
        '"o5","c5","created","2023-01-07 10:00:00",,,,"2023-02-30"',
        '"o6","c6","created","07/01/2023 10:00",,,,"2023-02-01"',
    ]
    write(tmp_root, "s/2023-01-07.zip", zip_bytes([("orders.csv", orders_csv(rows))]))
    feed = read_landing(spark, f"{tmp_root}/*/*.zip")
    typed = loads.type_records(loads.raw_records(feed, ["orders.csv"]), "orders.csv")
    bad = {r.record_no: (r.column_name, r.raw_value) for r in loads.quarantine(typed).collect()}
    assert bad == {3: ("purchased_at", "N/A"), 4: ("*", None), 5: ("estimated_delivery", "2023-02-30"),
                   6: ("purchased_at", "07/01/2023 10:00")}
    good = loads.good_rows(typed, "shop_orders").collect()
    assert sorted(r.order_id for r in good) == ["o1", "o2"]
    assert [r.order_status for r in good if r.order_id == "o2"] == ["note\nwith newline"]


def test_record_numbers_survive_block_streaming_and_fallback(spark, tmp_root, monkeypatch):
    from feedlake.sources import archives

    monkeypatch.setattr(archives, "_CSV_BLOCK", 4096)
    rows = []
    for i in range(1, 2001):
        status = "multi\nline" if i == 10 else "created"
        rows.append(f'"o{i}","c","{status}","2023-01-07 08:00:00",,,,"2023-02-01"')
    rows[1499] = '"o1500","c"'
    write(tmp_root, "s/2023-01-07.zip", zip_bytes([("orders.csv", orders_csv(rows))]))
    raw = loads.raw_records(read_landing(spark, f"{tmp_root}/*/*.zip"), ["orders.csv"])
    typed = loads.type_records(raw, "orders.csv")
    assert [(r.record_no, r.column_name) for r in loads.quarantine(typed).collect()] == [(1500, "*")]
    got = {r.record_no: r.order_id for r in typed.where("NOT is_bad").collect()}
    assert got == {i: f"o{i}" for i in range(1, 2001) if i != 1500}

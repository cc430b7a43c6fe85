"""Archives with damaged entry bodies give nothing, and the others are not affected."""

import os

from feedlake.operators.extract import extract
from feedlake.sources.archives import damaged_archives, read_csv_entries, read_landing

from .zips import orders_csv, write, zip_bytes


def _damage(data: bytes, share: float) -> bytes:
    """Deliberately corrupt a ZIP: change a byte of its first entry's body."""
    at = 60 + int((data.index(b"PK\x01\x02") - 70) * share)
    return data[:at] + bytes([data[at] ^ 0x55]) + data[at + 1:]


def test_damaged_entries_load_and_extract_nothing(spark, tmp_root):
    rows = [f'"o{i}","c{i * 7919 % 1009}","delivered","2023-01-20 10:00:00",,,,"2023-02-01"' for i in range(20_000)]
    sound = zip_bytes([("orders.csv", orders_csv(rows))])
    long_cell = zip_bytes([("orders.csv", orders_csv(['"short"', f'"o1","{"x" * 200_000}","a",,,,,']))])
    write(tmp_root, "in/s0/2023-01-20.zip", _damage(sound, 0.02))
    write(tmp_root, "in/s0/2023-01-21.zip", _damage(sound, 0.98))
    write(tmp_root, "in/s0/2023-01-22.zip", sound)
    write(tmp_root, "in/s0/2023-01-23.zip", long_cell)
    feed = read_landing(spark, f"{tmp_root}/in/*/*")
    loaded = read_csv_entries(feed, {"orders.csv": ["order_id", "customer_id"]}).groupBy("archive_path").count().collect()
    assert {os.path.basename(r.archive_path): r["count"] for r in loaded} == {"2023-01-22.zip": 20_000, "2023-01-23.zip": 2}
    reported = damaged_archives(feed, ["orders.csv"]).collect()
    assert {os.path.basename(r.archive_path) for r in reported} == {"2023-01-20.zip", "2023-01-21.zip"}
    status = {os.path.basename(r.archive_path): r.status for r in extract(feed, f"{tmp_root}/out").collect()}
    assert status == {"2023-01-20.zip": "rejected", "2023-01-21.zip": "rejected", "2023-01-22.zip": "written",
                      "2023-01-23.zip": "written"}
    assert sum(len(files) for _, _, files in os.walk(f"{tmp_root}/out") if any(not f.endswith(".crc") for f in files)) == 2

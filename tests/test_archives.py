"""Archive scanning, status, duplicates and safe extraction on hand-built archives.

The archives, including the damaged and unsafe ones, are made up for the tests.
"""

import os
import zipfile

from feedlake.operators import extract
from feedlake.sources.archives import read_landing

from .zips import write, zip_bytes


def _store(root):
    good = zip_bytes([("a.csv", b"1"), ("d/", b""), ("d/b.csv", b"x" * 8192), ("a.csv", b"22"),
                      ("./d//c.txt", b"y" * 8193), ("nested.zip", zip_bytes([("in.csv", b"z")])),
                      ("ünï.csv", b""), ("empty.txt", b"")])
    write(root, "s1/2023-01-01.zip", good)
    write(root, "s1/2023-01-02.zip", zip_bytes([("ok.csv", b"1"), ("../evil.csv", b"2")]))
    write(root, "s1/2023-01-03.zip", zip_bytes([]))
    write(root, "s1/2023-01-04.zip", good[: len(good) // 2])
    write(root, "s1/2023-01-05.zip", b"this is not an archive\n")
    write(root, "s1/2023-01-06.zip", zip_bytes([("/etc/x.csv", b"3")]))
    write(root, "s1/2023-01-07.zip", zip_bytes([("d/..", b"4")]))
    from pyspark.sql import SparkSession
    return read_landing(SparkSession.getActiveSession(), f"{root}/*/*")


def test_extract_is_safe_complete_and_idempotent(spark, tmp_root):
    landing = os.path.join(tmp_root, "in")
    feed = _store(landing)
    out = os.path.join(tmp_root, "out")
    os.makedirs(os.path.join(out, "keep"), exist_ok=True)
    write(out, "keep/unrelated.txt", b"stay")
    report = extract.extract(feed, out).collect()
    written = {r.relative_path for r in report if r.status == "written"}
    rejected = {r.archive_path.rsplit("/", 1)[-1] for r in report if r.status == "rejected"}
    assert rejected == {"2023-01-02.zip", "2023-01-04.zip", "2023-01-05.zip", "2023-01-06.zip",
                        "2023-01-07.zip"}
    base = landing.lstrip("/") + "/s1/2023-01-01"
    assert f"{base}/a.csv" in written and f"{base}/d/c.txt" in written
    with open(os.path.join(out, base, "a.csv"), "rb") as fh:
        assert fh.read() == b"22"
    assert os.path.isdir(os.path.join(out, base, "d"))
    with open(os.path.join(out, base, "nested.zip"), "rb") as fh:
        assert zipfile.ZipFile(fh).namelist() == ["in.csv"]
    # Unsound archives wrote nothing, nothing escaped the root, unrelated files stay.
    assert not os.path.exists(os.path.join(out, landing.lstrip("/"), "s1", "2023-01-02"))
    assert not os.path.exists(os.path.join(tmp_root, "evil.csv"))
    assert open(os.path.join(out, "keep/unrelated.txt"), "rb").read() == b"stay"
    # A rerun overwrites with the same bytes.
    again = {r.relative_path for r in extract.extract(feed, out).collect() if r.status == "written"}
    assert again == written

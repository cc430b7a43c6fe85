"""Small delivery folders built by the tests themselves (all rows made up for the tests)."""

import io
import os
import zipfile


def zip_bytes(entries):
    """A ZIP holding ``entries`` (name, bytes) in the given order, duplicates allowed."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in entries:
            zf.writestr(zipfile.ZipInfo(name, date_time=(2023, 1, 1, 0, 0, 0)), data)
    return buf.getvalue()


def write(root, rel, data, mtime=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


ORDERS_HEADER = '"order_id","customer_id","order_status","purchased_at","approved_at","carrier_at","delivered_at","estimated_delivery"'


def orders_csv(rows, header=ORDERS_HEADER, eol="\n", bom=False):
    text = header + eol + "".join(r + eol for r in rows)
    data = text.encode("utf-8")
    return (b"\xef\xbb\xbf" + data) if bom else data

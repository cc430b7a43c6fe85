"""Brute-force answers for the feed jobs, computed in plain Python from feed_files.

Independent of the library: paths use posixpath.normpath, CSVs the csv module,
typing datetime/regex parsing.
"""

import csv
import datetime as dt
import io
import posixpath
import re
import zipfile

import pyarrow.parquet as pq

SNAPS = ["customers", "products", "sellers", "geolocation", "product_category_name_translation"]


def feed_rows(tables_dir):
    return pq.read_table(f"{tables_dir}/feed_files.parquet").to_pylist()


def name_of(path):
    return path.rsplit("/", 1)[-1]


def shard_of(path):
    return path.rsplit("/", 1)[0]


def key_of(path):
    n = name_of(path)
    return n[:-4] if n.endswith(".zip") else n


def real_date(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def infos(content):
    try:
        return zipfile.ZipFile(io.BytesIO(content), metadata_encoding="utf-8").infolist()
    except Exception:
        return None


def check(name):
    """(is_safe, safe_path) by posixpath.normpath."""
    if name.startswith("/"):
        return False, None
    norm = posixpath.normpath(name) if name else "."
    if norm == "..":
        return False, None
    if norm.startswith("../"):
        return False, None
    is_dir = name.endswith("/")
    if norm == "." and not is_dir:
        return False, None
    return True, ("" if norm == "." else norm)


def entry_scan(tables_dir):
    out = []
    for r in feed_rows(tables_dir):
        if not name_of(r["path"]).endswith(".zip") or r["length"] == 0:
            continue
        inf = infos(r["content"])
        for i, info in enumerate(inf or []):
            out.append((r["path"], key_of(r["path"]), i, info.filename, info.filename.endswith("/"),
                        info.file_size))
    return out


def path_check(tables_dir):
    return [(p, i, n, *check(n)) for p, _, i, n, _, _ in entry_scan(tables_dir)]


def last_wins(tables_dir):
    best = {}
    for p, _, i, n, is_dir, size in entry_scan(tables_dir):
        safe, rel = check(n)
        if safe and not is_dir:
            best[(p, rel)] = (i, size)
    return [(p, rel, i, s) for (p, rel), (i, s) in best.items()]


def error_report(tables_dir):
    out = []
    for r in feed_rows(tables_dir):
        if not name_of(r["path"]).endswith(".zip") or r["length"] == 0:
            continue
        inf = infos(r["content"])
        if inf is None:
            out.append((r["path"], key_of(r["path"]), "corrupt", None, None))
            continue
        unsafe = sum(1 for x in inf if not check(x.filename)[0])
        out.append((r["path"], key_of(r["path"]), "unsafe_path" if unsafe else "ok", len(inf), unsafe))
    return out


def sound(content):
    inf = infos(content)
    return inf is not None and all(check(x.filename)[0] for x in inf)


def manifest(tables_dir):
    out = []
    for r in feed_rows(tables_dir):
        if r["length"] == 0:
            continue
        name, key = name_of(r["path"]), key_of(r["path"])
        if name.endswith(".zip") and real_date(key):
            kind = "daily"
        elif name in [f"{s}.zip" for s in SNAPS]:
            kind = "snapshot"
        else:
            kind = "other"
        served = kind != "other"
        out.append((r["path"], key, kind, real_date(key) if kind == "daily" else None,
                    f"brazilian-ecommerce-{key}.zip" if served else None,
                    "application/zip" if served else None, r["length"]))
    return out


def _days(start, end):
    d = dt.date.fromisoformat(start)
    while d <= dt.date.fromisoformat(end):
        yield d
        d += dt.timedelta(days=1)


def availability(tables_dir, start, end, extra):
    rows = feed_rows(tables_dir)
    present = {(shard_of(r["path"]), key_of(r["path"])) for r in rows
               if r["length"] > 0 and name_of(r["path"]).endswith(".zip")}
    out = []
    for s in {shard_of(r["path"]) for r in rows}:
        for k in [d.isoformat() for d in _days(start, end)] + extra:
            valid = real_date(k) is not None or k in SNAPS
            status = "invalid" if not valid else ("available" if (s, k) in present else "missing")
            out.append((s, k, status))
    return out


def gaps(tables_dir, start, end):
    rows = feed_rows(tables_dir)
    usable = set()
    for r in rows:
        key = key_of(r["path"])
        if not name_of(r["path"]).endswith(".zip") or not real_date(key) or not sound(r["content"]):
            continue
        if any(check(x.filename)[1] == "orders.csv" and not x.filename.endswith("/")
               for x in infos(r["content"])):
            usable.add((shard_of(r["path"]), real_date(key)))
    out = []
    for s in {shard_of(r["path"]) for r in rows}:
        run = []
        for d in list(_days(start, end)) + [None]:
            if d is not None and (s, d) not in usable:
                run.append(d)
            elif run:
                out.append((s, run[0], run[-1], len(run)))
                run = []
    return out


def late(tables_dir):
    out = []
    for r in feed_rows(tables_dir):
        key = key_of(r["path"])
        d = real_date(key)
        if r["length"] == 0 or not name_of(r["path"]).endswith(".zip") or d is None:
            continue
        due = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        deadline = due + dt.timedelta(days=1)
        mt = r["modification_time"]
        status = "late" if mt >= deadline else ("premature" if mt < due else None)
        if status:
            out.append((r["path"], d, mt, status, round((mt - due).total_seconds() / 3600, 6)))
    return out


def _ts(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        raise ValueError(text)
    return dt.datetime.fromisoformat(text)


def _date(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        raise ValueError(text)
    return dt.date.fromisoformat(text)


ORDER_TYPES = [("order_id", str), ("customer_id", str), ("order_status", str), ("purchased_at", _ts),
               ("approved_at", _ts), ("carrier_at", _ts), ("delivered_at", _ts),
               ("estimated_delivery", _date)]


def orders_load(tables_dir):
    """Good typed orders.csv rows of sound daily archives, with feed_date and path."""
    out = []
    for r in feed_rows(tables_dir):
        key = key_of(r["path"])
        if not name_of(r["path"]).endswith(".zip") or not real_date(key) or not sound(r["content"]):
            continue
        zf = zipfile.ZipFile(io.BytesIO(r["content"]), metadata_encoding="utf-8")
        last = None
        for info in zf.infolist():
            if check(info.filename)[1] == "orders.csv" and not info.filename.endswith("/"):
                last = info
        if last is None:
            continue
        text = zf.read(last).decode("utf-8-sig")
        recs = [x for x in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL) if x]
        header, body = recs[0], recs[1:]
        for rec in body:
            if len(rec) != len(header):
                continue
            cells = dict(zip(header, rec))
            try:
                vals = [None if cells.get(c) is None else f(cells[c]) for c, f in ORDER_TYPES]
            except ValueError:
                continue
            out.append((*vals, real_date(key), r["path"]))
    return out


def _int(text):
    if not re.fullmatch(r"[+-]?\d+", text) or not -2**31 <= int(text) < 2**31:
        raise ValueError(text)
    return int(text)


def _float(text):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        raise ValueError(text)
    return float(text)


S = str
TYPES = {
    "order_items.csv": [("order_id", S), ("line_no", _int), ("product_id", S), ("seller_id", S),
                        ("shipping_limit_at", _ts), ("price", _float), ("freight_value", _float)],
    "orders.csv": ORDER_TYPES,
    "payments.csv": [("order_id", S), ("payment_seq", _int), ("payment_type", S), ("installments", _int),
                     ("payment_value", _float)],
    "reviews.csv": [("review_id", S), ("order_id", S), ("score", _int), ("comment_title", S),
                    ("comment_text", S), ("created_at", _ts), ("answered_at", _ts)],
    "customers.csv": [("customer_id", S), ("customer_unique_id", S), ("zip_prefix", _int), ("city", S),
                      ("state", S)],
    "products.csv": [("product_id", S), ("category", S), ("name_length", _int), ("description_length", _int),
                     ("photos", _int), ("weight_g", _float), ("length_cm", _float), ("height_cm", _float),
                     ("width_cm", _float)],
    "sellers.csv": [("seller_id", S), ("zip_prefix", _int), ("city", S), ("state", S)],
    "geolocation.csv": [("zip_prefix", _int), ("lat", _float), ("lng", _float), ("city", S), ("state", S)],
    "product_category_name_translation.csv": [("category", S), ("category_en", S)],
}


def entry_records(content, name):
    """(header, [(record_no, typed values or None, bad column, bad value)]) of the last
    entry called ``name`` in a sound archive, else None."""
    if not sound(content):
        return None
    zf = zipfile.ZipFile(io.BytesIO(content), metadata_encoding="utf-8")
    last = None
    for info in zf.infolist():
        if check(info.filename)[1] == name and not info.filename.endswith("/"):
            last = info
    if last is None:
        return None
    text = zf.read(last).decode("utf-8-sig")
    recs = [x for x in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL) if x]
    if not recs:
        return [], []
    header, out = recs[0], []
    for no, rec in enumerate(recs[1:], start=1):
        if len(rec) != len(header):
            out.append((no, None, "*", None))
            continue
        cells = dict(zip(header, rec))
        vals, bad = [], None
        for col, f in TYPES[name]:
            raw = cells.get(col)
            try:
                vals.append(None if raw is None else f(raw))
            except ValueError:
                vals.append(None)
                bad = bad or (col, raw)
        out.append((no, None if bad else vals, bad[0] if bad else None, bad[1] if bad else None))
    return header, out


DAILY = ["order_items.csv", "orders.csv", "payments.csv", "reviews.csv"]
TABLE_OF = {"order_items.csv": "order_lines", "orders.csv": "shop_orders", "payments.csv": "payments",
            "reviews.csv": "reviews"}


def quarantine(tables_dir):
    out = []
    for r in feed_rows(tables_dir):
        for name in DAILY:
            got = entry_records(r["content"], name)
            if got:
                out += [(r["path"], name, no, col, val) for no, vals, col, val in got[1] if vals is None]
    return out


def ingest_counts(tables_dir):
    out = []
    for r in feed_rows(tables_dir):
        d = real_date(key_of(r["path"]))
        if not name_of(r["path"]).endswith(".zip") or d is None:
            continue
        for name in DAILY:
            got = entry_records(r["content"], name)
            if got and got[1]:
                good = sum(1 for x in got[1] if x[1] is not None)
                out.append((shard_of(r["path"]), d, TABLE_OF[name], good, len(got[1]) - good))
    return out


def reconciliation(tables_dir):
    out = []
    for r in feed_rows(tables_dir):
        if not name_of(r["path"]).endswith(".zip") or not real_date(key_of(r["path"])):
            continue
        if not sound(r["content"]):
            continue
        good = {}
        for name in ("orders.csv", "order_items.csv", "payments.csv"):
            got = entry_records(r["content"], name)
            good[name] = [v for _, v, _, _ in (got[1] if got else []) if v is not None]
        orders = {v[0] for v in good["orders.csv"]}
        items, paid = {}, {}
        for v in good["order_items.csv"]:
            items[v[0]] = items.get(v[0], 0.0) + v[5] + (v[6] or 0.0)
        for v in good["payments.csv"]:
            paid[v[0]] = paid.get(v[0], 0.0) + (v[4] or 0.0)
        out.append((r["path"], len(orders), sum(1 for o in orders if o not in items),
                    sum(1 for o in items if o not in orders),
                    sum(1 for o in orders if abs(paid.get(o, 0.0) - items.get(o, 0.0)) > 0.01)))
    return out


DECLARED = {name: [c for c, _ in cols] for name, cols in TYPES.items()}


def header_check(tables_dir):
    out = []
    for r in feed_rows(tables_dir):
        for name, declared in DECLARED.items():
            if not sound(r["content"]):
                continue
            zf = zipfile.ZipFile(io.BytesIO(r["content"]), metadata_encoding="utf-8")
            last = None
            for info in zf.infolist():
                if check(info.filename)[1] == name and not info.filename.endswith("/"):
                    last = info
            if last is None:
                continue
            text = zf.read(last).decode("utf-8-sig")
            header = next(csv.reader(io.StringIO(text, newline="")), [])
            missing = [c for c in declared if c not in header]
            extra = [c for c in header if c not in declared]
            if missing:
                status = "missing_columns"
            elif extra:
                status = "extra_columns"
            elif header != declared:
                status = "reordered"
            else:
                status = "match"
            out.append((r["path"], name, status, ",".join(missing), ",".join(extra)))
    return out


def snapshot_refresh(tables_dir):
    stats = {}
    for r in feed_rows(tables_dir):
        n = name_of(r["path"])
        if n not in [f"{s}.zip" for s in SNAPS] or r["length"] == 0:
            continue
        key = n[:-4]
        files, rows, bad = stats.get(key, (0, 0, 0))
        if sound(r["content"]):
            files += 1
            got = entry_records(r["content"], f"{key}.csv")
            if got:
                good = sum(1 for x in got[1] if x[1] is not None)
                rows, bad = rows + good, bad + len(got[1]) - good
        stats[key] = (files, rows, bad)
    return [(k, *v) for k, v in stats.items()]


def snapshot_customers(tables_dir):
    rows = []
    for r in feed_rows(tables_dir):
        if name_of(r["path"]) == "customers.zip":
            got = entry_records(r["content"], "customers.csv")
            if got:
                rows += [v for _, v, _, _ in got[1] if v is not None]
    return rows


def change_capture(tables_dir):
    snap = {}
    for v in snapshot_customers(tables_dir):
        snap.setdefault(v[0], set()).add(tuple(v[1:]))
    cur = {r["customer_id"]: (r["customer_unique_id"], r["zip_prefix"], r["city"], r["state"])
           for r in pq.read_table(f"{tables_dir}/buyers.parquet").to_pylist()}
    out = []
    for k in set(snap) | set(cur):
        if k in snap and len(snap[k]) >= 2:
            out.append((k, "conflict", None))
        elif k not in cur:
            out.append((k, "added", None))
        elif k not in snap:
            out.append((k, "removed", None))
        else:
            (s,) = snap[k]
            cols = [c for c, a, b in zip(["customer_unique_id", "zip_prefix", "city", "state"], s, cur[k]) if a != b]
            if cols:
                out.append((k, "changed", ",".join(cols)))
    return out


def redelivery(tables_dir):
    def version(v):
        v = list(v)
        v[2] = v[2].strip().lower() if v[2] is not None else None
        return tuple(v)

    stats = {}
    for r in pq.read_table(f"{tables_dir}/shop_orders.parquet").to_pylist():
        v = version([r[c] for c, _ in ORDER_TYPES])
        lake, feed, vs = stats.get(v[0], (0, 0, set()))
        stats[v[0]] = (lake + 1, feed, vs | {v})
    for row in orders_load(tables_dir):
        v = version(row[:8])
        lake, feed, vs = stats.get(v[0], (0, 0, set()))
        stats[v[0]] = (lake, feed + 1, vs | {v})
    return [(k, a, b, len(vs)) for k, (a, b, vs) in stats.items() if len(vs) >= 2]


def _nl(v):
    """Sort key with nulls lowest."""
    return (v is not None, v)


def upsert(tables_dir):
    cols = [c for c, _ in ORDER_TYPES]
    best = {}

    def offer(row, is_feed, feed_date, path):
        row = dict(zip(cols, row))
        row["order_status"] = row["order_status"].strip().lower() if row["order_status"] is not None else None
        key = (is_feed, _nl(feed_date), _nl(path), _nl(row["order_status"]), _nl(row["purchased_at"]),
               _nl(row["approved_at"]), _nl(row["carrier_at"]), _nl(row["delivered_at"]),
               _nl(row["customer_id"]), _nl(row["estimated_delivery"]))
        if row["order_id"] not in best or key > best[row["order_id"]][0]:
            best[row["order_id"]] = (key, row, "feed" if is_feed else "lake", feed_date)

    for r in pq.read_table(f"{tables_dir}/shop_orders.parquet").to_pylist():
        offer([r[c] for c in cols], 0, None, None)
    for row in orders_load(tables_dir):
        offer(row[:8], 1, row[8], row[9])
    return [(*[row[c] for c in cols], src, fd) for _, row, src, fd in best.values()]


def scd2(tables_dir):
    as_of = max(r["modification_time"] for r in feed_rows(tables_dir)
                if name_of(r["path"]) == "customers.zip" and sound(r["content"]))
    snap = {}
    for v in snapshot_customers(tables_dir):
        attrs = tuple(v[1:])
        if v[0] not in snap or tuple(map(_nl, attrs)) > tuple(map(_nl, snap[v[0]])):
            snap[v[0]] = attrs
    start = dt.datetime(2021, 3, 1)
    out = []
    cur = {r["customer_id"]: (r["customer_unique_id"], r["zip_prefix"], r["city"], r["state"])
           for r in pq.read_table(f"{tables_dir}/buyers.parquet").to_pylist()}
    for k in set(cur) | set(snap):
        if k in cur and k in snap and cur[k] == snap[k]:
            out.append((k, *cur[k], start, None, True))
            continue
        if k in cur:
            out.append((k, *cur[k], start, as_of, False))
        if k in snap:
            out.append((k, *snap[k], as_of, None, True))
    return out


def extracted(tables_dir):
    out = []
    for r in feed_rows(tables_dir):
        if not name_of(r["path"]).endswith(".zip") or r["length"] == 0 or not sound(r["content"]):
            continue
        zf = zipfile.ZipFile(io.BytesIO(r["content"]), metadata_encoding="utf-8")
        last = {}
        for info in zf.infolist():
            if not info.filename.endswith("/"):
                last[check(info.filename)[1]] = info
        folder = r["path"][:-4]
        out += [(f"{folder}/{rel}", zf.read(info)) for rel, info in last.items()]
    return out


def stream_sales(tables_dir):
    days = {}
    for r in feed_rows(tables_dir):
        d = real_date(key_of(r["path"]))
        if not name_of(r["path"]).endswith(".zip") or d is None:
            continue
        o = entry_records(r["content"], "orders.csv")
        i = entry_records(r["content"], "order_items.csv")
        if o is None and i is None:
            continue
        ids, n, v = days.get(d, (set(), 0, 0.0))
        ids = ids | {x[1][0] for x in (o[1] if o else []) if x[1] is not None}
        good_items = [x[1] for x in (i[1] if i else []) if x[1] is not None]
        days[d] = (ids, n + len(good_items), v + sum(x[5] for x in good_items))
    return [(d, len(ids), n, v) for d, (ids, n, v) in days.items()]


def stream_late(tables_dir):
    days = {}
    for row in orders_load(tables_dir):
        fd, p = row[8], row[3].date()
        n, late, mx = days.get(fd, (0, 0, None))
        lag = (fd - p).days
        if lag > 0:
            late += 1
            mx = lag if mx is None else max(mx, lag)
        days[fd] = (n + 1, late, mx)
    return [(d, *v) for d, v in days.items()]


def stream_quality(tables_dir):
    days = {}
    for path, key, status, n, u in error_report(tables_dir):
        mt = next(r["modification_time"] for r in feed_rows(tables_dir) if r["path"] == path)
        f, ok, bad, uns = days.get(mt.date(), (0, 0, 0, 0))
        days[mt.date()] = (f + 1, ok + (status == "ok"), bad + (status == "corrupt"), uns + (status == "unsafe_path"))
    return [(d, *v) for d, v in days.items()]


def stream_dedup(tables_dir):
    best = {}
    mtimes = {r["path"]: r["modification_time"] for r in feed_rows(tables_dir)}
    for r in feed_rows(tables_dir):
        d = real_date(key_of(r["path"]))
        if not name_of(r["path"]).endswith(".zip") or d is None:
            continue
        got = entry_records(r["content"], "orders.csv")
        for no, vals, _, _ in (got[1] if got else []):
            if vals is None:
                continue
            key = (mtimes[r["path"]], r["path"], no)
            if vals[0] not in best or key < best[vals[0]][0]:
                best[vals[0]] = (key, (*vals, d, r["path"]))
    return [v for _, v in best.values()]

"""Brute-force answers for the jobs that follow later deliveries, in plain Python from the tables."""

import csv
import datetime as dt
import io
import zipfile
from collections import Counter

import pyarrow.parquet as pq

from .feed_oracle import TYPES, _nl, check, entry_records, feed_rows, infos, key_of, name_of, real_date, shard_of

csv.field_size_limit(1 << 30)  # a delivered comment is longer than the module's default limit


def updates(tables_dir):
    return sorted(pq.read_table(f"{tables_dir}/feed_updates.parquet").to_pylist(), key=lambda r: r["delivery_no"])


def intact(content, info):
    try:
        return zipfile.ZipFile(io.BytesIO(content), metadata_encoding="utf-8").read(info)
    except Exception:
        return None


def whole(content):
    found = infos(content)
    return found is not None and all(check(i.filename)[0] and intact(content, i) is not None for i in found)


def newest(rows):
    """Newest sound daily archive of each path."""
    return {r["path"]: r for r in rows if name_of(r["path"]).endswith(".zip") and real_date(key_of(r["path"])) and whole(r["content"])}


def good(content, name):
    got = entry_records(content, name)
    return [v for _, v, _, _ in got[1] if v is not None] if got else []


def sales_mart(tables_dir, orders=None, lines=None, rows=None):
    """Per day: live orders, their lines and value."""
    stored = orders if orders is not None else pq.read_table(f"{tables_dir}/shop_orders.parquet").to_pylist()
    known = {}  # order -> feed day -> rows
    for r in stored:
        known.setdefault(r["order_id"], {}).setdefault(dt.date.min, []).append((r["order_status"], r["purchased_at"]))
    sold = {tuple(r.values()) for r in (lines if lines is not None else pq.read_table(f"{tables_dir}/order_lines.parquet").to_pylist())}
    for path, r in newest(rows if rows is not None else feed_rows(tables_dir) + updates(tables_dir)).items():
        for v in good(r["content"], "orders.csv"):
            known.setdefault(v[0], {}).setdefault(real_date(key_of(path)), []).append((v[2], v[3]))
        sold |= {tuple(v) for v in good(r["content"], "order_items.csv")}
    by_order = {}
    for line in sold:
        by_order.setdefault(line[0], []).append(line[5])
    days = {}
    for order, versions in known.items():
        current = versions[max(versions)]
        status = max(s.strip().lower() for s, _ in current)
        if status not in ("canceled", "unavailable"):
            day, own = min(t for _, t in current).date(), by_order.get(order, [])
            a, b, c = days.get(day, (0, 0, 0.0))
            days[day] = (a + 1, b + len(own), c + sum(own))
    return [(d, *v) for d, v in days.items()]


def redelivery_totals(rows):
    days = {}
    for path, r in newest(rows).items():
        folders, orders, prices = days.setdefault(real_date(key_of(path)), (set(), set(), []))
        folders.add(shard_of(path))
        orders |= {v[0] for v in good(r["content"], "orders.csv")}
        prices += [v[5] for v in good(r["content"], "order_items.csv")]
    return [(d, len(f), len(o), len(p), float(sum(p))) for d, (f, o, p) in days.items()]


def product_history(tables_dir):
    came = [(r["modification_time"], -1, r) for r in feed_rows(tables_dir)]
    came += [(r["modification_time"], r["delivery_no"], r) for r in updates(tables_dir)]
    came = [x for x in came if name_of(x[2]["path"]) == "products.zip" and whole(x[2]["content"])
            and entry_records(x[2]["content"], "products.csv") is not None]
    columns, start = [c for c, _ in TYPES["products.csv"]], dt.datetime(2021, 3, 1)
    now = {r["product_id"]: (tuple(r[c] for c in columns[1:]), start)
           for r in pq.read_table(f"{tables_dir}/products.parquet").to_pylist()}
    closed = []
    for day in sorted({t.date() for t, _, _ in came}):
        as_of = max(t for t, _, _ in came if t.date() == day)
        latest = {}
        for t, _, r in sorted((x for x in came if x[0].date() <= day), key=lambda x: (x[0].date(), x[1])):
            latest[shard_of(r["path"])] = r
        state = {}
        for r in latest.values():
            for v in good(r["content"], "products.csv"):
                row = tuple(v[1:])
                if v[0] not in state or tuple(map(_nl, row)) > tuple(map(_nl, state[v[0]])):
                    state[v[0]] = row
        for key in [k for k, (row, _) in now.items() if state.get(k) != row]:
            closed.append((key, *now[key][0], now[key][1], as_of, False))
            del now[key]
        for key, row in state.items():
            now.setdefault(key, (row, as_of))
    return closed + [(k, *row, since, None, True) for k, (row, since) in now.items()]


def entry_blocks(tables_dir, names, size):
    out = []
    for r in updates(tables_dir):
        for i, info in enumerate((infos(r["content"]) or []) if r["path"].endswith(".zip") else []):
            if info.filename.endswith("/") or check(info.filename)[1] not in names:
                continue
            body = intact(r["content"], info)
            blocks = [None] if body is None else [body[k:k + size] for k in range(0, len(body) or 1, size)]
            out += [(r["delivery_no"], r["path"], i, info.filename, k, b, b is not None) for k, b in enumerate(blocks)]
    return out


def lake_versions(tables_dir):
    """Each version's whole tables, compared with those of the version before."""
    entries = {"shop_orders": "orders.csv", "order_lines": "order_items.csv", "payments": "payments.csv", "reviews": "reviews.csv"}
    steps = [(None, newest(feed_rows(tables_dir)))]
    steps += [(r["delivery_no"], found) for r in updates(tables_dir) if (found := newest([r]))]
    held, before, out = {}, {t: Counter() for t in entries}, []
    for version, (number, found) in enumerate(steps, 1):
        for path, r in found.items():
            held[path] = {t: Counter(map(tuple, good(r["content"], e))) for t, e in entries.items()}
        for t in entries:
            now = sum((tables[t] for tables in held.values()), Counter())
            out.append((version, t, number, now.total(), (now - before[t]).total(), (before[t] - now).total()))
            before[t] = now
    return out

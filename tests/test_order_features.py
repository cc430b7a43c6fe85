"""Wide orders and sellers' records on rows that contradict each other, repeat or lack values."""

import datetime as dt
import re

from feedlake.config import session_setting
from feedlake.operators import order_features

from .helpers import canon


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 1, day, hour)


ORDERS = "order_id string, purchased_at timestamp_ntz, delivered_at timestamp_ntz, estimated_delivery date"
ORDER_ROWS = [
    ("a", _at(1), _at(3), dt.date(2023, 1, 2)),
    ("a", _at(1), _at(3), dt.date(2023, 1, 2)),
    ("b", _at(3, 1), _at(2), dt.date(2023, 1, 9)),  # delivered before it was bought
    ("c", _at(3, 1), None, None),  # bought at the same moment
    ("d", _at(3, 2), _at(3, 3), None),
    ("e", None, _at(3, 1), dt.date(2023, 1, 1)),  # others learn of its delivery
    ("f", _at(9), _at(9), dt.date(2023, 1, 9)),
    (None, _at(1), _at(2), dt.date(2023, 1, 9)),
]
SOLD = [("a", "s"), ("a", "s"), ("a", "t"), ("b", "s"), ("c", "s"), ("d", "s"), ("e", "s"), ("f", "s"), ("f", None), (None, "s"), ("x", "s")]
REVIEW_ROWS = [
    ("1", "a", 5, _at(3)), ("1", "a", 5, _at(3)), ("2", "a", 2, _at(3)), ("3", "a", 1, None), ("4", "b", 1, _at(3)),  # answered before it was bought
    ("5", "d", None, _at(4)), ("6", "e", 4, _at(3, 2)), ("7", "x", 3, _at(1)), ("8", None, 3, _at(1)),
]


def _expected() -> list[tuple]:
    """Every order of every seller against all others."""
    orders = {r[0]: r[1:] for r in ORDER_ROWS if r[0]}
    sold = {(o, s) for o, s in SOLD if o in orders and s}
    out = []
    for order, seller in sold:
        bought = orders[order][0]
        if bought is None:
            continue
        others = [orders[o] for o, s in sold if s == seller and o != order]
        ids = [o for o, s in sold if s == seller and o != order]
        delivered = [(d, e) for _, d, e in others if d and d < bought]
        late = [d for d, e in delivered if e and d.date() > e]
        scores = [r[2] for r in set(REVIEW_ROWS) if r[1] in ids and r[3] and r[3] < bought and r[2] is not None]
        out.append((order, seller, bought, sum(p is not None and p < bought for p, _, _ in others), len(delivered),
                    len(late) / len(delivered) if delivered else None, sum(scores) / len(scores) if scores else None))
    return out


def _shuffles(df) -> int:
    """Shuffles that the finished ``df`` wrote; those read again count once."""
    plan = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    return len(re.findall(r"(?<!Reused)Exchange hashpartitioning", re.sub(r"ReusedExchange .*", "", plan)))


def test_seller_records_on_odd_rows_with_few_shuffles(spark):
    orders = spark.createDataFrame(ORDER_ROWS, ORDERS)
    lines = spark.createDataFrame(SOLD, "order_id string, seller_id string")
    reviews = spark.createDataFrame(REVIEW_ROWS, "review_id string, order_id string, score int, answered_at timestamp_ntz")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        got = order_features.seller_records(orders, lines, reviews)
        assert canon(got.collect()) == canon(_expected())
        assert _shuffles(got) <= 9
        assert order_features.seller_records(orders.limit(0), lines, reviews).count() == 0
        assert order_features.seller_records(orders, lines, reviews.limit(0)).count() == len(_expected())

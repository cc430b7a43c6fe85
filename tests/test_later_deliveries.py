"""Jobs that follow corrections, further folders and damaged archives, against brute force."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from feedlake.plans.common import updates
from feedlake.streaming import redelivery_stream

from . import update_oracle
from .helpers import canon
from .zips import write

LINES = "order_id,line_no,product_id,seller_id,shipping_limit_at,price,freight_value\n"


def _order(key, bought, status="created"):
    return f'"{key}","c","{status}","{bought}",,,,"2023-02-01"'


@pytest.mark.parametrize("files", [1, 50])
def test_stream_takes_back_what_was_replaced(spark, sf01, tmp_root, files):
    rows = updates(spark, sf01)
    middle = rows.count() // 2
    for part in (F.col("delivery_no") <= middle, F.col("delivery_no") > middle):
        rows.where(part).repartitionByRange(4, "delivery_no").write.mode("append").parquet(f"{tmp_root}/in")
        arrivals = redelivery_stream.numbered_arrivals(spark, f"{tmp_root}/in", files)
        for query in redelivery_stream.redelivery_queries(arrivals, f"{tmp_root}/state", f"{tmp_root}/out"):
            query.awaitTermination()
    got = redelivery_stream.read_redelivery_totals(spark, f"{tmp_root}/out").collect()
    assert canon(got) == canon(update_oracle.redelivery_totals(update_oracle.updates(sf01)))
    assert redelivery_stream.read_archive_verdicts(spark, f"{tmp_root}/out").where("status <> 'ok'").count() > 0

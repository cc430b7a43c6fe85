"""Graph jobs against plain-Python brute force."""

import itertools


def test_large_orders_are_split_without_changing_pairs(spark):
    from pyspark.sql import functions as F

    from feedlake.operators.graph import copurchase_pairs

    # Made-up lines: one order with 60 products, a few small orders sharing some of them.
    rows = [("big", f"p{i:02d}") for i in range(60)] + [("s1", "p01"), ("s1", "p02"), ("s2", "p01"),
                                                         ("s2", "p02"), ("s2", "p59"), ("s3", "q")]
    lines = spark.createDataFrame(rows, "order_id string, product_id string")
    for min_orders in (1, 2):
        whole = {tuple(r) for r in copurchase_pairs(lines, min_orders, block_products=1000).collect()}
        split = {tuple(r) for r in copurchase_pairs(lines, min_orders, block_products=7).collect()}
        assert whole == split
    assert len({tuple(r) for r in copurchase_pairs(lines, 1, 7).collect()}) == 60 * 59 // 2
    got = {(r.product_a, r.product_b): r.n_orders for r in copurchase_pairs(lines, 2, 7).collect()}
    assert got == {("p01", "p02"): 3, ("p01", "p59"): 2, ("p02", "p59"): 2}

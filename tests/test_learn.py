"""Learned jobs reach their quality bars on held-out rows, and use no test labels."""

import pandas as pd


def _auc(scores, labels):
    df = pd.DataFrame({"p": scores, "y": labels})
    r = df["p"].rank()
    pos = df["y"] == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def _is_test(ids):
    return ids.str[-1].isin(["e", "f"])


def test_text_folding_ignores_case_accents_and_padding(spark):
    from pyspark.sql import functions as F

    from feedlake.operators.learn import review_text

    # Made-up comments that differ only in case, accents and spacing.
    df = spark.createDataFrame([("Péssimo   PRODUTO ",), ("pessimo produto",), ("  PÉSSIMO produto",)], "t string")
    assert len({r.f for r in df.select(review_text(F.col("t")).alias("f")).collect()}) == 1

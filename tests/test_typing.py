"""Strict typing of CSV cells: exact forms only, impossible values rejected, never an error."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.csvtext import strict_cast

CASES = [
    (T.IntegerType(), "42", 42), (T.IntegerType(), "-7", -7), (T.IntegerType(), "+3", 3),
    (T.IntegerType(), " 5", None), (T.IntegerType(), "1.0", None), (T.IntegerType(), "1e3", None),
    (T.IntegerType(), "2147483648", None), (T.IntegerType(), "N/A", None), (T.IntegerType(), "", None),
    (T.DoubleType(), "1.5", 1.5), (T.DoubleType(), "-0.25", -0.25), (T.DoubleType(), "3", 3.0),
    (T.DoubleType(), "1E-7", 1e-7), (T.DoubleType(), ".5", 0.5), (T.DoubleType(), "39,94", None),
    (T.DoubleType(), "NaN", None), (T.DoubleType(), "1.2.3", None),
    (T.DateType(), "2023-02-28", dt.date(2023, 2, 28)), (T.DateType(), "2023-02-30", None),
    (T.DateType(), "2023-2-7", None), (T.DateType(), "2023-02-28 00:00:00", None),
    (T.TimestampNTZType(), "2023-01-07 08:00:00", dt.datetime(2023, 1, 7, 8)),
    (T.TimestampNTZType(), "2023-01-07 08:00:00.5", dt.datetime(2023, 1, 7, 8, 0, 0, 500000)),
    (T.TimestampNTZType(), "2023-01-07 08:00:00.000001", dt.datetime(2023, 1, 7, 8, 0, 0, 1)),
    (T.TimestampNTZType(), "2023-01-07 08:00:00.0000001", None),
    (T.TimestampNTZType(), "2023-01-07T08:00:00", None), (T.TimestampNTZType(), "07/01/2023 10:00", None),
    (T.TimestampNTZType(), "2023-01-07 25:00:00", None), (T.TimestampNTZType(), "2023-01-07", None),
    (T.StringType(), "  kept as is ", "  kept as is "),
]


def test_strict_cast(spark):
    df = spark.createDataFrame([(i, raw) for i, (_, raw, _) in enumerate(CASES)], "i int, raw string")
    cols = [strict_cast(F.col("raw"), t).alias(f"c{i}") for i, (t, _, _) in enumerate(CASES)]
    rows = {r.i: r for r in df.select("i", *cols).collect()}
    for i, (_, raw, expected) in enumerate(CASES):
        assert rows[i][f"c{i}"] == expected, (raw, expected)

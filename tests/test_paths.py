"""Entry-path safety: the Spark expression and the in-task Python rule agree."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.functions.paths import entry_is_safe, entry_safe_path, normalize_entry

CASES = [
    ("K.csv", True, "K.csv"), ("./d//K.csv", True, "d/K.csv"), ("d/../K.csv", True, "K.csv"),
    ("../K.csv", False, None), ("d/../../K.csv", False, None), ("/abs/K.csv", False, None),
    ("a..b.csv", True, "a..b.csv"), ("d/", True, "d"), ("../out/a.csv", False, None),
    ("d/..", False, None), ("..\\a.csv", True, "..\\a.csv"), ("x/../b.csv", True, "b.csv"),
    ("/etc/a.csv", False, None), ("./", True, ""), ("a/./b/../c", True, "a/c"),
]


def test_known_cases_python():
    for name, safe, path in CASES:
        assert normalize_entry(name) == (safe, path), name


def _spark_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "entry_name string")
    rows = df.select("entry_name", entry_is_safe(F.col("entry_name")).alias("s"),
                     entry_safe_path(F.col("entry_name")).alias("p")).collect()
    return {r.entry_name: (r.s, r.p) for r in rows}


def test_known_cases_spark(spark):
    got = _spark_rule(spark, [c[0] for c in CASES])
    for name, safe, path in CASES:
        assert got[name] == (safe, path), name


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", ".", "..", "", "é", "c.csv", "\\"]),
                         min_size=0, max_size=6).map("/".join), min_size=200, max_size=200))
def test_spark_and_python_agree(spark, names):
    got = _spark_rule(spark, names)
    for n in names:
        assert got[n] == normalize_entry(n), n

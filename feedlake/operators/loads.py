"""Typed tables out of delivered archives, with their rejected records.

:func:`feedlake.sources.archives.read_csv_entries` turns every wanted CSV entry
of every sound archive into text records in one pass over the archive bytes.
Here those records are typed with the lake's declared schemas, entirely in
Spark expressions: a record is *good* when every non-null cell matches its
type exactly, else *bad*, and a bad record keeps the first failing column and
its text for the quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.csvtext import strict_cast
from feedlake.functions.paths import delivery_key, delivery_kind, file_name, strict_date
from feedlake.schemas import ENTRY_TABLES, LAKE_SCHEMAS, SNAPSHOTS
from feedlake.sources.archives import read_csv_entries


def daily_archives(feed: DataFrame) -> DataFrame:
    """Files named ``<real yyyy-MM-dd date>.zip``."""
    return feed.where(delivery_kind("path") == "daily")


def snapshot_archives(feed: DataFrame, names: list[str] | None = None) -> DataFrame:
    wanted = [f"{n}.zip" for n in (names or list(SNAPSHOTS))]
    return feed.where(file_name("path").isin(wanted))


def raw_records(feed: DataFrame, entry_names: list[str]) -> DataFrame:
    """Text records of the named entries (see :func:`read_csv_entries`)."""
    declared = {e: LAKE_SCHEMAS[ENTRY_TABLES[e]].names for e in entry_names}
    return read_csv_entries(feed, declared)


def _typed_columns(schema: T.StructType) -> list[tuple[str, Column, Column]]:
    """(name, raw text, typed value) per declared column."""
    out = []
    for j, field in enumerate(schema.fields):
        raw = F.col(f"c{j}")
        out.append((field.name, raw, strict_cast(raw, field.dataType)))
    return out


def type_records(raw: DataFrame, entry_name: str) -> DataFrame:
    """Typed records of one entry name, with ``is_bad``, ``bad_column`` and ``bad_value``.

    Keeps ``archive_path``, ``modification_time``, ``entry_name`` and ``record_no``
    and adds ``feed_date`` (the archive's day; null for snapshots).  A record
    with the wrong number of fields is bad with column ``*`` and no value.
    A ``delivery_no`` is kept too.
    """
    schema = LAKE_SCHEMAS[ENTRY_TABLES[entry_name]]
    cols = _typed_columns(schema)
    failed = [(name, rawc, rawc.isNotNull() & typed.isNull()) for name, rawc, typed in cols]
    shape = F.col("bad_shape")
    any_failed = reduce(lambda a, b: a | b, [f for _, _, f in failed])
    bad_column = F.when(shape, F.lit("*")).otherwise(
        F.coalesce(*[F.when(f, F.lit(name)) for name, _, f in failed]))
    bad_value = F.when(~shape, F.coalesce(*[F.when(f, rawc) for _, rawc, f in failed]))
    return (raw.where(F.col("entry_name") == entry_name)
            .select("archive_path", "modification_time", "entry_name", "record_no",
                    *[c for c in raw.columns if c == "delivery_no"], strict_date(delivery_key("archive_path")).alias("feed_date"),
                    *[typed.alias(name) for name, _, typed in cols],
                    (shape | any_failed).alias("is_bad"),
                    bad_column.alias("bad_column"), bad_value.alias("bad_value")))


def good_rows(typed: DataFrame, table: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The declared columns (then ``extra``) of the good records."""
    return typed.where(~F.col("is_bad")).select(*LAKE_SCHEMAS[table].names, *extra)


def quarantine(typed: DataFrame) -> DataFrame:
    """Where and why each bad record was rejected."""
    return typed.where(F.col("is_bad")).select(
        "archive_path", "entry_name", "record_no",
        F.col("bad_column").alias("column_name"), F.col("bad_value").alias("raw_value"), "feed_date")


def load_table(feed: DataFrame, entry_name: str, daily: bool = True,
               keys: list[str] | None = None) -> DataFrame:
    """Typed good rows of one entry out of all sound (daily) archives, or of the
    deliveries named in ``keys`` (filtered before any archive is opened).

    Columns: the table's declared columns, ``feed_date`` and ``archive_path``.
    """
    source = daily_archives(feed) if daily else feed
    if keys is not None:
        source = source.where(delivery_key("path").isin(list(keys)))
    typed = type_records(raw_records(source, [entry_name]), entry_name)
    return good_rows(typed, ENTRY_TABLES[entry_name], ("feed_date", "archive_path"))


def header_check(feed: DataFrame) -> DataFrame:
    """Compare each delivered CSV's header with its table's declared columns.

    Reads only the first record of each entry (see :func:`read_headers`).
    ``missing`` lists declared columns absent from the header, ``extra`` the
    undeclared header columns; status is ``missing_columns``, ``extra_columns``,
    ``reordered`` or ``match``.
    """
    from feedlake.sources.archives import read_headers

    headers = read_headers(feed, list(ENTRY_TABLES))
    declared = F.create_map(*[x for e, t in ENTRY_TABLES.items()
                              for x in (F.lit(e), F.array(*[F.lit(c) for c in LAKE_SCHEMAS[t].names]))])
    dec = declared[F.col("entry_name")]
    hdr = F.col("header")
    missing = F.filter(dec, lambda c: ~F.array_contains(hdr, c))
    extra = F.filter(hdr, lambda c: ~F.array_contains(dec, c))
    common_in_header = F.filter(hdr, lambda c: F.array_contains(dec, c))
    common_declared = F.filter(dec, lambda c: F.array_contains(hdr, c))
    status = (F.when(F.size(missing) > 0, F.lit("missing_columns"))
              .when(F.size(extra) > 0, F.lit("extra_columns"))
              .when(common_in_header != common_declared, F.lit("reordered"))
              .otherwise(F.lit("match")))
    return headers.select("archive_path", "entry_name", status.alias("status"),
                          F.array_join(missing, ",").alias("missing"),
                          F.array_join(extra, ",").alias("extra"))


def quarantine_summary(feed: DataFrame, entry_names: list[str]) -> DataFrame:
    """Rejected records of the named entries, summarised per table, column and problem.

    ``problem`` is ``wrong_field_count`` (column ``*``) or ``unparsable``;
    with the number of records and archives affected, the first archive and
    the smallest offending text as an example.  One pass over the archives.
    """
    raw = raw_records(feed, entry_names)
    parts = [quarantine(type_records(raw, n)).withColumn("table_name", F.lit(ENTRY_TABLES[n]))
             for n in entry_names]
    bad = parts[0]
    for p in parts[1:]:
        bad = bad.unionByName(p)
    problem = F.when(F.col("column_name") == "*", "wrong_field_count").otherwise("unparsable")
    return (bad.groupBy("table_name", "column_name", problem.alias("problem"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("archive_path").alias("n_archives"),
                 F.min("archive_path").alias("first_archive"),
                 F.min("raw_value").alias("example_value")))

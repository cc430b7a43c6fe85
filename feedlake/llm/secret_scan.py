"""Credentials in texts, told apart from examples by how many owners use them.

Patterns find assigned passwords and tokens, access key ids, long hexadecimal values and
other random-looking values.  A value that stands in the texts of many owners has been
copied around: it is an example from some manual.  One that only a single owner or two
use is likely alive.  So every value of the corpus is hashed and counted by distinct
repositories and owners, and each text's values get the verdict of the whole corpus.

Values themselves never leave the tasks that read the texts; only their hashes do.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import fresh_dir

#: Kinds with exact rules, in order: pattern, the group that is the value, its least length, and texts of
#: which one must occur in the lower-cased text.  Possessive quantifiers keep the time linear.
KINDS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)"""),
               1, 6, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    "access": (re.compile("AKIA[A-Z0-9]++"), 0, 20, ("akia",)),
    "hex": (re.compile("[0-9a-f]{24,}+"), 0, 24, ("",)),
}
#: Values without a fixed form, reported only if few owners use them.
OTHER, _OTHER_VALUE = "random", re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
#: A value that so many owners use is an example.
MANY_OWNERS = 3
#: Bits of information per character from which a value looks random, and the least length to tell.
LEAST_ENTROPY, LEAST_LENGTH = 3.0, 12

#: A match: its place, its kind's place in the list of kinds, a hash of the value, and whether that looks random.
SPANS = "array<struct<start: int, place: int, end: int, kind: string, value: binary, random: boolean>>"
_SPAN = pa.struct([("start", pa.int32()), ("place", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                   ("value", pa.binary()), ("random", pa.bool_())])


def looks_random(value: str) -> bool:
    """Whether a value has the spread of characters, digits among them, of a generated one."""
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return n >= LEAST_LENGTH and entropy >= LEAST_ENTROPY and any(c.isdigit() for c in value)


def find_values(text: str) -> list[dict]:
    """The matches of a text, by start and kind.

    Places are code points, the end exclusive.  Matches of one kind do not overlap; those of the kind
    ``random`` overlap no others.
    """
    found, lower = [], text.lower()
    for place, (kind, (pattern, group, least, needed)) in enumerate(KINDS.items()):
        if any(word in lower for word in needed):
            found += [(m.start(), place, m.end(), kind, m[group]) for m in pattern.finditer(text)
                      if len(m[group]) >= least]
    for m in _OTHER_VALUE.finditer(text):
        value = m[0]
        mixed = re.search("[a-z]", value) and re.search("[A-Z]", value) and len(re.findall("[0-9]", value)) >= 3
        if mixed and looks_random(value) and all(m.end() <= s or e <= m.start() for s, _, e, _, _ in found):
            found.append((m.start(), len(KINDS), m.end(), OTHER, value))
    return [{"start": start, "place": place, "end": end, "kind": kind, "random": looks_random(value),
             "value": hashlib.blake2b(value.encode(), digest_size=12).digest()}
            for start, place, end, kind, value in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [find_values(t.as_py() or "") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "repository", "owner")),
                                          pa.array(spans, pa.list_(_SPAN))], ["doc_id", "repository", "owner", "found"])


def ownership(values: DataFrame) -> DataFrame:
    """``value``, ``n_repositories`` and ``n_owners`` that use it, from ``value``, ``repository`` and ``owner``.

    Counted in steps that each combine rows before they are shuffled, so a value that stands everywhere
    is no burden.  A null owner or repository counts as one of its own.
    """
    return (values.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("value", "owner").agg(F.count("*").alias("n"))
            .groupBy("value").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")))


def scan(documents: DataFrame, repository: str, owner: str, many_owners: int = MANY_OWNERS) -> DataFrame:
    """Secrets of every text: ``doc_id`` and ``found``, an array of spans with the verdict of the corpus.

    A span has ``start``, ``end`` (code points, exclusive), ``kind``, ``n_repositories``, ``n_owners`` and
    ``live``: it looks random and fewer than ``many_owners`` owners use it.  Values of the kind ``random`` are
    only kept if they are live.  Null and empty texts have an empty array; repeated rows each have their own.
    """
    spark, path = documents.sparkSession, fresh_dir(documents.sparkSession, "secrets")
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(repository).cast("string").alias("repository"),
                      F.col(owner).cast("string").alias("owner"), "text")
     .mapInArrow(_scan, f"doc_id long, repository string, owner string, found {SPANS}")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    values = rows.select("row", "repository", "owner", F.explode("found").alias("span")).select("*", "span.value")
    live = F.col("span.random") & (F.col("n_owners") < many_owners)
    span = F.struct("span.start", "span.place", "span.end", "span.kind", "n_repositories", "n_owners", live.alias("live"))
    judged = (values.join(ownership(values), "value").select("row", span.alias("span"))
              .where(F.col("span.live") | (F.col("span.kind") != OTHER))
              .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("judged")))
    return rows.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce(
        F.expr("transform(judged, s -> struct(s.start, s.end, s.kind, s.n_repositories, s.n_owners, s.live))"),
        F.expr("array()")).alias("found"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the exact kinds, a digest of their places, all spans and the live ones.

    The documents' sources are their owners, and each document is a repository of its source.
    """
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet"), repository="doc_id", owner="source")

    def joined(which: str) -> Column:
        return F.expr(f"array_join(transform(filter(found, s -> {which}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    return found.select(
        "doc_id", *[F.expr(f"size(filter(found, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(f"s.kind <> '{OTHER}'"), 256).alias("base_sha256"), joined("true").alias("spans"),
        joined("s.live").alias("live_spans"))

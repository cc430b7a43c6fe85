"""Removing passages that already stand in an earlier document, byte for byte.

A byte goes if a ``LENGTH``-byte string over it also starts in a document with a
smaller doc_id.  Candidates are narrowed in three exact steps before strings are compared:

1. Whole copies of an earlier document go at once.
2. Every ``LENGTH``-byte string has an anchor: the 24 bytes in it with the smallest hash.
   Equal strings have equal anchors, so strings whose anchor stands in one document only
   cannot repeat.
3. The strings of one anchor are a short fragment of text.  Equal fragments are folded; a
   fragment that is then alone with its anchor repeats as a whole.

What is left is cut into partitions by anchor; in each, Burrows-Wheeler transforms of shards
are merged to find the repeated strings and the first document of each, some anchors at a time.
An anchor with very many fragments, such as a common short line in ever new surroundings, is not
held by one task: its strings are spread by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small, fresh_dir, shuffles_freed
from feedlake.llm.burrows_wheeler import first_sources
from feedlake.llm.wordhash import mix, row_chunks, utf8

LENGTH, ANCHOR = 50, 24
#: Fragments of an anchor beyond which its strings are spread.
CROWDED = 10_000
#: Fragments taken at a time to merge their transforms: few enough for a processor's cache.
MERGED = 10_000
RUNS = "key_a long, key_b long, runs array<struct<from:long,to:long,source:long>>"


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fragments of the texts ``data[bounds[i]:bounds[i + 1]]``: anchor hash, text, first byte and end.

    A fragment spans the strings that start next to each other and have the same anchor.
    """
    none = np.zeros(0, np.int64)
    first, last = int(bounds[0]), int(bounds[-1])
    size = last - first
    if size < LENGTH:
        return none.view(np.uint64), none, none, none
    data, bounds = data[first:last], bounds - first
    eight = np.ndarray((size - 7,), "<u8", np.ascontiguousarray(data).data, strides=(1,)).copy()
    n = size - ANCHOR + 1
    grams = mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[8:n + 8]) ^ eight[16:n + 16] * np.uint64(0xC2B2AE3D27D4EB4F)
    grams = mix(grams)
    place_bits = np.uint64(size.bit_length())
    low = (grams >> place_bits << place_bits) | np.arange(n, dtype=np.uint64)  # ties: the leftmost
    width, have = LENGTH - ANCHOR + 1, 1
    while 2 * have <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    low = np.minimum(low[:len(low) - (width - have)], low[width - have:]) if width > have else low
    at = (low & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)  # anchor of the string at each byte
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(at)]
    fits = np.arange(len(at)) + LENGTH <= bounds[text + 1]
    begins = fits.copy()
    begins[1:] &= (at[1:] != at[:-1]) | ~fits[:-1]
    ends = fits.copy()
    ends[:-1] &= (at[:-1] != at[1:]) | ~fits[1:] | (text[1:] != text[:-1])
    begins[1:] |= fits[1:] & (text[1:] != text[:-1])
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    own = text[begins]
    return grams[at[begins]], own, begins - bounds[own], ends + LENGTH - bounds[own]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        data, bounds = utf8(batch.column("text"))
        for a, b in row_chunks(bounds):
            anchor, text, _, _ = anchors(data, bounds[a:b + 1])
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(ids[a:b][text])],
                                             ["anchor", "doc_id"])


def _fragment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, shared = batch.column("doc_id").to_numpy(), batch.column("shared")
        data, bounds = utf8(batch.column("text"))
        for a, b in row_chunks(bounds):
            anchor, text, begin, end = anchors(data, bounds[a:b + 1])
            wanted = np.unique(shared.slice(a, b - a).flatten().to_numpy()).view(np.uint64)
            kept = np.flatnonzero(np.isin(anchor, wanted))
            start = bounds[a:b][text[kept]]
            fragments = [data[s + x:s + y].tobytes() for s, x, y in zip(start, begin[kept], end[kept], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[kept].view(np.int64)), pa.array(ids[a:b][text[kept]]), pa.array(begin[kept]),
                 pa.array(fragments, pa.binary())], ["anchor", "doc_id", "begin", "fragment"])


def _whole_anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Join batches sorted by anchor to tables of about ``size`` rows that part no anchor."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= size:
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield table.slice(0, cut)
                held, n = table.slice(cut).to_batches(), n - cut
    if n:
        yield pa.Table.from_batches(held)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per fragment, the runs of its strings that have the same first document."""
    for table in _whole_anchors(batches, MERGED):
        yield from _merged(table)


def _merged(table: pa.Table) -> list[pa.RecordBatch]:
    anchor, first = (table.column(c).to_numpy() for c in ("anchor", "first_doc"))
    met = np.zeros(len(anchor), bool)  # other fragments have the same anchor
    met[1:] = anchor[1:] == anchor[:-1]
    met[:-1] |= met[1:]
    strings = pc.binary_length(table.column("fragment")).to_numpy().astype(np.int64) - LENGTH + 1
    begins = np.cumsum(strings) - strings
    sources = np.repeat(first, strings)
    if met.any():
        texts = table.column("fragment").filter(pa.array(met)).to_pylist()
        sources[np.repeat(met, strings)] = np.concatenate(first_sources(texts, first[met], LENGTH))
    new = np.ones(len(sources), bool)
    new[1:] = sources[1:] != sources[:-1]
    new[begins] = True
    start = np.flatnonzero(new)
    offset = np.repeat(begins, strings)[start]
    runs = pa.StructArray.from_arrays(
        [pa.array(start - offset), pa.array(np.append(start[1:], len(sources)) - offset), pa.array(sources[start])],
        ["from", "to", "source"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, np.append(begins, len(sources))), pa.int32()), runs)
    return pa.table({"key_a": table.column("key_a"), "key_b": table.column("key_b"),
                     "runs": lists}).to_batches(max_chunksize=10_000)


def _spread_repeats(fragments: DataFrame, path: str) -> DataFrame:
    """The repeated strings of ``fragments`` as runs, found string by string; no task needs all of an anchor."""
    spark = fragments.sparkSession
    (fragments.groupBy("key_a", "key_b", "fragment").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
     .write.parquet(f"{path}/crowded-fragments"))
    strings = (spark.read.parquet(f"{path}/crowded-fragments")
               .select("*", F.explode(F.sequence(F.lit(0), F.length("fragment") - LENGTH)).alias("at"))
               .withColumn("string", F.substring("fragment", F.col("at") + 1, F.lit(LENGTH)))
               .select("key_a", "key_b", "first_doc", "last_doc", F.col("at").cast("long").alias("at"),
                       F.xxhash64("string").alias("string_a"), F.xxhash64(F.lit(1), "string", F.lit(2)).alias("string_b")))
    (strings.groupBy("string_a", "string_b").agg(F.min("first_doc").alias("source"), F.max("last_doc").alias("last"))
     .where("source < last").drop("last").write.parquet(f"{path}/crowded-strings"))
    repeated = broadcast_if_small(spark.read.parquet(f"{path}/crowded-strings"))
    run = F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to"), "source")
    return strings.join(repeated, ["string_a", "string_b"]).groupBy("key_a", "key_b").agg(F.collect_list(run).alias("runs"))


@shuffles_freed
def repeated_passages(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, spans): byte ranges [from, to) of each text that an earlier one holds; may overlap.

    ``documents`` has non-null ``doc_id`` and ``text``, no text twice.  Documents without any are left out.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "repeated-spans")
    documents.mapInArrow(_anchor_rows, "anchor long, doc_id long").write.parquet(f"{path}/anchors")
    anchor = spark.read.parquet(f"{path}/anchors")
    # Folded before the shuffle, so an anchor that most documents hold is a few rows.
    (anchor.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
     .where("low < high").select("anchor").write.parquet(f"{path}/common"))
    common = broadcast_if_small(spark.read.parquet(f"{path}/common"))
    (anchor.join(common, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
     .write.parquet(f"{path}/shared"))
    shared = broadcast_if_small(spark.read.parquet(f"{path}/shared"))
    keys = [F.xxhash64("fragment").alias("key_a"), F.xxhash64(F.lit(1), "fragment", F.lit(2)).alias("key_b")]
    (documents.join(shared, "doc_id").mapInArrow(
        _fragment_rows, "anchor long, doc_id long, begin long, fragment binary")
     .select("*", *keys).write.parquet(f"{path}/fragments"))
    fragments = spark.read.parquet(f"{path}/fragments")
    (fragments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded).select("anchor")
     .write.parquet(f"{path}/crowded"))
    many = broadcast_if_small(spark.read.parquet(f"{path}/crowded"))
    distinct = (fragments.join(many, "anchor", "left_anti").repartition("anchor")
                .groupBy("anchor", "key_a", "key_b", "fragment").agg(F.min("doc_id").alias("first_doc"))
                .sortWithinPartitions("anchor"))
    distinct.mapInArrow(_repeats, RUNS).write.parquet(f"{path}/runs")
    if not many.isEmpty():
        _spread_repeats(fragments.join(many, "anchor", "left_semi"), path).write.mode("append").parquet(f"{path}/runs")
    runs = spark.read.schema(RUNS).parquet(f"{path}/runs")
    return (fragments.select("doc_id", "begin", "key_a", "key_b").join(runs, ["key_a", "key_b"])
            .select("doc_id", "begin", F.expr("filter(runs, r -> r.source < doc_id)").alias("runs"))
            .where(F.size("runs") > 0).select("doc_id", "begin", F.explode("runs").alias("r"))
            .groupBy("doc_id").agg(F.collect_list(F.struct(
                (F.col("begin") + F.col("r.from")).alias("from"),
                (F.col("begin") + F.col("r.to") + LENGTH - 1).alias("to"))).alias("spans")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = utf8(batch.column("text"))
        out = []
        for i, (copy, spans) in enumerate(zip(batch.column("copy").to_pylist(), batch.column("spans"), strict=True)):
            text = data[bounds[i]:bounds[i + 1]]
            change = np.zeros(len(text) + 1, np.int64)
            if copy and len(text) >= LENGTH:
                change[0] = 1
            elif spans.is_valid:
                begin, end = (spans.values.field(k).to_numpy() for k in ("from", "to"))
                np.add.at(change, begin, 1)
                np.add.at(change, end, -1)
            gone = np.cumsum(change[:-1]) > 0
            n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(text), int(gone.sum()), n_spans, text[~gone].tobytes()))
        size, removed, n_spans, kept = zip(*out, strict=True) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


@shuffles_freed
def remove_repeats(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Cut passages out of ``documents`` (``doc_id``, ``text``) that an earlier document holds.

    Returns a row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed
    passages) and ``kept``, the remaining UTF-8 bytes.  A null text is empty.  Strings are judged on
    the texts as given, not on what is left of them.  Anchors with more than ``crowded`` fragments are spread.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "text-copies")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).write.parquet(f"{path}/digests")
    digests = spark.read.parquet(f"{path}/digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    (digests.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(True).alias("copy"))
     .write.parquet(f"{path}/copies"))
    copies = broadcast_if_small(spark.read.parquet(f"{path}/copies"))
    repeated_passages(texts.join(copies, "doc_id", "left_anti"), crowded).write.parquet(f"{path}/spans")
    spans = broadcast_if_small(spark.read.parquet(f"{path}/spans"))
    return (texts.join(copies, "doc_id", "left").join(spans, "doc_id", "left")
            .select("doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes out of every document, with a digest of what is kept."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

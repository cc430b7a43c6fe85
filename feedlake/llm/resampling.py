"""Drawing the documents that look most like a target corpus, by importance resampling.

Features are runs of consecutive words, hashed by CRC-32 into buckets.  A bucket that is
more frequent in the target than in the corpus has a positive gain; a document's weight is
the mean gain of its features, and Gumbel noise added to the weights makes the top of the
list a random draw with these weights.

Each document is scanned once: its words, joined by one space, give running checksums, and
the checksum of every run of words follows from two of them.  Bucket numbers are kept as
packed bytes, so that the corpus counts and the weights need no second look at the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import fresh_dir
from feedlake.llm.prefix_crc import RunningCrcs
from feedlake.llm.wordhash import row_chunks, utf8

BUCKETS, LONGEST_RUN = 10_000, 2
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
SHARE_PERCENT, SEED = 25, 7

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True


def word_runs(data: np.ndarray, bounds: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of up to ``longest`` words, each text's offsets into them, and its number of words.

    Texts are ``data[bounds[i]:bounds[i + 1]]`` and end with a byte that is in no word.
    """
    own, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    inside = _IS_WORD[own]
    after = np.zeros(len(own), bool)  # the first byte after each word
    after[1:] = inside[:-1] & ~inside[1:]
    words_at = np.searchsorted(np.flatnonzero(after), bounds)
    clean = np.where(inside, _LOWER[own], np.uint8(32))[inside | after]
    ends = np.flatnonzero(clean == 32)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    crcs = RunningCrcs(clean)
    n = len(ends)
    runs, exists = np.zeros((n, longest), np.uint32), np.zeros((n, longest), bool)
    last = np.repeat(words_at[1:], np.diff(words_at))  # the end of each word's text
    for k in range(longest):
        first = np.flatnonzero(np.arange(n) + k < last)
        runs[first, k] = crcs.between(starts[first], ends[first + k])
        exists[first, k] = True
    offsets = np.concatenate(([0], np.cumsum(exists.sum(1))))
    return runs[exists], offsets[words_at], np.diff(words_at)


def _packed_type(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_features(documents: DataFrame, path: str, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """Write ``doc_id``, ``n_words`` and the packed bucket numbers ``features`` of every text to ``path``; read them."""
    packed = _packed_type(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        for batch in batches:
            # A space after each text keeps the last word apart from the next text's first.
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
            data, bounds = utf8(pc.binary_join_element_wise(texts, empty, space))
            for a, b in row_chunks(bounds):
                runs, offsets, n_words = word_runs(data, bounds[a:b + 1], longest)
                numbers = (runs % np.uint32(buckets)).astype(packed)
                ends = (offsets * numbers.itemsize).astype(np.int32)
                cells = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(numbers)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(n_words), cells],
                                                 ["doc_id", "n_words", "features"])

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(run, "doc_id long, n_words long, features binary").write.parquet(path))
    return documents.sparkSession.read.parquet(path)


def _numbers(cells: pa.Array, packed: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed bytes, and each row's offsets into them."""
    _, ends, data = cells.buffers()
    ends = np.frombuffer(ends, np.int32)[cells.offset:cells.offset + len(cells) + 1].astype(np.int64)
    numbers = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]].view(packed)
    return numbers, (ends - ends[0]) // np.dtype(packed).itemsize


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            seen += np.bincount(_numbers(batch.column("features"), _packed_type(buckets))[0], minlength=buckets)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = features.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # a row for each bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the corpus."""
    n, corpus_total, target_total = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (corpus_total + n) / ((s + 1) * (target_total + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down; 0 without features."""
    packed = _packed_type(len(gains))
    shared = features.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, at = _numbers(batch.column("features"), packed)
            sums = np.diff(np.concatenate(([0], np.cumsum(shared.value[numbers])))[at])
            n = np.diff(at)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(n),
                                              pa.array(sums // np.maximum(n, 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, share_percent: int = SHARE_PERCENT, seed: int = SEED,
         least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``score`` (weight plus noise) and ``rank`` among the drawn documents, null for the others.

    Of the documents with ``least_words`` words or more, ``share_percent`` of a hundred are drawn, rounded
    down: the highest scores, ties to the smaller doc_id.  The noise depends on seed and doc_id only.
    """
    spark, path = weighed.sparkSession, fresh_dir(weighed.sparkSession, "resampling")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296)))
    able = F.col("n_words") >= least_words
    weighed.withColumn("score", F.col("weight") + noise).withColumn("able", able).write.parquet(path)
    scored = spark.read.parquet(path)
    # Scores are whole thousandths of logarithms, so there are some ten thousand values however many rows.
    counts = scored.where("able").groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    higher = counts.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("higher"),
                           F.floor(F.sum("count").over(Window.partitionBy()) * share_percent / 100).alias("drawn"))
    rank = F.col("higher") + F.row_number().over(Window.partitionBy("able", "score").orderBy("doc_id"))
    return (scored.join(F.broadcast(higher), "score", "left").withColumn("rank", rank.cast("long"))
            .select("doc_id", "n_features", "weight", "score",
                    F.when(F.col("able") & (F.col("rank") <= F.col("drawn")), F.col("rank")).alias("rank")))


def resample(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN,
             share_percent: int = SHARE_PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS) -> DataFrame:
    """Draw a share of ``documents`` (``doc_id``, ``text``) by likeness to ``target`` (``text``).

    Returns every document with its weight, score and rank.  Null and empty texts have no
    features and weight 0; an empty target makes rare features count.
    """
    spark = documents.sparkSession
    found, wanted = (bucket_features(t, fresh_dir(spark, "features"), buckets, longest)
                     for t in (documents, target.select(F.lit(0).alias("doc_id"), "text")))
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))
    return draw(weigh(found, gains), share_percent, seed, least_words)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents by likeness to the benchmark texts."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(documents, benchmark)

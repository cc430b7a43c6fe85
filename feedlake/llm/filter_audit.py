"""How quality filters interact: what each one removes, in every order they could run in.

Every document is reduced to the set of filters it fails, a bit mask, and the corpus to
counts per mask (a cell).  A recursive query extends orders of filters by one unused
filter at a time and carries the bits already applied along with every mask, so each
level of the recursion says what its step does to each cell: keep it, remove it, or find
it removed already.  The corpus itself is read once, however many orders there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import fresh_dir
from feedlake.llm.wordhash import hash_words, row_chunks, utf8

#: A: too few words; B: repetitive; C: many capitals; D: holds markup signs; E: copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT, MARKUP = 50, 65, 5, b"#$%&*|"
_COPY = 1 << FILTERS.index("E")

_CAPITAL, _MARKUP, _CHARACTER = (np.zeros(256, bool) for _ in range(3))
_CAPITAL[65:91] = True
_MARKUP[list(MARKUP)] = True
_CHARACTER[:128] = _CHARACTER[192:] = True  # all bytes but those that continue a character

#: ``steps`` has a row for every mask, order of some filters, and its last filter.
AUDIT_SQL = """
WITH RECURSIVE steps AS (
    SELECT failed, '' AS applied_order, 0 AS step, '' AS letter, 0 AS bit, 0 AS before, 0 AS applied
    FROM (SELECT explode(sequence(0, shiftleft(1, length(:filters)) - 1)) AS failed)
  UNION ALL
    SELECT failed, concat(applied_order, substr(:filters, next + 1, 1)), step + 1, substr(:filters, next + 1, 1),
           shiftleft(1, next), applied, applied | shiftleft(1, next)
    FROM steps LATERAL VIEW explode(filter(sequence(0, length(:filters) - 1), i -> applied & shiftleft(1, i) = 0)) AS next
), measured AS (
    SELECT part, applied_order, step, letter,
           sum(if(failed & applied = 0, n, 0)) AS kept,
           sum(if(failed & before = 0 AND failed & bit > 0, n, 0)) AS removed,
           sum(if(failed & before > 0 AND failed & bit > 0, n, 0)) AS redundant,
           sum(if(failed = bit, n, 0)) AS unique_fails,
           sum(if(failed & before = 0 AND failed & bit > 0, good, 0)) AS good_lost,
           sum(if(failed & before = 0 AND failed & bit > 0, toxic, 0)) AS toxic_lost
    FROM steps JOIN {cells} USING (failed) WHERE step > 0
    GROUP BY part, applied_order, step, letter
), orders AS (
    SELECT filter_order, left(filter_order, k) AS applied_order
    FROM (SELECT applied_order AS filter_order, explode(sequence(1, length(:filters))) AS k
          FROM steps WHERE step = length(:filters) AND failed = 0)
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM measured JOIN orders USING (applied_order)
"""


def _failures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The filters that each text ``data[bounds[i]:bounds[i + 1]]`` fails by itself, as bits."""
    words, at = hash_words(data, bounds, fold_case=False)
    n_words = np.diff(at)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(at, at[1:], strict=False)])
    own, places = data[bounds[0]:bounds[-1]], bounds - bounds[0]

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(table[own])))[places])

    fails = [n_words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * n_words,
             100 * count(_CAPITAL) > MOST_CAPITALS_PERCENT * count(_CHARACTER), count(_MARKUP) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = utf8(batch.column("text"))
        failed = [np.zeros(0, np.int32), *(_failures(data, bounds[a:b + 1]) for a, b in row_chunks(bounds))]
        digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds, bounds[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(np.concatenate(failed)),
                                          pa.array(digests, pa.binary())], ["doc_id", "part", "failed", "digest"])


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and the filters they fail: ``failed`` (bits), ``n``, ``good``, ``toxic``.

    ``documents`` has ``doc_id``, ``text`` and ``source``, the part; ``labels`` has ``doc_id``, ``quality``
    and ``toxic``, of which several rows count as one.  A null text is empty, a null source the part ''.
    Rows of one doc_id are no copies of each other, and a row without doc_id is no copy.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "filter-audit")
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
     .mapInArrow(_examine, "doc_id long, part string, failed int, digest binary").write.parquet(path))
    rows = spark.read.parquet(path)
    # The one first document of a text is no copy; joined by both keys, so that common texts stay spread.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    rated = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"),
                                         F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), _COPY).otherwise(0)
    return (rows.join(first, ["digest", "doc_id"], "left").join(rated, "doc_id", "left")
            .groupBy("part", F.col("failed").bitwiseOR(copy).alias("failed"))
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def audit(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step of every order of ``filters`` does to each part, from counts per set of failed filters.

    The ``i``-th letter of ``filters`` is bit ``i`` of ``failed``.  One row per part, order and step, also where
    the step removes nothing; without cells there are no parts and no rows.  There are n! orders of n filters.
    """
    return cells.sparkSession.sql(AUDIT_SQL, args={"filters": filters}, cells=cells)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the five corpus filters over all documents, per source."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return audit(failure_cells(documents, labels))

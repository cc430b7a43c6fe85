"""Grading texts by ordinal regression on hashed words.

A text's score is a sum of weights: of its distinct words, and of its distinct word
shapes (``Word,`` has the shape ``Aa,``), both hashed into a fixed table.  Ordered
thresholds cut the score into grades: P(grade > j) = sigmoid(score - threshold j).
All thresholds share the weights, so few ratings of one grade also teach the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.wordhash import hash_words, row_chunks, utf8

TABLE_BITS = 17
#: Rated texts used for training at most.
TRAIN_TEXTS = 8000
ROUNDS, RATE, DECAY = 30, 0.5, 1e-4
#: Standard deviations by which a feature's share of some grade must differ from chance.
LEAST_EVIDENCE = 4
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = ord("0"), 1, ord("a"), ord("a")


def features(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Places in the weight table of each text's distinct words and word shapes."""
    begin = int(bounds[0])
    words, word_at = hash_words(data, bounds)
    classes = _CLASS[data[begin:bounds[-1]]]
    kept = np.ones(len(classes), bool)
    kept[1:] = classes[1:] != classes[:-1]
    kept[(bounds[:-1] - begin)[bounds[:-1] < bounds[-1]]] = True
    before = np.concatenate(([0], np.cumsum(kept)))
    shapes, shape_at = hash_words(classes[kept], before[bounds - begin])
    half = np.uint64(64 - TABLE_BITS + 1)
    words, shapes = (words >> half).astype(np.int64), (shapes >> half).astype(np.int64) + (1 << TABLE_BITS - 1)
    for i in range(len(bounds) - 1):
        yield np.unique(np.concatenate((words[word_at[i]:word_at[i + 1]], shapes[shape_at[i]:shape_at[i + 1]])))


@dataclass
class GradeModel:
    """Weights by feature, and the rising thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > j) for every threshold j (rows, thresholds)."""
        return 1 / (1 + np.exp(-np.clip(np.asarray(scores)[:, None] - self.thresholds, -50, 50)))


def telling_features(rows: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """Which features occur more or less often with some grade than chance explains.

    Most words of a text say nothing about its grade; left in, they would be learned by heart.
    """
    size = 1 << TABLE_BITS
    seen = np.bincount(np.concatenate([*rows, np.zeros(0, np.int64)]), minlength=size)
    evidence = np.zeros(size)
    for grade in np.unique(grades):
        share = (grades == grade).mean()
        own = [x for x, g in zip(rows, grades, strict=True) if g == grade]
        spread = np.sqrt(np.maximum(seen * share * (1 - share), 1))
        evidence = np.maximum(evidence, np.abs(np.bincount(np.concatenate(own), minlength=size) - seen * share) / spread)
    return evidence > LEAST_EVIDENCE


def train(rows: list[np.ndarray], grades: np.ndarray, seed: int = 3) -> GradeModel:
    """Fit weights and thresholds to the grades 0, 1, ... by adaptive gradient steps on the likelihood."""
    levels = int(grades.max()) if len(grades) else 0
    share = np.array([(grades > j).mean() for j in range(levels)]).clip(0.01, 0.99)
    model = GradeModel(np.zeros(1 << TABLE_BITS), np.maximum.accumulate(-np.log(share / (1 - share))))
    squares, threshold_squares = np.full(1 << TABLE_BITS, 1e-3), np.full(levels, 1e-3)
    rng = np.random.default_rng(seed)
    telling = telling_features(rows, grades)
    rows = [x[telling[x]] for x in rows]
    for _ in range(ROUNDS):
        for i in rng.permutation(len(rows)):
            at, grade = rows[i], grades[i]
            above = model.above(model.weights[at].sum(keepdims=True))[0]
            # P(grade) = above[grade - 1] - above[grade], with 1 and 0 at the ends.
            high, low = (above[grade - 1] if grade else 1.0), (above[grade] if grade < levels else 0.0)
            slope = 1 - high - low  # of the log-likelihood by the score
            weight = model.weights[at]
            g = slope - DECAY * weight
            squares[at] += g * g
            model.weights[at] = weight + RATE * g / np.sqrt(squares[at]) / np.sqrt(len(at) + 1)
            likely = max(high - low, 1e-6)
            for j, sign in ((grade - 1, -1), (grade, 1)):
                if 0 <= j < levels:
                    g = sign * above[j] * (1 - above[j]) / likely
                    threshold_squares[j] += g * g
                    model.thresholds[j] += RATE * g / np.sqrt(threshold_squares[j])
            model.thresholds = np.maximum.accumulate(model.thresholds)
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = utf8(batch.column("text"))
        rows = [x.tolist() for a, b in row_chunks(bounds) for x in features(data, bounds[a:b + 1])]
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(rows, pa.list_(pa.int64()))], ["grade", "at"])


def fit(rated: DataFrame, max_texts: int = TRAIN_TEXTS) -> GradeModel:
    """Train on ``text`` and ``grade`` (0 is worst) of at most ``max_texts`` rows, those with the smallest hashes."""
    rows = (rated.where("text is not null and grade is not null").select("text", F.col("grade").cast("int").alias("grade"))
            .orderBy(F.xxhash64("text"), "grade").limit(max_texts)
            .mapInArrow(_feature_rows, "grade int, at array<long>").toLocalIterator())
    at, grades = [], []
    for row in rows:
        at.append(np.array(row["at"], np.int64))
        grades.append(row["grade"])
    return train(at, np.array(grades, np.int64))


def grade(documents: DataFrame, model: GradeModel) -> DataFrame:
    """(doc_id, grade, expected_grade, tail_probability) of every whole text.

    ``grade`` is the likeliest, ``tail_probability`` that of the best one.  Null and empty texts have
    no words and get what the thresholds alone say.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            scores = [model.weights[x].sum() for a, b in row_chunks(bounds) for x in features(data, bounds[a:b + 1])]
            above = model.above(np.array(scores, float))
            edges = np.concatenate((np.ones((len(above), 1)), above, np.zeros((len(above), 1))), axis=1)
            likely = (edges[:, :-1] - edges[:, 1:]).argmax(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(likely, pa.int32()), pa.array(above.sum(1)), pa.array(edges[:, -2])],
                ["doc_id", "grade", "expected_grade", "tail_probability"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, grade int, expected_grade double, tail_probability double")


def rated_documents(documents: DataFrame, labels: DataFrame, max_texts: int = TRAIN_TEXTS) -> DataFrame:
    """``text`` and ``grade`` of labelled documents: 0 toxic, 1 poor, 2 good.

    Of more than ``max_texts`` labels those with the smallest hashes of their doc_id are taken, before any text is read.
    """
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    chosen = (labels.select("doc_id", rating.alias("grade")).where("grade is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_texts))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade of every document, learned from the labelled ones; ``selected`` if it is likely good."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = grade(documents, fit(rated_documents(documents, labels)))
    return found.withColumn("selected", F.col("tail_probability") >= 0.5)

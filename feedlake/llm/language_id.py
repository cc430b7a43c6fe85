"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions, gives every byte
position a probability for each language, and a document gets the mean over all
its positions.  Texts are read in strips of :data:`STRIP` bytes, many at a time,
so a text of any length is read whole in bounded memory.

Training is plain numpy back-propagation through time on the driver, over a
bounded sample of labelled passages; prediction runs in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small, fresh_dir, texts_in_small_batches
from feedlake.llm.wordhash import row_chunks, utf8

UNKNOWN = "und"
STRIP = 64
HIDDEN = 8
#: Strips read at a time.
ROWS = 4096
#: Labelled texts used for training at most, and characters taken from each.
TRAIN_TEXTS, TRAIN_CHARS = 6000, 128
EPOCHS, BATCH, RATE = 6, 128, 0.02
_FOLD = np.arange(256)
_FOLD[65:91] += 32  # A-Z read as a-z


def _clip(x: np.ndarray, low: float) -> np.ndarray:
    """Limit ``x`` to ``low``..1 in place: the hard sigmoid and hard tangent of the gates."""
    np.maximum(x, np.float32(low), out=x)
    return np.minimum(x, np.float32(1), out=x)


@dataclass
class GatedReader:
    """One direction.  Weights of the update gate, the reset gate and the candidate state, in this order."""

    table: np.ndarray  # (3, 256, H), added for the byte read
    state: np.ndarray  # (3, H, H), applied to the state before it

    @classmethod
    def random(cls, rng: np.random.Generator, hidden: int) -> GatedReader:
        table = rng.normal(0, 0.2, (3, 256, hidden))
        table[:2] += 0.5  # gates start half open
        return cls(table.astype(np.float32),
                   rng.normal(0, 0.7 / np.sqrt(hidden), (3, hidden, hidden)).astype(np.float32))

    def _step(self, codes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        update, reset = (_clip(before @ self.state[k] + self.table[k].take(codes, axis=0), 0) for k in (0, 1))
        return update, reset, _clip((before * reset) @ self.state[2] + self.table[2].take(codes, axis=0), -1)

    def read(self, codes: np.ndarray) -> np.ndarray:
        """States (time, rows, H) after each of the ``codes`` (time, rows)."""
        states = np.empty((*codes.shape, self.state.shape[2]), np.float32)
        state = np.zeros_like(states[0])
        for t in range(len(codes)):
            update, _, new = self._step(codes[t], state)
            new -= state
            new *= update
            state = np.add(state, new, out=states[t])
        return states

    def gradients(self, codes: np.ndarray, states: np.ndarray, outer: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weights, given the loss's gradient for each state."""
        table, state = np.zeros_like(self.table), np.zeros_like(self.state)
        carried = np.zeros_like(states[0])
        for t in range(len(codes) - 1, -1, -1):
            before = states[t - 1] if t else np.zeros_like(carried)
            update, reset, new = self._step(codes[t], before)
            d = outer[t] + carried
            d_new = d * update * (np.abs(new) < 1)
            d_gated = d_new @ self.state[2].T
            d_update = d * (new - before) * ((update > 0) & (update < 1))
            d_reset = d_gated * before * ((reset > 0) & (reset < 1))
            carried = d * (1 - update) + d_gated * reset
            for k, (g, source) in enumerate(((d_update, before), (d_reset, before), (d_new, before * reset))):
                np.add.at(table[k], codes[t], g)
                state[k] += source.T @ g
            carried += d_update @ self.state[0].T + d_reset @ self.state[1].T
        return [table, state]


@dataclass
class LanguageModel:
    """The trained network; picklable, a few thousand numbers."""

    languages: list[str]
    ahead: GatedReader
    back: GatedReader
    out_ahead: np.ndarray  # (H, languages)
    out_back: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.table, self.ahead.state, self.back.table, self.back.state,
                self.out_ahead, self.out_back, self.bias]

    def positions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language probabilities (time, rows, languages) of every byte, and both readers' states."""
        a = self.ahead.read(codes)
        b = self.back.read(codes[::-1])[::-1]
        score = a @ self.out_ahead
        score += b @ self.out_back
        score += self.bias
        np.exp(score, out=score)  # states lie in -1..1, so scores are bounded
        score /= score @ np.ones((score.shape[2], 1), np.float32)
        return score, a, b


def _strips(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, offset within the row and length of every strip of rows with these byte lengths."""
    counts = -(-lengths // STRIP)
    row = np.repeat(np.arange(len(lengths)), counts)
    offset = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIP
    return row, offset, np.minimum(STRIP, lengths[row] - offset)


def _codes(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte codes (STRIP, strips), short strips filled with zero bytes."""
    at = np.arange(STRIP)[:, None] + begins
    inside = np.arange(STRIP)[:, None] < lengths
    return np.where(inside, _FOLD[data[np.minimum(at, len(data) - 1)]], 0)


def train(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit the network to label every byte of each text with the text's language."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    scale = 1 / np.sqrt(HIDDEN)
    model = LanguageModel(names, GatedReader.random(rng, HIDDEN), GatedReader.random(rng, HIDDEN),
                          *(rng.normal(0, scale, (HIDDEN, len(names))).astype(np.float32) for _ in range(2)),
                          np.zeros(len(names), np.float32))
    data, offsets = utf8(pa.array(texts, pa.string()))
    row, offset, lengths = _strips(np.diff(offsets))
    if len(names) < 2 or not len(row):
        return model
    codes = _codes(data, offsets[row] + offset, lengths)
    truth = np.searchsorted(names, np.array(languages))[row]
    weights = model.weights()
    moment, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, last = 0, EPOCHS * -(-len(row) // BATCH)
    for _ in range(EPOCHS):
        order = rng.permutation(len(row))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            c = codes[:, batch]
            p, a, b = model.positions(c)
            error = p.copy()
            error[:, np.arange(len(batch)), truth[batch]] -= 1
            error *= ((np.arange(STRIP)[:, None] < lengths[batch]) / np.float32(lengths[batch].sum()))[..., None]
            grads = [*model.ahead.gradients(c, a, error @ model.out_ahead.T),
                     *model.back.gradients(c[::-1], b[::-1], (error @ model.out_back.T)[::-1]),
                     np.einsum("tbh,tbl->hl", a, error), np.einsum("tbh,tbl->hl", b, error), error.sum((0, 1))]
            step += 1
            rate = RATE * (1 - step / (last + 1))
            for w, g, m, s in zip(weights, grads, moment, spread, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def fit(labelled: DataFrame, max_texts: int = TRAIN_TEXTS) -> LanguageModel:
    """Train on at most ``max_texts`` rows of ``text`` and ``lang``: one passage of each, from anywhere in it.

    The rows are those with the smallest hashes, equally many of each language.
    Null texts and languages are left out; without any row, the model knows no language.
    """
    usable = labelled.where("lang is not null and length(trim(text)) > 0")
    languages = usable.select("lang").distinct().count()
    key = F.xxhash64("text")
    start = F.pmod(key, F.greatest(F.length("text") - TRAIN_CHARS, F.lit(0)) + 1).cast("int") + 1
    passages = usable.select("lang", key.alias("key"), F.substring("text", start, F.lit(TRAIN_CHARS)).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key", "text"))
    rows = (passages.withColumn("place", place).where(F.col("place") <= max(max_texts // max(languages, 1), 1))
            .orderBy("place", "lang").limit(max_texts).collect())
    return train([r.text for r in rows], [r.lang for r in rows])


def document_probabilities(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean over all byte positions of each text (rows, languages); zero for an empty text."""
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    row, offset, lengths = _strips(np.diff(offsets))
    for at in range(0, len(row), ROWS):
        part = slice(at, at + ROWS)
        p, _, _ = model.positions(_codes(data, offsets[row[part]] + offset[part], lengths[part]))
        short = np.flatnonzero(lengths[part] < STRIP)
        for i in short:
            p[lengths[part][i]:, i] = 0
        np.add.at(out, row[part], p.sum(0, dtype=np.float32))
    return out / np.maximum(np.diff(offsets), 1)[:, None]


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents`` (``doc_id``, ``text``), from its whole text.

    ``score`` is the predicted language's mean probability.  A null text, one
    without a letter, and any text if the model knows no language give ``und`` and 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN])
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            p = np.zeros((len(batch), len(names)))
            if model.languages:
                for a, b in row_chunks(offsets):
                    p[a:b, :-1] = document_probabilities(model, data, offsets[a:b + 1])
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & (len(names) > 1)
            best = np.where(known, p.argmax(1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best].tolist(), pa.string()),
                 pa.array(np.clip(p[np.arange(len(best)), best], 0, 1))], ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> F.Column:
    """True for the third of the documents, by doc_id, that training leaves out."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(documents.where(~held_out()).select("text", "lang"))
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


@texts_in_small_batches
def with_known_language(documents: DataFrame, min_score: float = 0.3) -> DataFrame:
    """``documents`` whose language is recognised with a mean probability of ``min_score`` at least."""
    found = identify(documents, fit(documents.select("text", "lang")))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("doc_id")
    path = fresh_dir(documents.sparkSession, "known-language")
    kept.write.parquet(path)
    kept = broadcast_if_small(documents.sparkSession.read.parquet(path))
    return documents.join(kept, "doc_id", "left_semi").select(*documents.columns)

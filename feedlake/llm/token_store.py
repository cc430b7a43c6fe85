"""Token ids of a corpus as packed binary blocks, in document order.

Texts are ordered by doc_id, encoded with a ``tokenizers`` pipeline and packed with
Simple-8b.  The store is a Parquet folder that Spark writes: a file for each range of
documents, a row for each run of documents with their ids and sizes and the packed
words of all their tokens.  A lost task is written again; readers need any subset of columns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small, fresh_dir
from feedlake.llm import simple8b
from feedlake.llm.word_encoding import PieceEncoder
from feedlake.llm.wordhash import WHITE_SPACE, row_chunks, utf8

#: Bytes of text in a run, about; a longer text is a run of its own.
RUN_BYTES = 1 << 21
CHECKED_TEXTS = 200
HARD_TEXTS = ["it's THE end, 'sample' we'll", "a1b22 c_d", "<|endoftext|>x<|ENDOFTEXT|>", "Éá é, ΣΑΣ.", "$$ ** \r\n\t x",
              "\U0001f600!ok", "don't'll", "a\x01b \x01 c", ""]
STORE = ("part int, run int, size long, doc_ids array<long>, n_tokens array<long>, words binary, blocks array<long>, "
         "escape_at array<long>, escapes array<long>")

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True


class TextEncoder:
    """Encodes whole texts, piece by piece where the tokenizer allows it.

    Tokenizers that drop white space and never join letters with other signs give a text
    the ids of its pieces; many also read A-Z as a-z, which leaves fewer distinct pieces.
    Whether this one does is tried on sample texts; if not, texts are encoded as they are.
    """

    def __init__(self, definition: str, by_pieces: bool = True, folds_case: bool = True) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = PieceEncoder(self.tokenizer, drops_space=by_pieces)
        self.by_pieces, self.folds_case = by_pieces, folds_case
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def agrees(self, texts: list[str]) -> bool:
        """Whether piecewise encoding gives the ids of whole texts."""
        ids, offsets = self.encode(*utf8(pa.array(texts, pa.string())))
        whole = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return all(ids[offsets[i]:offsets[i + 1]].tolist() == w for i, w in enumerate(whole))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[bounds[i]:bounds[i + 1]]`` in a row, and each text's offset into them."""
        data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        begins = np.zeros(len(data) + 1, bool)
        if self.by_pieces and len(data):
            source, data = data, _FOLDED[data] if self.folds_case else data
            letter, space = _LETTER[data], _SPACE[data]
            begins[1:-1] = (letter[:-1] & ~letter[1:] & (data[1:] < 128)) | (space[:-1] & ~space[1:])
            text = data.tobytes()
            lower = text.lower()
            for token in self.added:  # texts with the form of an added token stay whole
                at = lower.find(token)
                while at >= 0:
                    row = np.searchsorted(bounds, at, "right") - 1
                    begins[bounds[row]:bounds[row + 1]] = False
                    if self.folds_case:
                        data[bounds[row]:bounds[row + 1]] = source[bounds[row]:bounds[row + 1]]
                    at = lower.find(token, int(bounds[row + 1]))
        begins[bounds] = True
        cuts = np.flatnonzero(begins)
        ids, offsets = self.pieces.encode(data, cuts)
        return ids, offsets[np.searchsorted(cuts, bounds)]


_ENCODERS: dict[tuple[int, bool, bool], TextEncoder] = {}  # kept while a Python worker lives


def _encoder(definition: str, *ways: bool) -> TextEncoder:
    # Every core has a task of its own; threads would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = zlib.crc32(definition.encode()), *ways
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition, *ways)
    return _ENCODERS[key]


def write_tokens(documents: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Write the ids of every text of ``documents`` (``doc_id``, ``text``) to the new folder ``path``.

    ``end_id`` follows each document; a null or empty text has only that.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    sample = [r.text for r in documents.select("text").where("text is not null").limit(CHECKED_TEXTS).collect()]
    ways = next(w for w in ((True, True), (True, False), (False, False))
                if not w[0] or TextEncoder(definition, *w).agrees(HARD_TEXTS + sample))
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, part = _encoder(shared.value, *ways), 0, TaskContext.get().partitionId()
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            for a, b in row_chunks(bounds, RUN_BYTES):
                ids, offsets = encoder.encode(data, bounds[a:b + 1])
                packed = simple8b.pack(np.insert(ids, offsets[1:], end_id))
                columns = [part, number, packed.size, batch.column("doc_id").slice(a, b - a).to_numpy(),
                           np.diff(offsets) + 1, packed.words.astype("<u8").tobytes(), packed.blocks, packed.escape_at,
                           packed.escapes.view(np.int64)]
                types = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 2, pa.binary(),
                         *[pa.list_(pa.int64())] * 3]
                yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types, strict=True)],
                                                 [c.split()[0] for c in STORE.split(", ")])
                number += 1

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, STORE).write.parquet(path))


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Unpack a store: per document ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    store = spark.read.parquet(path)
    total = store.groupBy("part").agg(F.sum("size").alias("total"))  # a row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = total.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (store.select("part", "run", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("run_start"))
            .join(total, "part").select("part", "run", (F.col("part_start") + F.col("run_start")).alias("run_start")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lists = [np.array(row[c], np.int64) for c in ("blocks", "escape_at", "escapes")]
                ids = simple8b.unpack(simple8b.Packed(row["size"], np.frombuffer(row["words"], "<u8"), *lists[:2],
                                                      lists[2].view(np.uint64))).astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["run"], np.int32)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["n_tokens"], pa.int64()),
                     pa.array(crc, pa.int64())], ["part", "run", "doc_id", "offset", "n_tokens", "ids_crc32"])

    found = store.mapInArrow(digests, "part int, run int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return (found.join(broadcast_if_small(runs), ["part", "run"])
            .select("doc_id", (F.col("run_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Store the token ids of all documents, end id 1, and report them as read back.

    ``tokenizer_file`` defaults to the 49,000-word-piece tokenizer in the folder ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file, path, end_id=1)
    return read_digests(spark, path)

"""SentencePiece models run by the ``tokenizers`` library.

The model file is read as a protobuf message; its normaliser, white-space marker,
pieces with their scores and byte fallback are rebuilt as a ``tokenizers``
pipeline, which encodes and decodes batches of texts.  Before a
corpus is encoded, the rebuilt tokenizer is compared with the ``sentencepiece``
library on difficult strings and on texts of the corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import fresh_dir, texts_in_small_batches
from feedlake.llm.word_encoding import PieceEncoder
from feedlake.llm.wordhash import row_chunks, utf8

MARK = "▁"
_MARK = MARK.encode()
#: Piece types and model types as numbered in the model's format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: Bytes of text encoded at a time; a longer text is encoded on its own.
BATCH_BYTES = 1 << 19
#: Corpus texts compared with the sentencepiece library before encoding.
PARITY_TEXTS = 200
HARD_TEXTS = ["", " ", "  two  spaces ", "a", "tab\tand\nline\r\n", " 　wide", "é é ﬁ Ａ",
              "\U0001f600\U0001f468‍\U0001f469 你好", "</s> <s> <unk> <0x41>", "▁▁x▁", "x" * 500]


def _fields(message: memoryview) -> Iterator[tuple[int, int | memoryview]]:
    """(number, value) of a protobuf message's fields; nested messages and strings as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield number, message[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True
    escape_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(memoryview(data)):
            if number == 1:
                piece = dict(_fields(value))
                score = np.frombuffer(piece[2], "<f4")[0] if 2 in piece else 0.0
                model.pieces.append((str(piece.get(1, b""), "utf-8"), float(score), piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = bytes(rules.get(2, b""))
                model.dummy_prefix, model.trim_spaces, model.escape_spaces = (bool(rules.get(n, 1)) for n in (3, 4, 5))
        return model


def _merges(pieces: dict[str, int], scores: list[float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best-scored result first."""
    found = []
    for piece, number in pieces.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in pieces and right in pieces:
                found.append((-scores[number], pieces[left], pieces[right], left, right))
    return [x[3:] for x in sorted(found)]


def build(model: PieceModel):
    """The ``tokenizers`` equivalent of ``model``."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    unknown = next(i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([p[:2] for p in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BPE:
        usable = {p[0]: i for i, p in enumerate(model.pieces) if p[2] in (NORMAL, USER_DEFINED)}
        core = models.BPE({p[0]: i for i, p in enumerate(model.pieces)}, _merges(usable, [p[1] for p in model.pieces]),
                          unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(re.search(f"[^{MARK}]{MARK}", p[0]) for p in model.pieces if p[2] in (NORMAL, USER_DEFINED)):
        # No piece goes on over a word's end, so words can be encoded one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*|[^{MARK}]+"), "isolated")
    own = [AddedToken(p[0], normalized=False) for p in model.pieces if p[2] == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    return tokenizer


@dataclass
class Codec:
    """Encoder and decoder of one model; made once per task from the model file."""

    model: PieceModel

    def __post_init__(self) -> None:
        self.tokenizer = build(self.model)
        self.texts = pa.array([self._text(p[0], p[2]) for p in self.model.pieces], pa.large_binary())
        # Without whole-text normalisation a text can be encoded word by word.
        self.by_words = (not self.model.charsmap and not self.model.trim_spaces
                         and self.tokenizer.pre_tokenizer is not None)
        if self.by_words:
            from tokenizers import normalizers

            self.tokenizer.normalizer = normalizers.Replace(" ", MARK)
            self.words = PieceEncoder(self.tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row and each text's offsets into them; null is empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not self.by_words:
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            offsets = np.concatenate(([0], np.cumsum([len(e) for e in encoded], dtype=np.int64)))
            return np.fromiter((i for e in encoded for i in e), np.uint32, int(offsets[-1])), offsets
        if self.model.dummy_prefix:
            empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
            texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(empty, texts, space))
        data, bounds = utf8(texts)
        space = data == 0x20
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = space[1:] & ~space[:-1]
        # A marker character that stands in the text itself goes with the spaces after it.
        begins[3:-1] &= ~((data[2:-1] == _MARK[2]) & (data[1:-2] == _MARK[1]) & (data[:-3] == _MARK[0]))
        begins[bounds] = True
        cuts = np.flatnonzero(begins)
        ids, offsets = self.words.encode(data, cuts)
        return ids, offsets[np.searchsorted(cuts, bounds)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of the id sequences ``ids[offsets[i]:offsets[i + 1]]``; control pieces have no text."""
        parts = self.texts.take(pa.array(ids))
        _, ends, data = parts.buffers()
        bounds = np.frombuffer(ends, np.int64)[parts.offset:parts.offset + len(parts) + 1][offsets].copy()
        texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(bounds), data])
        return pc.replace_substring_regex(texts, "^ ", "") if self.model.dummy_prefix else texts

    def _text(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        return b"" if kind == CONTROL else (" ⁇ " if kind == UNKNOWN else piece.replace(MARK, " ")).encode()


def check_parity(codec: Codec, model_bytes: bytes, texts: list[str]) -> None:
    """Raise unless ids and decoded texts equal those of the sentencepiece library."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    for i, back in enumerate(codec.decode(ids, offsets).to_pylist()):
        text, expected = texts[i], own.encode(texts[i])
        if ids[offsets[i]:offsets[i + 1]].tolist() != expected or back != own.decode(expected):
            raise ValueError(f"the rebuilt tokenizer differs from the model on {text[:80]!r}")


_CODECS: dict[int, Codec] = {}  # kept while a Python worker lives, by the model's checksum


def _codec(model_bytes: bytes) -> Codec:
    # Every core has a task of its own; threads would only wait for each other and take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = zlib.crc32(model_bytes)
    if key not in _CODECS:
        _CODECS[key] = Codec(PieceModel.parse(model_bytes))
    return _CODECS[key]


@texts_in_small_batches
def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``input_ids`` of every whole text; null and empty texts have no ids.

    Also ``decodes``: whether decoding the ids gives the text back, which fails only for texts
    that the model's normalisation changes.  The model file is read by the driver and
    travels to the tasks with the job; only tasks build a tokenizer from it.  The result is
    written to the shared folder at once, so that it is encoded once however often it is read.
    """
    with open(model_file, "rb") as f:
        model_bytes = f.read()
    shared = documents.sparkSession.sparkContext.broadcast(model_bytes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            check_parity(_codec(shared.value), shared.value, HARD_TEXTS + batch.column("text").to_pylist())
            yield batch.slice(0, 0)

    documents.select("text").where("text is not null").limit(PARITY_TEXTS).mapInArrow(compare, "text string").collect()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = batch.column("text")
            for a, b in row_chunks(utf8(texts)[1], BATCH_BYTES):
                ids, offsets = codec.encode(texts.slice(a, b - a))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
                back = codec.decode(ids, offsets)
                same = pc.equal(back, pc.fill_null(texts.slice(a, b - a), "").cast(pa.large_string()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), lists, same],
                                                 ["doc_id", "input_ids", "decodes"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = fresh_dir(documents.sparkSession, "encoded-texts")
    rows.mapInArrow(run, "doc_id long, input_ids array<int>, decodes boolean").write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, with their number and whether they decode to the text.

    ``model_file`` defaults to the 32,000-piece model in the folder ``$TOKENIZER_DIR``.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = encode(documents, model_file or default_model())
    return encoded.select("doc_id", F.size("input_ids").cast("long").alias("n_tokens"), "decodes", "input_ids")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

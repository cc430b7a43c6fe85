"""Packing lake tables into ZIP deliveries, compressed by many tasks even for one archive.

Rows become CSV lines with Spark expressions.  An entry's lines are dealt into blocks by
their hashes, as many as its size calls for, and each block is sorted and compressed by some
task.  Deflated blocks can follow each other in one entry, so the last step only joins
bytes: one task per archive streams its blocks into place and works out the entry's checksum
from those of the blocks.  Blocks are staged in the shared folder, so a lost executor costs
a few of them.

Blocks depend on the lines alone and every entry carries a fixed timestamp: the same input
gives the same bytes however it was partitioned.  An archive is written under a temporary
name and moved into place when complete.
"""

from __future__ import annotations

import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.config import broadcast_if_small, estimated_input_bytes, fresh_dir
from feedlake.functions.csvtext import csv_header, csv_line
from feedlake.sources.storage import filesystem, temp_path

# Timestamp stored on every entry, so archives do not depend on when they were written.
ENTRY_TIME = (1980, 1, 1, 0, 0, 0)
#: Bytes of lines in a compressed block, about.
BLOCK_BYTES = 32 << 20
_ENTRY_KEY = ["delivery_key", "entry_name"]
#: Bytes of memory for an entry's names and number of blocks, about.
_ENTRY_ROW_BYTES = 200

PACK_SCHEMA = T.StructType([
    T.StructField("delivery_key", T.StringType()),
    T.StructField("archive_path", T.StringType()),
    T.StructField("entry_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])
_PACK_ARROW = pa.schema([("delivery_key", pa.string()), ("archive_path", pa.string()),
                         ("entry_name", pa.string()), ("n_rows", pa.int64())])


def entry_lines(df: DataFrame, key: str, entry_name: str) -> DataFrame:
    """(delivery_key, entry_name, line) for every row of ``df``; ``key`` is the key column."""
    data_cols = [f for f in df.schema.fields if f.name != key]
    schema = T.StructType(data_cols)
    return df.select(F.col(key).cast("string").alias("delivery_key"),
                     F.lit(entry_name).alias("entry_name"), csv_line(schema).alias("line"))


def _times_x(columns: list[int], value: int) -> int:
    """A 32x32 bit matrix, given by columns, times a vector of bits."""
    out = 0
    for column in columns:
        if value & 1:
            out ^= column
        value >>= 1
    return out


def joined_crc(first: int, second: int, second_bytes: int) -> int:
    """CRC-32 of two byte strings in a row, from their own checksums and the second one's length."""
    move = [0xEDB88320, *(1 << k for k in range(31))]  # what one more zero bit does to a checksum
    for _ in range(3):
        move = [_times_x(move, c) for c in move]
    while second_bytes:
        if second_bytes & 1:
            first = _times_x(move, first)
        move = [_times_x(move, c) for c in move]
        second_bytes >>= 1
    return first ^ second


_BLOCK = "delivery_key string, entry_name string, block long, n_rows long, n_bytes long, crc long, body binary"


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of sorted lines; the deflated body can be followed by others."""
    names = [c.split()[0] for c in _BLOCK.split(", ")]
    current, state = None, None

    def finished() -> pa.RecordBatch:
        rows, size, crc, parts, deflate = state
        parts.append(deflate.flush(zlib.Z_FULL_FLUSH))
        types = [pa.string(), pa.string(), *[pa.int64()] * 4, pa.binary()]
        values = [*current, rows, size, crc, b"".join(parts)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in names[:3]), strict=True))
        texts = batch.column("line")
        starts = [i for i, k in enumerate(keys) if i == 0 or k != keys[i - 1]]
        for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
            if keys[a] != current:
                if current is not None:
                    yield finished()
                current, state = keys[a], [0, 0, 0, [], zlib.compressobj(6, zlib.DEFLATED, -15)]
            data = ("\n".join(texts.slice(a, b - a).to_pylist()) + "\n").encode()
            state[:3] = state[0] + b - a, state[1] + len(data), zlib.crc32(data, state[2])
            state[3].append(state[4].compress(data))
    if current is not None:
        yield finished()


class _ArchiveWriter:
    """Writes one archive whose entries' bodies arrive as deflated blocks."""

    def __init__(self, fs, path: str) -> None:
        self.fs, self.path, self.tmp = fs, path, temp_path(path)
        self.stream = fs.open_output_stream(self.tmp)
        self.zf = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_DEFLATED)
        self.info = None

    def add(self, entry: str, header: str, n_bytes: int, crc: int, body: bytes) -> None:
        if self.info is None or self.info.filename != entry:
            self.end_entry()
            self.info = zipfile.ZipInfo(entry, date_time=ENTRY_TIME)
            self.info.compress_type, self.info.external_attr = zipfile.ZIP_DEFLATED, 0o644 << 16
            self.info.flag_bits |= 8  # sizes and checksum follow the body
            self.info.CRC = self.info.compress_size = self.info.file_size = 0
            self.info.header_offset = self.zf.fp.tell()
            self.zf.fp.write(self.info.FileHeader(zip64=True))
            line, deflate = (header + "\n").encode(), zlib.compressobj(6, zlib.DEFLATED, -15)
            self._append(len(line), zlib.crc32(line), deflate.compress(line) + deflate.flush(zlib.Z_FULL_FLUSH))
        self._append(n_bytes, crc, body)

    def _append(self, n_bytes: int, crc: int, body: bytes) -> None:
        self.zf.fp.write(body)
        self.info.CRC = joined_crc(self.info.CRC, crc, n_bytes)
        self.info.file_size += n_bytes
        self.info.compress_size += len(body)

    def end_entry(self) -> None:
        if self.info is not None:
            self._append(0, 0, b"\x03\0")  # an empty last block
            self.zf.fp.write(struct.pack("<4sLQQ", b"PK\7\x08", self.info.CRC, self.info.compress_size, self.info.file_size))
            self.zf.filelist.append(self.info)
            self.zf.NameToInfo[self.info.filename] = self.info
            self.zf.start_dir = self.zf.fp.tell()

    def close(self) -> None:
        self.end_entry()
        self.zf.close()
        self.stream.close()
        self.fs.move(self.tmp, self.path)


def dealt_into_blocks(lines: DataFrame, block_bytes: int) -> DataFrame:
    """``lines`` with the ``block`` of their entry that each belongs to; those without a key are left out.

    Only entries of several blocks are looked up.  There is at most one of them for every ``block_bytes`` of
    lines, so they are broadcast and the lines are not shuffled for it.
    """
    lines = lines.where("delivery_key is not null and entry_name is not null")
    large = (lines.groupBy(*_ENTRY_KEY).agg(F.ceil(F.sum(F.octet_length("line") + 1) / block_bytes).alias("n_blocks"))
             .where("n_blocks > 1"))
    size = estimated_input_bytes(lines) // block_bytes * _ENTRY_ROW_BYTES
    return (lines.join(broadcast_if_small(large, size=size), _ENTRY_KEY, "left")
            .select(*_ENTRY_KEY, F.pmod(F.xxhash64("line"), F.coalesce("n_blocks", F.lit(1))).alias("block"), "line"))


def pack(lines: DataFrame, headers: dict[str, str], root: str, partitions: int | None = None,
         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write ``<root>/<delivery_key>.zip`` for every key of ``lines``.

    ``lines`` has (delivery_key, entry_name, line); ``headers`` gives each entry's header line.  Entries are
    written in name order.  The lines of an entry of up to ``block_bytes`` are sorted; a larger one is a row
    of sorted blocks.  Each line ends in ``\\n``.  Returns one row per written entry with its record count.
    Blocks are compressed at once; archives are written when the result is evaluated; evaluate it once.
    """
    spark, entry_key = lines.sparkSession, _ENTRY_KEY
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = fresh_dir(spark, "blocks")
    (dealt_into_blocks(lines, block_bytes)
     .repartition(n, *entry_key, "block").sortWithinPartitions(*entry_key, "block", "line")
     .mapInArrow(_compress, _BLOCK).write.parquet(staged))
    hdrs = dict(headers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        fs.create_dir(base, recursive=True)
        key, archive, counts = None, None, {}

        def finished() -> pa.RecordBatch:
            archive.close()
            return pa.RecordBatch.from_pylist([{"delivery_key": key, "archive_path": archive.path, "entry_name": e, "n_rows": c}
                                               for e, c in counts.items()], schema=_PACK_ARROW)

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["delivery_key"] != key:
                    if archive is not None:
                        yield finished()
                    key, counts = row["delivery_key"], {}
                    archive = _ArchiveWriter(fs, f"{base}/{key}.zip")
                entry = row["entry_name"]
                archive.add(entry, hdrs[entry], row["n_bytes"], row["crc"], row["body"])
                counts[entry] = counts.get(entry, 0) + row["n_rows"]
        if archive is not None:
            yield finished()

    return (spark.read.parquet(staged).repartition(n, "delivery_key").sortWithinPartitions(*entry_key, "block")
            .mapInArrow(run, PACK_SCHEMA))


def header_of(df: DataFrame, key: str) -> str:
    return csv_header(T.StructType([f for f in df.schema.fields if f.name != key]))

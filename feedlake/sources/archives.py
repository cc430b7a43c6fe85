"""The archive store: delivered ZIP files as DataFrames.

A feed is a DataFrame with one row per delivered file, in the shape of Spark's
``binaryFile`` source: ``path``, ``modification_time``, ``length``, ``content``.
It comes from a landing folder (:func:`read_landing`, batch or streaming) or
from a table that already holds such rows (:func:`read_feed_table`).

Spark has no ZIP reader, and an archive cannot be split, so parallelism comes
from the number of archives: each task opens the archives of its partition
with :mod:`zipfile` inside ``mapInArrow``, one archive at a time, and emits
Arrow batches.  Everything after that -- path checks, duplicates, typing,
joins, reports -- runs as ordinary Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.paths import normalize_entry
from feedlake.sources.storage import filesystem

# Arrow rows emitted per output batch by the archive readers.
_OUT_BATCH = 8192
# Generous upper bound on the fields of one CSV record.
_MAX_FIELDS = 1024
# Bytes of inflated CSV parsed per block: bounds a task's memory whatever the entry size.
_CSV_BLOCK = 16 << 20


def read_feed_table(spark: SparkSession, path: str, *extra: str) -> DataFrame:
    """A Parquet table of delivered files (path, modification_time, length, content, and columns ``extra``)."""
    return spark.read.parquet(path).select(
        "path", F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
        F.col("length").cast("bigint").alias("length"), "content", *extra)


# Schema of Spark's ``binaryFile`` source (a stream must declare it).
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def landing_reader(spark: SparkSession, streaming: bool = False):
    """``binaryFile`` reader for a landing folder, streaming or batch."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("binaryFile")
    if streaming:
        reader = reader.schema(BINARY_FILE_SCHEMA)
        # A file stamped long ago must still be picked up when it arrives.
        reader = reader.option("maxFileAge", "36500d")
    return reader


def as_feed(df: DataFrame) -> DataFrame:
    """Rename a ``binaryFile`` listing to the feed's column names."""
    # The file time as a wall-clock time in the session's zone, like the feed table's.
    return df.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                     "length", "content")


def read_landing(spark: SparkSession, glob: str, with_content: bool = True) -> DataFrame:
    """Batch listing of delivered files matching ``glob`` (e.g. ``root/*/*``).

    Without ``with_content`` the listing carries no bytes (Spark does not read
    the files); the archive readers then open each file by path in their
    tasks, reading only the parts they need.
    """
    feed = as_feed(landing_reader(spark).load(glob))
    return feed if with_content else feed.drop("content")


def _open(content: bytes | None) -> tuple[zipfile.ZipFile | None, str | None]:
    if content is None:
        return None, "no content"
    try:
        return zipfile.ZipFile(io.BytesIO(content), metadata_encoding="utf-8"), None
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"


class _RandomAccess:
    """A pyarrow input file as :mod:`zipfile` expects it: a seek before the start
    raises ``OSError`` (which zipfile handles), not Arrow's error."""

    def __init__(self, handle):
        self.handle = handle

    def seek(self, offset: int, whence: int = 0) -> int:
        try:
            return self.handle.seek(offset, whence)
        except (pa.ArrowInvalid, ValueError) as exc:
            raise OSError(str(exc)) from None

    def tell(self) -> int:
        return self.handle.tell()

    def read(self, n: int | None = -1) -> bytes:
        return self.handle.read() if n is None or n < 0 else self.handle.read(n)

    def seekable(self) -> bool:
        return True

    def close(self) -> None:
        self.handle.close()


def _open_path(path: str) -> tuple[zipfile.ZipFile | None, str | None]:
    """Open an archive in place; only its central directory (and the entries
    asked for later) are read, not the whole file."""
    try:
        fs, local = filesystem(path)
        handle = _RandomAccess(fs.open_input_file(local))
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"
    try:
        zf = zipfile.ZipFile(handle, metadata_encoding="utf-8")
    except Exception as exc:
        handle.close()
        return None, f"{type(exc).__name__}: {exc}"
    zf.feedlake_handle = handle
    return zf, None


def _close(zf: zipfile.ZipFile | None) -> None:
    if zf is not None:
        zf.close()
        handle = getattr(zf, "feedlake_handle", None)
        if handle is not None:
            handle.close()


def source_columns(feed: DataFrame, *extra: str) -> list[str]:
    """Columns an archive reader needs: the bytes when the feed carries them,
    otherwise just the path (each task then opens the file itself)."""
    return ["path", *extra, *(["content"] if "content" in feed.columns else [])]


def archives_in(batch: pa.RecordBatch):
    """(row index, path, opened archive or None, error) for each file of a batch."""
    paths = batch.column("path").to_pylist()
    contents = batch.column("content") if "content" in batch.schema.names else None
    for i, path in enumerate(paths):
        zf, err = _open(contents[i].as_py()) if contents is not None else _open_path(path)
        try:
            yield i, path, zf, err
        finally:
            _close(zf)


# --------------------------------------------------------------------------- entries

SCAN_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("entry_index", T.LongType()),
    T.StructField("entry_name", T.StringType()),
    T.StructField("is_directory", T.BooleanType()),
    T.StructField("size", T.LongType()),
    T.StructField("compressed_size", T.LongType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for batch in batches:
        for _, path, zf, err in archives_in(batch):
            infos = zf.infolist() if zf is not None else []
            if not infos:
                # The archive itself: unreadable, or readable with no entry.
                rows.append((path, None, None, None, None, None, zf is not None, err))
            for idx, info in enumerate(infos):
                rows.append((path, idx, info.filename, info.filename.endswith("/"),
                             info.file_size, info.compress_size, True, None))
            if len(rows) >= _OUT_BATCH:
                yield _rows_to_batch(rows, _SCAN_ARROW)
                rows = []
    if rows:
        yield _rows_to_batch(rows, _SCAN_ARROW)


def _rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


_SCAN_ARROW = pa.schema([
    ("archive_path", pa.string()), ("entry_index", pa.int64()), ("entry_name", pa.string()),
    ("is_directory", pa.bool_()), ("size", pa.int64()), ("compressed_size", pa.int64()),
    ("readable", pa.bool_()), ("error", pa.string()),
])


def scan_archives(feed: DataFrame) -> DataFrame:
    """Read the central directory of every file in ``feed``.

    One row per entry of each readable archive (``entry_index`` = 0-based stored
    position, names decoded as UTF-8, directories and repeated names kept), and
    one row with a null ``entry_index`` for a file that is not a readable ZIP
    (``readable`` false, ``error`` set) or is a ZIP with no entry.  Only the
    central directory is read; no entry is inflated.  When ``feed`` has no
    ``content`` column (a listing from :func:`read_landing` with
    ``with_content=False``), each task opens the files by path and reads only
    their central directories.
    """
    return feed.select(*source_columns(feed)).mapInArrow(_scan_batches, SCAN_SCHEMA)


# --------------------------------------------------------------------------- CSV entries

def _sound_entries(zf: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo] | None:
    """Last file entry per normalised path, or None if any entry is unsafe."""
    latest: dict[str, zipfile.ZipInfo] = {}
    for info in zf.infolist():
        safe, rel = normalize_entry(info.filename)
        if not safe:
            return None
        if not info.filename.endswith("/"):
            latest[rel] = info
    return latest


class _Malformed(Exception):
    """A record with the wrong number of fields: switch to the exact parser."""


def _column_map(header: list[str], declared: list[str], width: int) -> list[int | None]:
    pos: dict[str, int] = {}
    for i, name in enumerate(header):
        pos.setdefault(name, i)
    return [pos.get(declared[j]) if j < len(declared) else None for j in range(width)]


def _fast_batches(open_entry, declared: list[str], width: int):
    """Stream an entry through Arrow's CSV reader, block by block.

    Yields (cells, first record number) per block.  Raises :class:`_Malformed`
    at the first block holding a record of the wrong width (Arrow cannot say
    which record it was); blocks before it were yielded with exact numbers.
    """
    invalid = []

    def on_invalid(row):
        invalid.append(row)
        return "skip"

    reader = pacsv.open_csv(
        open_entry(),
        read_options=pacsv.ReadOptions(autogenerate_column_names=True, use_threads=False,
                                       block_size=_CSV_BLOCK),
        parse_options=pacsv.ParseOptions(newlines_in_values=True, invalid_row_handler=on_invalid),
        convert_options=pacsv.ConvertOptions(
            column_types={f"f{i}": pa.string() for i in range(_MAX_FIELDS)},
            strings_can_be_null=True, quoted_strings_can_be_null=False, null_values=[""]))
    columns = None
    next_record = 1
    for batch in reader:
        if invalid:
            raise _Malformed(next_record)
        if columns is None:
            if batch.num_rows == 0:
                continue
            header = [("" if v is None else v) for v in batch.slice(0, 1).to_pylist()[0].values()]
            columns = _column_map(header, declared, width)
            batch = batch.slice(1)
        n = batch.num_rows
        if n == 0:
            continue
        cells = [batch.column(c) if c is not None and c < batch.num_columns else pa.nulls(n, pa.string())
                 for c in columns]
        yield cells, next_record
        next_record += n
    if invalid:
        raise _Malformed(next_record)


def _exact_batches(open_entry, declared: list[str], width: int, skip: int):
    """Record-by-record parse (Python ``csv``) from data record ``skip + 1`` on.

    Keeps records of the wrong width as rows with ``bad_shape`` set and null
    cells.  Unquoted empty fields are None, quoted empty fields ``''``.
    """
    # Bytes that are not UTF-8 become U+FFFD instead of failing the whole task.
    text = io.TextIOWrapper(open_entry(), encoding="utf-8-sig", errors="replace", newline="")
    csv.field_size_limit(sys.maxsize)  # cells of any length
    reader = csv.reader(text, quoting=csv.QUOTE_NOTNULL, strict=False)
    columns = None
    record_no = 0
    rows: list[list[str | None] | None] = []
    first = skip + 1

    def flush():
        cols = [[None if r is None or c is None else r[c] for r in rows] for c in columns]
        return ([pa.array(x, pa.string()) for x in cols], first, [r is None for r in rows])

    for rec in reader:
        if not rec:
            continue
        if columns is None:
            header = [("" if v is None else v) for v in rec]
            columns = _column_map(header, declared, width)
            n_fields = len(header)
            continue
        record_no += 1
        if record_no <= skip:
            continue
        rows.append(rec if len(rec) == n_fields else None)
        if len(rows) >= _OUT_BATCH:
            yield flush()
            first += len(rows)
            rows = []
    if rows:
        yield flush()


def _entry_batches(open_entry, declared: list[str], width: int):
    """(cells in declared order, first record number, bad-shape flags or None) per block."""
    emitted = 0
    try:
        for cells, first in _fast_batches(open_entry, declared, width):
            yield cells, first, None
            emitted = first - 1 + len(cells[0])
        return
    except (_Malformed, UnicodeDecodeError, pa.ArrowInvalid):
        pass
    yield from _exact_batches(open_entry, declared, width, emitted)


def entry_damage(zf: zipfile.ZipFile, infos: list[zipfile.ZipInfo]) -> tuple[str, str] | None:
    """Name and error of the first entry whose body cannot be read whole, checksum included.

    Bodies are inflated block by block and dropped, so memory does not grow with them.
    Encrypted entries and unknown compression methods count as damage too.
    """
    for info in infos:
        try:
            with zf.open(info) as body:
                while body.read(1 << 20):
                    pass
        except (zipfile.BadZipFile, zlib.error, OSError, EOFError, RuntimeError, ValueError) as error:
            return info.filename, str(error) or type(error).__name__
    return None


def damaged_archives(feed: DataFrame, entry_names: list[str]) -> DataFrame:
    """(archive_path, entry_name, error) for each sound archive of which loads take nothing,
    because the body of a wanted entry is damaged: the first such entry."""
    wanted = sorted(set(entry_names))

    def run(batches):
        for batch in batches:
            for _, path, zf, _ in archives_in(batch):
                latest = _sound_entries(zf) if zf is not None else None
                damage = entry_damage(zf, [latest[n] for n in wanted if n in latest]) if latest else None
                if damage:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, [[path], [damage[0]], [damage[1]]], strict=True)))

    names = ["archive_path", "entry_name", "error"]
    return feed.select(*source_columns(feed)).mapInArrow(run, "archive_path string, entry_name string, error string")


def loadable_archives(feed: DataFrame, entry_names: list[str]) -> DataFrame:
    """(archive_path, entries) for each archive that loads read: those of the named entries that it holds.

    An archive that is unsound, or has damage in a wanted entry, is left out.
    """
    wanted = sorted(set(entry_names))

    def run(batches):
        for batch in batches:
            for _, path, zf, _ in archives_in(batch):
                latest = _sound_entries(zf) if zf is not None else None
                if latest is None:
                    continue
                held = [n for n in wanted if n in latest]
                if not entry_damage(zf, [latest[n] for n in held]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path]), pa.array([held], pa.list_(pa.string()))], ["archive_path", "entries"])

    return feed.select(*source_columns(feed)).mapInArrow(run, "archive_path string, entries array<string>")


def _raw_schema(width: int) -> T.StructType:
    return T.StructType(
        [T.StructField("archive_path", T.StringType()),
         T.StructField("modification_time", T.TimestampNTZType()),
         T.StructField("entry_name", T.StringType()),
         T.StructField("record_no", T.LongType()),
         T.StructField("bad_shape", T.BooleanType())]
        + [T.StructField(f"c{j}", T.StringType()) for j in range(width)])


def _records(zf: zipfile.ZipFile, latest: dict[str, zipfile.ZipInfo], declared: dict[str, list[str]], width: int,
             archive: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The records of the declared CSV entries; the columns ``archive`` are the same in every row."""
    for name in sorted(set(declared) & set(latest)):
        for cells, first, bad in _entry_batches(lambda info=latest[name]: zf.open(info), declared[name], width):
            n = len(cells[0])
            own = {**{k: [v] * n for k, v in archive.items()}, "entry_name": [name] * n,
                   "record_no": range(first, first + n), "bad_shape": bad if bad is not None else [False] * n}
            arrays = [pa.array(own[f.name], f.type) for f in list(schema)[:-width]]
            yield from pa.Table.from_arrays(arrays + list(cells), schema=schema).to_batches(max_chunksize=_OUT_BATCH)


#: ``entry_name`` of the rows that say how a whole archive was found.
VERDICT = "(archive)"


def read_deliveries(feed: DataFrame, declared: dict[str, list[str]], whole: bool = True) -> DataFrame:
    """Records and verdicts of all archives, in one pass over their bytes.

    Rows are those of :func:`read_csv_entries` with the feed's ``delivery_no`` (-1 if it has none).
    Each file also has a row with the entry name :data:`VERDICT`: ``c0`` is ``ok``, ``corrupt``,
    ``unsafe_path`` or ``damaged``, ``c1`` the first error and ``c2`` the declared entries it holds, one a
    line.  Archives that are not ``ok`` have no other rows.  Without ``whole`` only damage in declared
    entries counts.
    """
    width = max(3, *(len(c) for c in declared.values()))
    schema = T.StructType([T.StructField("delivery_no", T.LongType()), *_raw_schema(width)])
    kinds = {T.LongType(): pa.int64(), T.BooleanType(): pa.bool_(), T.TimestampNTZType(): pa.timestamp("us")}
    arrow_schema = pa.schema([(f.name, kinds.get(f.dataType, pa.string())) for f in schema])

    def judge(zf, err) -> tuple[str, str | None, dict[str, zipfile.ZipInfo]]:
        if zf is None:
            return "corrupt", err, {}
        latest = _sound_entries(zf)
        if latest is None:
            return "unsafe_path", next(i.filename for i in zf.infolist() if not normalize_entry(i.filename)[0]), {}
        damage = entry_damage(zf, zf.infolist() if whole else [latest[n] for n in sorted(declared) if n in latest])
        return ("damaged", ": ".join(damage), {}) if damage else ("ok", None, latest)

    def run(batches):
        for batch in batches:
            for i, path, zf, err in archives_in(batch):
                archive = {"delivery_no": batch.column("delivery_no")[i].as_py(), "archive_path": path,
                           "modification_time": batch.column("modification_time")[i].cast(pa.timestamp("us")).as_py()}
                status, error, latest = judge(zf, err)
                held = "\n".join(sorted(set(declared) & set(latest)))
                verdict = {**archive, "entry_name": VERDICT, "bad_shape": False, "c0": status, "c1": error, "c2": held}
                yield pa.RecordBatch.from_pylist([verdict], arrow_schema)
                yield from _records(zf, latest, declared, width, archive, arrow_schema)

    number = F.col("delivery_no") if "delivery_no" in feed.columns else F.lit(-1)
    numbered = feed.withColumn("delivery_no", number.cast("long"))
    return numbered.select(*source_columns(numbered, "modification_time", "delivery_no")).mapInArrow(run, schema)


def read_csv_entries(feed: DataFrame, declared: dict[str, list[str]]) -> DataFrame:
    """Every record of the wanted CSV entries of every *sound* archive, as text.

    ``declared`` maps an entry name (e.g. ``orders.csv``) to its table's column
    names.  An archive is sound when it opens as a ZIP and no entry is unsafe;
    unsound archives give no rows (see :mod:`feedlake.operators.entries` for
    their report).  Of entries with the same normalised path the last counts.
    Columns are matched by header name: ``c0..`` hold the declared columns in
    declared order (null when absent from the header).  ``record_no`` numbers
    data records from 1 (a quoted newline does not start one); a record with
    the wrong number of fields has ``bad_shape`` set and null cells.
    If the body of a wanted entry is damaged, its archive gives no rows at all, never
    a part of them; :func:`damaged_archives` lists these.  Unquoted empty fields are null, quoted empty fields are ``''``.
    """
    width = max(len(c) for c in declared.values())
    schema = _raw_schema(width)
    arrow_schema = pa.schema([(f.name, pa.string() if f.name != "record_no" else pa.int64())
                              for f in schema.fields])
    arrow_schema = arrow_schema.set(1, pa.field("modification_time", pa.timestamp("us")))
    arrow_schema = arrow_schema.set(4, pa.field("bad_shape", pa.bool_()))
    wanted = dict(declared)

    def run(batches):
        for batch in batches:
            mtimes = batch.column("modification_time")
            for i, path, zf, _ in archives_in(batch):
                if zf is None:
                    continue
                latest = _sound_entries(zf)
                if latest is None:
                    continue
                if entry_damage(zf, [latest[n] for n in sorted(wanted) if n in latest]):
                    continue
                mt = mtimes[i].cast(pa.timestamp("us")).as_py()
                yield from _records(zf, latest, wanted, width, {"archive_path": path, "modification_time": mt}, arrow_schema)

    return feed.select(*source_columns(feed, "modification_time")).mapInArrow(run, schema)


CONTENT_SCHEMA = T.StructType([
    T.StructField("delivery_no", T.LongType()), T.StructField("archive_path", T.StringType()),
    T.StructField("entry_index", T.LongType()), T.StructField("entry_name", T.StringType()),
    T.StructField("block_no", T.LongType()), T.StructField("content", T.BinaryType()),
    T.StructField("intact", T.BooleanType())])


def read_entry_blocks(feed: DataFrame, names: list[str], block_bytes: int = 1 << 16) -> DataFrame:
    """The bytes of chosen entries, in blocks of ``block_bytes``, without unpacking anything else.

    An entry is chosen if its normalised path is one of ``names``; repeated names are all kept.  Its
    blocks, joined by ``block_no``, are the entry exactly; an empty entry has one empty block.  An entry
    that cannot be inflated or fails its checksum has a single row without content, ``intact`` false: it
    is read through once before any block is given out, so memory holds a few blocks whatever its size.
    Files that are no readable archive have no rows.  ``delivery_no`` is -1 if the feed has none.
    """
    wanted, columns = set(names), CONTENT_SCHEMA.names
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.bool_()]

    def blocks(zf, info):
        if entry_damage(zf, [info]):
            yield 0, None, False
            return
        with zf.open(info) as body:
            number, content = 0, body.read(block_bytes)
            while content or not number:
                yield number, content, True
                number, content = number + 1, body.read(block_bytes)

    def run(batches):
        for batch in batches:
            numbers = batch.column("delivery_no").to_pylist()
            for i, path, zf, _ in archives_in(batch):
                for index, info in enumerate(zf.infolist() if zf is not None else []):
                    if info.filename.endswith("/") or normalize_entry(info.filename)[1] not in wanted:
                        continue
                    for block in blocks(zf, info):
                        row = (numbers[i], path, index, info.filename, *block)
                        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], columns)

    number = F.col("delivery_no") if "delivery_no" in feed.columns else F.lit(-1)
    numbered = feed.where(F.col("path").endswith(".zip")).withColumn("delivery_no", number.cast("long"))
    return numbered.select(*source_columns(numbered, "delivery_no")).mapInArrow(run, CONTENT_SCHEMA)


HEADER_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("entry_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])


def read_headers(feed: DataFrame, entry_names: list[str]) -> DataFrame:
    """The header record (byte-order mark and quotes removed) of each wanted entry
    of each sound archive; only the start of each entry is inflated."""
    wanted = set(entry_names)

    def run(batches):
        rows = []
        for batch in batches:
            for _, path, zf, _ in archives_in(batch):
                latest = _sound_entries(zf) if zf is not None else None
                if not latest:
                    continue
                for name in sorted(wanted & set(latest)):
                    try:
                        with zf.open(latest[name]) as fh:
                            text = io.TextIOWrapper(fh, encoding="utf-8-sig", newline="")
                            header = next(csv.reader(text), [])
                    except Exception:
                        continue
                    rows.append({"archive_path": path, "entry_name": name, "header": header})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_HEADER_ARROW)

    return feed.select(*source_columns(feed)).mapInArrow(run, HEADER_SCHEMA)


_HEADER_ARROW = pa.schema([("archive_path", pa.string()), ("entry_name", pa.string()),
                           ("header", pa.list_(pa.string()))])


STATUS_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_entries", T.LongType()),
])
_STATUS_ARROW = pa.schema([("archive_path", pa.string()), ("modification_time", pa.timestamp("us")),
                           ("status", pa.string()), ("n_entries", pa.int64())])


def archive_status_rows(feed: DataFrame) -> DataFrame:
    """One status row per file, decided inside the reading task: ``corrupt`` (no
    readable central directory), ``unsafe_path`` or ``ok``.

    The same rule as :func:`feedlake.operators.entries.archive_status`, in one
    row per archive, for streaming queries that aggregate statuses further
    (a stream cannot chain two aggregations in update mode).
    """

    def run(batches):
        rows = []
        for batch in batches:
            mtimes = batch.column("modification_time")
            for i, path, zf, _ in archives_in(batch):
                mt = mtimes[i].cast(pa.timestamp("us")).as_py()
                if zf is None:
                    rows.append((path, mt, "corrupt", None))
                    continue
                infos = zf.infolist()
                unsafe = any(not normalize_entry(info.filename)[0] for info in infos)
                rows.append((path, mt, "unsafe_path" if unsafe else "ok", len(infos)))
            if len(rows) >= _OUT_BATCH:
                yield _rows_to_batch(rows, _STATUS_ARROW)
                rows = []
        if rows:
            yield _rows_to_batch(rows, _STATUS_ARROW)

    return feed.select(*source_columns(feed, "modification_time")).mapInArrow(run, STATUS_SCHEMA)

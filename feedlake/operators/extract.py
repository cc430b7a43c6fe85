"""Safe, parallel extraction of delivered archives into a folder tree.

Each archive is validated completely before any byte of it is written: an
archive that does not open, or has any entry that is absolute or climbs out
of the destination once ``.`` and ``..`` are resolved, writes nothing and is
reported.  Sound archives extract to ``<root>/<archive path without .zip>/``:
directory entries create folders (and give no row), missing parents are
created, of several entries with one normalised path only the last is
written, existing files are overwritten and unrelated files are left alone.
Nested archives are written as ordinary files, never opened.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.paths import normalize_entry
from feedlake.operators.entries import zip_files
from feedlake.sources.archives import archives_in, entry_damage, source_columns
from feedlake.sources.storage import filesystem, write_atomically

EXTRACT_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("relative_path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])
_EXTRACT_ARROW = pa.schema([("archive_path", pa.string()), ("relative_path", pa.string()),
                            ("size", pa.int64()), ("content", pa.binary()),
                            ("status", pa.string()), ("error", pa.string())])


def archive_folder(path: str) -> str:
    """Folder an archive extracts to, relative to the root: its path without a
    URI scheme, leading slashes or the final ``.zip``."""
    rel = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", path).lstrip("/")
    return rel[:-4] if rel.endswith(".zip") else rel


def _plan(zf: zipfile.ZipFile | None, error: str | None) -> tuple[list[str], dict[str, zipfile.ZipInfo], str | None]:
    """(directories, last file entry per path, error) of one opened archive."""
    if zf is None:
        return [], {}, f"not a readable zip: {error}"
    dirs: list[str] = []
    files: dict[str, zipfile.ZipInfo] = {}
    for idx, info in enumerate(zf.infolist()):
        safe, rel = normalize_entry(info.filename)
        if not safe:
            return [], {}, f"unsafe entry name at index {idx}: {info.filename}"
        if info.filename.endswith("/"):
            if rel:
                dirs.append(rel)
        else:
            files[rel] = info
    return dirs, files, None


def extract(feed: DataFrame, root: str, with_content: bool = False) -> DataFrame:
    """Extract every sound ``*.zip`` of ``feed`` below ``root``.

    Returns one ``written`` row per file (relative path, size and, if asked,
    the bytes written) and one ``rejected`` row per unsound archive with the
    reason.  The files are written when the result is evaluated; evaluate it once.
    """
    archives = zip_files(feed)
    archives = archives.select(*source_columns(archives))
    keep = bool(with_content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            rows = []
            for _, path, zf, error in archives_in(batch):
                dirs, files, err = _plan(zf, error)
                damage = entry_damage(zf, list(files.values())) if err is None else None
                if damage:  # found before anything of the archive is written
                    err = f"{damage[0]}: {damage[1]}"
                if err is not None:
                    rows.append({"archive_path": path, "relative_path": None, "size": None,
                                 "content": None, "status": "rejected", "error": err})
                    continue
                folder = archive_folder(path)
                fs.create_dir(f"{base}/{folder}", recursive=True)
                for d in dirs:
                    fs.create_dir(f"{base}/{folder}/{d}", recursive=True)
                for rel, info in sorted(files.items()):
                    data = zf.read(info)
                    write_atomically(fs, f"{base}/{folder}/{rel}", data)
                    rows.append({"archive_path": path, "relative_path": f"{folder}/{rel}",
                                 "size": len(data), "content": data if keep else None,
                                 "status": "written", "error": None})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_EXTRACT_ARROW)

    return archives.mapInArrow(run, EXTRACT_SCHEMA)


def written_files(report: DataFrame) -> DataFrame:
    return report.where(F.col("status") == "written").select("relative_path", "content")

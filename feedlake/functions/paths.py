"""Delivery keys, shard folders and archive entry paths as Spark columns.

A delivery is one file in a shard folder, ``<shard>/<key>.zip``.  Its key is an
ISO date for a daily archive or a snapshot name.  Entry names inside an archive
are checked lexically before anything is extracted (the "Zip Slip" guard):

* split the name on ``/`` and drop empty and ``.`` parts;
* ``..`` removes the last ordinary part kept so far, or is kept when there is none;
* the entry is unsafe if the raw name starts with ``/``, if the first remaining
  part is ``..``, or if a file entry (name not ending in ``/``) leaves no part.

Backslashes are ordinary characters.  The same rule exists twice: as Spark
column expressions (used by the entry reports, no Python in the plan) and as
:func:`normalize_entry` (used inside executor tasks that open archives and must
decide on the spot).  Tests check that the two agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.schemas import SNAPSHOTS

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def file_name(path: Column | str) -> Column:
    """Last component of a path."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"([^/]*)$", 1)


def shard(path: Column | str) -> Column:
    """Folder holding a file: the path without its last component."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"^(.*)/[^/]*$", 1)


def shard_key(path: Column | str) -> Column:
    """A short name for the folder holding a file: its last part, and a digest that tells folders of one name apart."""
    folder = F.regexp_replace(shard(path), "^[a-z0-9]+:/+", "/")  # with or without a file system's name
    return F.concat_ws("-", file_name(folder), F.substring(F.sha2(folder, 256), 1, 12))


def delivery_key(path: Column | str) -> Column:
    """File name without a final ``.zip``."""
    return F.regexp_replace(file_name(path), r"\.zip$", "")


def strict_date(text: Column) -> Column:
    """The date written as strict ``yyyy-MM-dd`` text, else null (never raises)."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def is_zip_name(path: Column | str) -> Column:
    return file_name(path).endswith(".zip")


def delivery_kind(path: Column | str) -> Column:
    """``daily`` for ``<real date>.zip``, ``snapshot`` for the five snapshot names, else ``other``."""
    name = file_name(path)
    key = delivery_key(path)
    return (F.when(name.endswith(".zip") & strict_date(key).isNotNull(), F.lit("daily"))
            .when(name.isin([f"{k}.zip" for k in SNAPSHOTS]), F.lit("snapshot"))
            .otherwise(F.lit("other")))


def _folded_parts(name: Column) -> Column:
    parts = F.filter(F.split(name, "/"), lambda p: (p != "") & (p != "."))
    return F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda acc, p: F.when(
            (p == "..") & (F.size(acc) > 0) & (F.element_at(acc, -1) != ".."),
            F.slice(acc, 1, F.size(acc) - 1),
        ).otherwise(F.concat(acc, F.array(p))),
    )


def entry_is_safe(name: Column, is_directory: Column | None = None) -> Column:
    """Whether extracting this entry stays inside the destination folder."""
    folded = _folded_parts(name)
    is_dir = name.endswith("/") if is_directory is None else is_directory
    return (~name.startswith("/")
            & ((F.size(folded) == 0) | (F.element_at(folded, 1) != ".."))
            & (is_dir | (F.size(folded) > 0)))


def entry_safe_path(name: Column, is_directory: Column | None = None) -> Column:
    """Normalised relative path of a safe entry, null for an unsafe one."""
    return F.when(entry_is_safe(name, is_directory), F.array_join(_folded_parts(name), "/"))


def normalize_entry(name: str) -> tuple[bool, str | None]:
    """Python form of the same rule, for code that runs inside an archive-reading task.

    Returns ``(is_safe, safe_path)``; ``safe_path`` is None when unsafe.
    """
    kept: list[str] = []
    for part in name.split("/"):
        if part in ("", "."):
            continue
        if part == ".." and kept and kept[-1] != "..":
            kept.pop()
        else:
            kept.append(part)
    is_dir = name.endswith("/")
    safe = (not name.startswith("/")) and not (kept and kept[0] == "..") and (is_dir or bool(kept))
    return safe, ("/".join(kept) if safe else None)

"""Writing files from executor tasks to shared storage.

Archive packing and extraction write files that Spark's own writers cannot
produce.  They write through :mod:`pyarrow.fs` (local disk, HDFS or object
stores alike), each attempt to its own temporary name, and then move the file
into place, so a retried or speculative task never exposes a half-written file.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a root given as a path or URI (``file:``, ``hdfs:``, ``s3:``...)."""
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def write_atomically(fs: pafs.FileSystem, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` via a temporary sibling and a move (replacing any file)."""
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/_tmp-{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp) as out:
        out.write(data)
    fs.move(tmp, path)


def temp_path(final_path: str) -> str:
    """A per-attempt temporary name beside ``final_path`` (hidden from Spark listings)."""
    parent, name = final_path.rsplit("/", 1)
    return f"{parent}/_tmp-{uuid.uuid4().hex}-{name}"

"""File access for sources that Spark has no reader for.

Paths may be local (plain or ``file:``) or any URI pyarrow's file systems
support (HDFS, S3, GCS, ...), so the same code runs on a laptop and on a
cluster's shared storage.
"""

from __future__ import annotations

from urllib.parse import unquote


def filesystem(path: str):
    """A pyarrow file system and the plain path inside it."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        p = path[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
        return pafs.LocalFileSystem(), p
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def read_bytes(fs, path: str, start: int = 0, length: int | None = None) -> bytes:
    with fs.open_input_file(path) as f:
        if length is None:
            f.seek(start)
            return f.read()
        return f.read_at(length, start)


def exists(fs, path: str) -> bool:
    from pyarrow import fs as pafs

    return fs.get_file_info(path).type != pafs.FileType.NotFound


def files_state(paths: list[str]) -> tuple:
    """Path, size and time of change of each file, which tell whether any was replaced."""
    found = []
    for path in sorted(paths):
        fs, plain = filesystem(unquote(path) if path.startswith("file:") else path)
        info = fs.get_file_info(plain)
        found.append((path, info.size, info.mtime_ns))
    return tuple(found)

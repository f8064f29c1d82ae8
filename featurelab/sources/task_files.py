"""Raw file I/O for executor tasks through PyArrow, using credentials from the task environment.

Spark's readers decompress by file extension, strip byte-order marks and hide byte offsets, and its
writers generate the file names. Use this module when any of these need to be controlled directly.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

# Maps Hadoop URI schemes to PyArrow schemes for the file systems that executors can access.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

READ_BYTES = 2**22


def is_executor_accessible(uri: str) -> bool:
    """Return whether `uri` is a supported Hadoop URI or an absolute path (assumed to be on a shared mount)."""
    return uri.startswith("/") or uri.partition(":")[0] in ARROW_SCHEMES


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI or absolute path to a PyArrow file system and a path within it."""
    scheme, _, remainder = (
        ("file", ":", uri) if uri.startswith("/") else uri.partition(":")
    )
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"Tasks cannot reach {uri}; use one of {', '.join(ARROW_SCHEMES)}"
        )
    if scheme == "file":
        return LocalFileSystem(), "/" + remainder.strip("/")
    return FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{quote(remainder, '/:@')}")


def open_file(uri: str) -> io.BufferedReader:
    """Open a buffered, seekable reader over a file's raw bytes."""
    fs, path = resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), READ_BYTES)


def write_file_atomically(uri: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, so failed or retried tasks cannot leave partial output."""
    fs, path = resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    stream = fs.open_output_stream(temp_path)
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)

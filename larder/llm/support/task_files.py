"""Direct binary file I/O from tasks, for formats that Spark has no writer for.

Paths must be full URIs on a file system that Arrow supports: shared mount, HDFS, S3, GCS or Azure.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_BUFFER_BYTES = 1 << 20


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri` on success, to avoid partial output."""
    fs, path = _locate(uri)
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _locate(uri)
    return fs.open_input_file(path)


def _locate(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )

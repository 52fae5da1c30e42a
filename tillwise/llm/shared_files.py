"""Opening files on shared storage from inside a task, through Arrow's filesystems."""

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_shared_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def create_shared_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, and make its folder if need be."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Hadoop spells paths without escapes, and its ``s3a`` scheme is ``s3`` to Arrow."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", uri), safe="/:@"))

"""Writing and measuring whole files from inside tasks, a chunk at a time."""

import hashlib
import posixpath
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

from pyarrow import fs
from pyspark import cloudpickle

# Tasks receive this module with their closure, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 8 * 2**20


def read_chunks(location: str) -> Iterator[bytes]:
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def write_if_absent(location: str, chunks: Iterable[bytes]) -> tuple[int, int, str]:
    """Store a file unless it exists, and return the lines, size and SHA-256 of the stored copy.

    The file gets its name only once it is complete, so a lost task leaves nothing that a retry would trust.
    """
    filesystem, path = resolve_filesystem(location)
    if not filesystem.get_file_info(path).is_file:
        folder = posixpath.dirname(path)
        draft = f"{folder}/.{uuid4().hex}.partial"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(draft, compression=None) as stream:
            measures = _compute_file_stats(chunks, stream.write)
        if not filesystem.get_file_info(path).is_file:
            filesystem.move(draft, path)
            return measures
        filesystem.delete_file(draft)
    return _compute_file_stats(read_chunks(location), len)


def _compute_file_stats(
    chunks: Iterable[bytes], consume: Callable[[bytes], int]
) -> tuple[int, int, str]:
    line_ends = 0
    size = 0
    digest = hashlib.sha256()
    is_unfinished = False
    for chunk in filter(None, chunks):
        size += consume(chunk)
        digest.update(chunk)
        line_ends = line_ends + chunk.count(b"\n")
        is_unfinished = not chunk.endswith(b"\n")
    return line_ends + is_unfinished, size, digest.hexdigest()


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a Hadoop path. Hadoop does not percent-decode paths, so Arrow must not see them."""
    if not (parts := re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(/.*)", location)):
        return fs.LocalFileSystem(), location
    scheme, authority, path = parts.groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path

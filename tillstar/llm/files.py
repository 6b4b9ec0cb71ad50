"""Direct file I/O from tasks, on storage shared by all executors: a mounted file system, HDFS, S3 or GCS."""

import numpy as np
import pyarrow as pa

from tillstar.sources.raw_files import write_if_absent, resolve_filesystem


def create(path: str) -> pa.NativeFile:
    filesystem, location = resolve_filesystem(path)
    filesystem.create_dir(location.rpartition("/")[0])
    return filesystem.open_output_stream(location, compression=None, buffer_size=2**20)


def open_seekable(path: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted file system are memory-mapped for zero-copy reads."""
    filesystem, location = resolve_filesystem(path)
    return (
        pa.memory_map(location)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(location)
    )


def write_arrays(path: str, **arrays: np.ndarray) -> None:
    """Atomically write arrays as a single-row Arrow file."""
    columns = {
        name: pa.FixedSizeListArray.from_arrays(array.ravel(), array.size)
        for name, array in arrays.items()
    }
    row = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, row.schema) as writer:
        writer.write(row)
    write_if_absent(path, [sink.getvalue().to_pybytes()])


def read_arrays(path: str) -> list[np.ndarray]:
    """Read the arrays written by ``write_arrays``, flattened and in their original order."""
    with open_seekable(path) as source:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ]

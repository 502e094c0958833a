"""Files that tasks write and read themselves, on a mounted file system or any store that Arrow reaches."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs

Arrays = Mapping[str, np.ndarray]

_MAGIC = b"TLRARR01"
_ALIGNMENT = 8


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file that appears under its name only when it is complete, whatever becomes of the task."""
    system, path = _locate(uri)
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    system.move(draft, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access; on a mounted file system it is memory-mapped."""
    system, path = _locate(uri)
    return (
        pa.memory_map(path)
        if isinstance(system, fs.LocalFileSystem)
        else system.open_input_file(path)
    )


def write_arrays(uri: str, arrays: Arrays) -> int:
    """Write flat arrays after a mark, the size of their JSON directory and that directory; return the file's size."""
    directory = json.dumps(
        [(name, array.dtype.str, len(array)) for name, array in arrays.items()]
    ).encode()
    header = _MAGIC + len(directory).to_bytes(8, "little") + directory
    with new_file(uri) as file:
        for part in (header, *(array.tobytes() for array in arrays.values())):
            file.write(part + bytes(-len(part) % _ALIGNMENT))
        return file.tell()


def mmap_arrays(uri: str) -> Arrays:
    """Return read-only views of a file of `write_arrays`. Only a remote file is copied into memory."""
    with open_file(uri) as file:
        content = file.read_buffer()
    if content[:8].to_pybytes() != _MAGIC:
        raise ValueError(f"{uri} is not an array file")
    end = 16 + int.from_bytes(content[8:16].to_pybytes(), "little")
    arrays = {}
    for name, kind, count in json.loads(content[16:end].to_pybytes()):
        start = end + -end % _ALIGNMENT
        arrays[name] = np.frombuffer(content, kind, count, start)
        end = start + arrays[name].nbytes
    return arrays


def flatten_with_prefixes(**parts: Arrays) -> dict[str, np.ndarray]:
    """Put the arrays of several structures into one namespace."""
    return {
        f"{prefix}.{name}": array
        for prefix, arrays in parts.items()
        for name, array in arrays.items()
    }


def select_by_prefix(arrays: Arrays, prefix: str) -> Arrays:
    """Take one structure's arrays out of a namespace that `nested` made."""
    return {
        name.partition(".")[2]: array
        for name, array in arrays.items()
        if name.startswith(f"{prefix}.")
    }


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

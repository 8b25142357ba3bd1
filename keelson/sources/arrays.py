"""Numpy arrays in shared files, written by tasks and mapped into memory by workers."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem


def write_arrays(path: str, *arrays: np.ndarray) -> None:
    """Write ``path.0.npy`` and so on. A file gets its name when it is complete, so a task can run again."""
    files, place = FileSystem.from_uri(path)
    files.create_dir(os.path.dirname(place), recursive=True)
    for i, array in enumerate(arrays):
        unfinished = f"{place}.{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished) as out:
            np.save(out, array)
        files.move(unfinished, f"{place}.{i}.npy")


@lru_cache(maxsize=None)
def mapped(path: str, count: int) -> list[np.ndarray]:
    """The arrays written to ``path``, mapped read-only.

    Files on a mounted file system are mapped where they lie; others are
    copied to the worker's temporary folder first.
    """
    files, place = FileSystem.from_uri(path)
    found = []
    for i in range(count):
        own = f"{place}.{i}.npy"
        if not isinstance(files, LocalFileSystem):
            with files.open_input_stream(own) as remote, tempfile.NamedTemporaryFile(delete=False) as local:
                shutil.copyfileobj(remote, local)
            own = local.name
        found.append(np.load(own, mmap_mode="r"))
    return found

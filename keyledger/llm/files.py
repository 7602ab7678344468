"""Files that tasks write and read themselves, in any store that pyarrow can reach from its URI."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def new_file(folder: str, suffix: str) -> str:
    """A name that no other attempt of any task uses: a task that runs twice leaves two files, and only the
    one named in the committed index counts."""
    return "%s/%s%s" % (folder, uuid.uuid4().hex, suffix)


@contextmanager
def writing(path: str):
    store, name = _located(path)
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(name, compression=None) as out:
        yield out


@contextmanager
def reading(path: str):
    store, name = _located(path)
    with store.open_input_file(name) as source:
        yield source

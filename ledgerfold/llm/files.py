"""Binary files that tasks write to, and read from, a folder all executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def new_name(folder: str, suffix: str) -> str:
    """A file name no other task attempt uses. A retried task writes a new file; lists name only finished ones."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


@contextmanager
def writing(path: str):
    """A new binary file at a path or URI, with its folder."""
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(name, compression=None) as out:
        yield out


@contextmanager
def reading(path: str):
    """An existing binary file at a path or URI, open for random access."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        yield file

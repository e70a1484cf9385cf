"""Binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def _at(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri)


@contextmanager
def written(uri: str) -> Iterator[NativeFile]:
    """A new file that appears under its name only when it is complete.

    A task that is repeated or run twice replaces the file by the same bytes.
    """
    system, path = _at(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(part) as out:
        yield out
    system.move(part, path)


def opened(uri: str) -> NativeFile:
    """A file for reads at any position."""
    system, path = _at(uri)
    return system.open_input_file(path)

"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: A word, everywhere in this package: a run of characters other than ASCII white space. On UTF-8
#: bytes, `bytes.split()` gives the same words.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text that Python handles at a time.
CHUNK_BYTES = 4 << 20

Made = TypeVar("Made")
_held: dict[tuple, object] = {}


def held(make: Callable[..., Made], *args: str) -> Made:
    """What `make` returns for the arguments, kept by this Python worker until it needs another.

    Workers run tasks of many stages in turn; only the latest one's tables and caches stay in memory.
    """
    key = (make, *args)
    if key not in _held:
        _held.clear()
        _held[key] = make(*args)
    return _held[key]  # type: ignore[return-value]


def arrow_bytes(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The column's values, null as empty, in lists of about `most` bytes; a row is never cut."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    start = held = 0
    for end, size in enumerate(sizes, 1):
        held += size
        if held >= most or end == len(sizes):
            yield [x or b"" for x in column.slice(start, end - start).to_pylist()]
            start, held = end, 0


def free_name(rows: DataFrame, name: str) -> str:
    """A name for a further column, which none of the table's columns has."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name = f"{name}_"
    return name

"""Serialize large values as small binary rows, so a task holds only one value in memory at a time.

Spark sends Python thousands of rows per batch. With one row per value, each batch would hold many
values, and several copies of each. The rows of a value must stay in order: they can be cached but
must never be shuffled.
"""

import io
import pickle
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

from tallyfold.learning.passes import Batches

ROW_BYTES = 512
SCHEMA = "bytes binary"


def encode(values: Iterable[Any]) -> Batches:
    """Pickle each value and split the bytes into rows matching ``SCHEMA``."""
    for value in values:
        data = pa.py_buffer(pickle.dumps(value, protocol=5))
        offsets = np.r_[0 : len(data) : ROW_BYTES, len(data)].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), data]
        rows = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        yield pa.record_batch({"bytes": rows})


def decode(batches: Batches) -> Iterator[Any]:
    """Reassemble and unpickle the values, regardless of batch boundaries."""
    stream = io.BufferedReader(_ByteRowReader(batches))
    while stream.peek(1):
        yield pickle.load(stream)


class _ByteRowReader(io.RawIOBase):
    """A file-like stream over the bytes of all rows. Batches are fetched lazily, one at a time."""

    def __init__(self, batches: Batches) -> None:
        self._parts = (
            _concat_row_bytes(batch["bytes"]) for batch in batches if len(batch)
        )
        self._part = pa.BufferReader(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if self._part.tell() == self._part.size():
            self._part = pa.BufferReader(next(self._parts, b""))
        return self._part.readinto(buffer)


def _concat_row_bytes(rows: pa.Array) -> pa.Buffer:
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [rows.offset, rows.offset + len(rows)]
    ]
    return data[start:end]

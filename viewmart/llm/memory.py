"""Limit a Python worker's memory footprint to what its current step needs.

Spark reuses workers across tasks. Arrow and NumPy each retain freed memory in a pool that the other cannot use,
so a worker would otherwise hold the peak usage of both, regardless of what it runs next.
"""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

ArrowData = pa.Table | pa.RecordBatch | pa.Array | pa.ChunkedArray

# Releasing memory takes a few milliseconds, which is not worthwhile for inputs smaller than this.
LARGE_INPUT_BYTES = 512 << 10

# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def release_memory(*inputs: ArrowData) -> None:
    """Return freed memory to the OS if the current step's ``inputs`` total at least ``LARGE_INPUT_BYTES``."""
    if sum(data.nbytes for data in inputs) >= LARGE_INPUT_BYTES:
        pa.default_memory_pool().release_unused()
        if _malloc_trim:
            _malloc_trim(ctypes.c_size_t(0))


@contextmanager
def releasing_memory(*inputs: ArrowData) -> Iterator[None]:
    """Release unused memory before and after the wrapped step if its ``inputs`` are large."""
    release_memory(*inputs)
    yield
    release_memory(*inputs)

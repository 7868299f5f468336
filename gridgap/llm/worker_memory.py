"""Memory of Spark's Python workers, which live on from one stage to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release() -> None:
    """Hand freed memory back to the system; allocators would keep most of it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def releasing(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Make a function over a task's batches release its memory once the last batch is done."""

    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        release()

    return run

"""Memory of Python workers, which Spark keeps and reuses from task to task."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` over a task's batches, whose memory isn't left to the next task of another stage."""

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        release_memory()

    return run

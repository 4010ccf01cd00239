"""Give the memory of finished tasks back to the system.

Spark keeps Python workers for later tasks. The C library and Arrow keep freed
memory for reuse, so every worker would stay as large as its largest task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release() -> None:
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL("libc.so.6").malloc_trim(0)
    except (OSError, AttributeError):
        pass  # another C library, which has no such call


def released(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function of a partition's batches, which releases its memory at the end."""
    @wraps(task)
    def run(batches):
        yield from task(batches)
        release()

    return run

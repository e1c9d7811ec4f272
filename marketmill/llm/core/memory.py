"""Allocator tuning that lets a task reuse the memory of its temporary arrays.

By default the C library returns a multi-megabyte array to the kernel as soon as it is freed, so the next allocation
page-faults on every page again. When sorting and gathering millions of numbers, this overhead is comparable to the
computation itself.
"""

import ctypes
import functools
import inspect
import sys
from collections.abc import Callable

# Parameter numbers of glibc's mallopt, and the largest allocation that it will serve from its heap.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3
_MMAP_THRESHOLD_BYTES = 32 * 2**20

_ACTIVE_TRIM_THRESHOLD_BYTES = 2**30
_IDLE_TRIM_THRESHOLD_BYTES = 48 * 2**20


def _glibc() -> ctypes.CDLL | None:
    libc = ctypes.CDLL(None) if sys.platform == "linux" else None
    return libc if hasattr(libc, "malloc_trim") else None


def reusing_memory(work: Callable) -> Callable:
    """Wrap ``work`` to retain freed memory while it runs and release all but a small reserve when it returns.

    This does not affect results and is a no-op without glibc.
    """

    @functools.wraps(work)
    def wrapper(*args):
        if not (libc := _glibc()):
            return work(*args)
        libc.mallopt(_MMAP_THRESHOLD, _MMAP_THRESHOLD_BYTES)
        libc.mallopt(_TRIM_THRESHOLD, _ACTIVE_TRIM_THRESHOLD_BYTES)
        try:
            return work(*args)
        finally:
            libc.malloc_trim(ctypes.c_size_t(_IDLE_TRIM_THRESHOLD_BYTES))
            libc.mallopt(_TRIM_THRESHOLD, 2 * _MMAP_THRESHOLD_BYTES)

    # Spark counts a grouped function's parameters to decide whether to pass the grouping key.
    wrapper.__signature__ = inspect.signature(work)
    return wrapper

"""Memory management for Python workers, which Spark reuses across tasks and steps.

Anything one step leaves in a worker would count against executor memory in all later steps.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa

Value = TypeVar("Value")

# glibc retains freed memory in the process until malloc_trim returns it to the OS.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

_worker_cache: dict[Hashable, Any] = {}
_latest_step: str | None = None


def get_or_build_cached(key: Hashable, build: Callable[[], Value]) -> Value:
    """Return the worker's cached value for ``key``, building it on a cache miss.

    The value is shared by the tasks of one step and evicted when the next step starts.
    """
    if key not in _worker_cache:
        _worker_cache[key] = build()
    return _worker_cache[key]


@contextmanager
def task_of(step: str) -> Iterator[None]:
    """Evict values cached by other steps before a task, and release unused memory after it."""
    global _latest_step
    if step != _latest_step and _worker_cache:
        _worker_cache.clear()
        gc.collect()
        release_unused_memory()
    _latest_step = step
    try:
        yield
    finally:
        release_unused_memory()


def release_unused_memory() -> None:
    """Release the memory freed by Arrow and NumPy back to the OS."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)

"""Return memory freed by a task to the operating system.

Python workers are reused across tasks, and the Arrow and libc allocators each retain freed memory.
Without an explicit release, a worker ends up holding the sum of their peak usage, even while idle.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


def release_freed_memory() -> None:
    """Release unused memory. Arrow's default pool only releases the calling thread's allocations."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def call_and_release_memory(func: Callable[..., T], *args) -> T:
    """Call a function, and then release its working memory."""
    result = func(*args)
    release_freed_memory()
    return result

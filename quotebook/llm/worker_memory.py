"""What operators keep in a Python worker between tasks.

Spark reuses its Python workers for the tasks of all stages.  A worker keeps one
operator's tables at a time, so that a pipeline needs the memory of its largest stage
and not of all of them together.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import cache
from typing import Any

import pyarrow as pa

_KEPT: dict[str, Any] = {}


@cache
def _trim() -> Callable[[int], int]:
    """The C library's call that hands free memory back to the system, if it has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda pad: 0)


def start_operator(name: str) -> None:
    """Let go of what other operators keep in this worker."""
    if set(_KEPT) != {name}:
        _KEPT.clear()
        _KEPT[name] = {}
        pa.default_memory_pool().release_unused()
        _trim()(0)


def kept(name: str, key: Any, make: Callable[[], Any]) -> Any:
    """``make()``, made once and kept until another operator starts in this worker."""
    start_operator(name)
    if key not in _KEPT[name]:
        _KEPT[name][key] = make()
    return _KEPT[name][key]

"""What a Python worker process keeps from one batch to the next.

Workers serve many tasks, also those of later operators. Each keeps one value only,
so the tables of operators that follow one another never add up in its memory.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Value = TypeVar("Value")

_kept: dict[str, object] = {}


def keep(key: str, build: Callable[[], Value]) -> Value:
    """The value of ``key``, built unless this worker has it; a value of another key goes first."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def release() -> None:
    """Lets go of the kept value, for work that needs the room."""
    _kept.clear()

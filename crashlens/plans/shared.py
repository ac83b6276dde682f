"""Typed input tables shared by several analyses in one run.

Inside ``shared_inputs`` the lookups below return the written copy of a typed
table instead of retyping the raw file, and results that several analyses use
(the all-rows forest's importances) are computed once, also when several
analyses run at once from driver threads. Outside it every analysis reads its
raw table directly.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

_TABLES: dict[str, dict[str, str]] = {}
_MEMO: dict[str, dict[str, object]] = {}
_LOCKS: dict[tuple[str, str], threading.Lock] = {}
_GUARD = threading.Lock()


def shared_path(data_dir: str, name: str) -> str | None:
    """Path of the shared typed copy of ``name`` for this input folder, if one is active."""
    return _TABLES.get(data_dir, {}).get(name)


def share(data_dir: str, name: str, path: str) -> None:
    _TABLES.setdefault(data_dir, {})[name] = path


def memo(data_dir: str, name: str, compute: Callable[[], object]) -> object:
    """Compute once per active sharing scope; without one, compute every time."""
    if data_dir not in _TABLES:
        return compute()
    with _GUARD:
        lock = _LOCKS.setdefault((data_dir, name), threading.Lock())
        slot = _MEMO.setdefault(data_dir, {})
    with lock:
        if name not in slot:
            slot[name] = compute()
        return slot[name]


def release(data_dir: str) -> None:
    with _GUARD:
        _TABLES.pop(data_dir, None)
        _MEMO.pop(data_dir, None)
        for key in [k for k in _LOCKS if k[0] == data_dir]:
            _LOCKS.pop(key)

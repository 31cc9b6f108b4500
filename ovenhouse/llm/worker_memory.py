"""Python workers serve one task after another; these helpers keep them from growing with each kind of task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: What tasks leave in their worker for later tasks of the same kind, by name.
KEPT: dict[Hashable, Any] = {}


def _release(keep: tuple[Hashable, ...]) -> None:
    for name in set(KEPT) - set(keep):
        del KEPT[name]
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc alone has it
        trim(0)


def lean(task: Task, *keep: Hashable) -> Task:
    """``task`` for ``mapInArrow``, which hands its free memory back to the system before and after.

    Of what earlier tasks left in the worker, only the entries of ``KEPT`` named in
    ``keep`` survive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release(keep)
        try:
            yield from task(batches)
        finally:
            _release(keep)

    return run

"""Steps over Arrow batches in Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frugal(*steps: Step) -> Step:
    """The steps one after the other in the same worker, which then gives its memory back.

    Spark keeps Python workers for later tasks. Without this, each would go on holding what its
    largest task needed, beside the memory of the job's next stages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        yield from batches
        del batches
        give_back()
    return run


def frugal_pairs(step: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """As ``frugal``, for a step over pairs of groups: memory goes back after each pair."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = step(left, right)
        give_back()
        return found
    return run


def give_back() -> None:
    """Return memory that nothing uses any more to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)

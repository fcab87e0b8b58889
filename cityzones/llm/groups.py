"""Streaming through sorted Arrow batches one key at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def runs_of_keys(batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 1) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` into tables that hold whole keys, of ``least_rows`` rows or
    more except for the last. Only the rows of the keys at hand are kept in memory."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        if rows < least_rows:
            continue
        values = batch[key].to_numpy(zero_copy_only=False)
        change = np.flatnonzero(values[1:] != values[:-1])
        if len(change):
            cut = int(change[-1]) + 1
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
            rows = len(held[0])
    if held:
        yield pa.Table.from_batches(held)


def bounds_of_keys(values: np.ndarray) -> np.ndarray:
    """Where the groups of equal neighbours in a sorted array begin, and its length."""
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])

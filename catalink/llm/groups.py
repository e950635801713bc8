"""Helpers for tasks that work through many groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by their first ``keys``
    columns (no NULLs).  Holds one batch and one group at most."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        here = tuple(c[-1] for c in columns)
        other = np.flatnonzero(np.logical_or.reduce([c != v for c, v in zip(columns, here)]))
        start = int(other[-1]) + 1 if len(other) else 0
        if held and (start or here != last):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
        last = here
    if held:
        yield pa.Table.from_batches(held)


def some_groups(bounds: np.ndarray, rows: int) -> Iterator[np.ndarray]:
    """``bounds`` in runs of whole groups that hold about ``rows`` rows each."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + rows, "right")) - 1)
        yield bounds[first : last + 1]
        first = last


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys, and the number of rows."""
    change = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(keys[0])]])


def components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges ``a - b`` and the least node of each one's component."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, label[end], low)
        while (jump := new[new] != new).any():
            new[jump] = new[new[jump]]
        if (new == label).all():
            return nodes, nodes[label]
        label = new

"""Groups of rows from sorted Arrow batches, without a call of Python from Spark for each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the rows with equal keys, from batches that are sorted by them. Keys are numbers without nulls."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows + 1, dtype=bool)
        change[[0, -1]] = True
        for key in keys:
            values = batch.column(key).to_numpy()
            change[1:-1] |= values[1:] != values[:-1]
        edges = np.flatnonzero(change)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            piece = batch.slice(a, b - a)
            if waiting and any(piece.column(k)[0] != waiting[0].column(k)[0] for k in keys):
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(piece)
    if waiting:
        yield pa.Table.from_batches(waiting)

"""Reading rows that are sorted by a key, as whole groups, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def key_runs(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[tuple[list[np.ndarray], bool]]:
    """Columns of stretches of rows, and whether their key has too many rows.

    The first column is the key, in ascending order.  A stretch holds all rows
    of its keys; a key with over ``limit`` rows comes alone, in pieces marked True.
    """
    held: list[np.ndarray] | None = None
    large = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if held is not None:
            rows, held = [np.concatenate(pair) for pair in zip(held, rows)], None
        if large is not None:
            more = np.searchsorted(rows[0], large, "right")
            if more:
                yield [column[:more] for column in rows], True
            rows = [column[more:] for column in rows]
            if not len(rows[0]):
                continue
            large = None
        last = np.searchsorted(rows[0], rows[0][-1], "left")
        if last:
            yield [column[:last] for column in rows], False
        held = [column[last:] for column in rows]
        if len(held[0]) > limit:
            yield held, True
            large, held = held[0][0], None
    if held is not None:
        yield held, False

"""Map-side aggregation of integer key counts, so each key is shuffled about once per task."""

from collections.abc import Iterable, Iterator

import numpy as np

from tillwise.llm.arrays import run_start_mask

# A task flushes its partial counts to the shuffle once it holds this many distinct keys.
MAX_TALLIED_KEYS = 1 << 20


def count_keys(blocks: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct keys and their partial counts. Summing by key gives the exact totals."""
    empty = np.zeros(0, np.int64)
    keys, counts = empty, empty
    for block in blocks:
        new_keys, new_counts = np.unique(block, return_counts=True)
        keys = np.concatenate([keys, new_keys])
        counts = np.concatenate([counts, new_counts])
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        keys = keys[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
        if len(keys) >= MAX_TALLIED_KEYS:
            yield keys, counts
            keys, counts = empty, empty
    if len(keys):
        yield keys, counts

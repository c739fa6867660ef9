"""Branch training uses bounded memory regardless of the number of nodes per level."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tallyfold.learning import full_trees
from tallyfold.learning.passes import matrix_to_arrow


def test_counter_limit_bounds_peak_memory_without_changing_tree(monkeypatch):
    rng, num_rows = np.random.default_rng(0), 60_000
    x = rng.random((num_rows, 4))
    labels = (rng.random(num_rows) < x.mean(axis=1)).astype(int)
    table = pa.table(
        {
            "features": matrix_to_arrow(x),
            "label": labels,
            "branch": np.zeros(num_rows, int),
        }
    )
    train_branch = full_trees._make_branch_trainer([np.linspace(0, 1, 257)] * 4, 2)
    tracemalloc.start()
    try:
        tree, (_, peak_bytes) = train_branch(table), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25e6
    monkeypatch.setattr(full_trees, "MAX_COUNTERS", 10**9)
    assert tree.equals(train_branch(table))

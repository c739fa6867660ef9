"""Quantile bin edges for trees, computed from exact counts so they depend only on training rows.

Each quantile's search interval starts as the full numeric range. Each pass computes cumulative row
counts at a few probe points per interval, then narrows the interval to the values between the two
points that bracket the target rank. Counts, minima and maxima merge exactly, so the result is
independent of row and task order.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

from tallyfold.learning.blocks import Block, BlockDataset, Split
from tallyfold.learning.passes import KeyedValues

POINTS_PER_INTERVAL = 8
# An interval converges once it has one distinct value, or at most this fraction of a bin's rows.
SLACK = 0.25
INT64_MAX = np.iinfo(np.int64).max
# Number of features per reduce key; their counts are merged by the same task.
FEATURES_PER_KEY = 32


def bin_edges(
    blocks: BlockDataset, splits: Sequence[Split], num_bins: int
) -> np.ndarray:
    """Return inclusive upper edges by split, feature and bin; 0 if a split has no training rows."""
    shape = (len(splits) * blocks.width, num_bins)
    low, high = (
        np.full(shape, _to_sortable_ints(np.array(bound)))
        for bound in (-np.inf, np.inf)
    )
    edges = np.zeros(shape, np.int64)
    converged = np.zeros(shape, bool)
    while not converged.all():
        points = _generate_probe_points(low, high)
        map_fn = partial(_compute_point_ranks, splits, points)
        stats = blocks.total_by_key(map_fn, _merge_ranks) or dict(
            map_fn(blocks.empty_block())
        )
        counts, below, above = np.concatenate(
            [stats[key] for key in sorted(stats)], axis=1
        )
        num_rows = counts[:, -1:]
        target_ranks = -(-num_rows * np.arange(1, num_bins + 1) // num_bins)
        upper = np.array(list(map(np.searchsorted, counts, target_ranks))).clip(min=1)
        gather = partial(np.take_along_axis, axis=1)
        low = gather(above, upper - 1) * (num_rows > 0)
        high = gather(below, upper) * (num_rows > 0)
        interval_counts = gather(counts, upper) - gather(counts, upper - 1)
        # Freeze converged edges so that extra passes needed by other splits cannot change them.
        edges = np.where(converged, edges, high)
        converged |= (low == high) | (interval_counts <= SLACK * num_rows / num_bins)
    return np.sort(_flip_negative_bits(edges).view(float)).reshape(
        len(splits), blocks.width, num_bins
    )


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map floats to order-preserving integers, making interval subdivision robust to outliers."""
    return _flip_negative_bits((values + 0.0).view(np.int64))


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    return np.where(bits < 0, bits ^ INT64_MAX, bits)


def _generate_probe_points(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return sorted probe points bounding and within each interval, staggered for equal ones."""
    num_bins = low.shape[1]
    fractions = np.linspace(
        0, 1, POINTS_PER_INTERVAL * num_bins, endpoint=False
    ).reshape(-1, num_bins)
    widths = high.view(np.uint64) - low.view(np.uint64)
    interior = low[:, None] + (widths[:, None] * fractions).astype(np.uint64).view(
        np.int64
    )
    return np.sort(np.hstack([low - 1, interior.reshape(len(low), -1), high]), axis=1)


def _compute_point_ranks(
    splits: Sequence[Split], points: np.ndarray, block: Block
) -> KeyedValues:
    """Yield each probe point's cumulative row count and the nearest values on either side of it."""
    columns = [
        np.sort(_to_sortable_ints(block.features[split.trains(block)]).T)
        for split in splits
    ]
    stats = np.empty((3, *points.shape), np.int64)
    for index, values in enumerate(
        values for split_cols in columns for values in split_cols
    ):
        counts = np.searchsorted(values, points[index], "right")
        padded = np.concatenate([[-INT64_MAX], values, [INT64_MAX]])
        stats[:, index] = counts, padded[counts], padded[counts + 1]
    for start in range(0, len(points), FEATURES_PER_KEY):
        yield start, stats[:, start : start + FEATURES_PER_KEY]


def _merge_ranks(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.stack(
        [one[0] + other[0], np.maximum(one[1], other[1]), np.minimum(one[2], other[2])]
    )

"""Means and centred cross products of features and label, for many splits in one pass."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from tallyfold.learning.blocks import Block, BlockDataset, Split
from tallyfold.learning.passes import KeyedValues

_Sums = tuple[int, np.ndarray, np.ndarray]


class Moments(NamedTuple):
    """Sufficient statistics for least squares; ``x`` denotes the features and ``y`` the label."""

    rows: int
    mean_x: np.ndarray
    mean_y: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float


class FoldMoments:
    """Per-fold moments for every layout, computed in one pass and merged for each split."""

    def __init__(self, blocks: BlockDataset) -> None:
        self._nothing = _compute_centred_sums(np.zeros((0, blocks.width + 1)))
        totals = blocks.total_by_key(_compute_fold_sums, _merge_centred_sums)
        num_layouts = blocks.layouts
        self._folds = {
            (key % num_layouts, key // num_layouts): sums
            for key, sums in totals.items()
        }

    def of(self, split: Split) -> Moments:
        """Return the moments of a split's training rows."""
        train_folds = [
            fold
            for fold in sorted(self._folds)
            if fold[0] == split.layout and fold != split
        ]
        count, mean, cross = reduce(
            _merge_centred_sums,
            [self._folds[fold] for fold in train_folds],
            self._nothing,
        )
        return Moments(
            count, mean[:-1], mean[-1], cross[:-1, :-1], cross[:-1, -1], cross[-1, -1]
        )


def compute_split_moments(
    blocks: BlockDataset, splits: Sequence[Split]
) -> dict[Split, Moments]:
    """Return the moments of each split's training rows."""
    moments = FoldMoments(blocks)
    return {split: moments.of(split) for split in splits}


def _compute_fold_sums(block: Block) -> KeyedValues:
    """Yield centred sums for each fold in the block, keyed by ``role * num_layouts + layout``."""
    data = np.column_stack([block.features, block.labels])
    num_layouts = block.roles.shape[1]
    for layout, roles in enumerate(block.roles.T):
        for role in np.unique(roles[roles != 0]).tolist():
            yield role * num_layouts + layout, _compute_centred_sums(
                data[roles == role]
            )


def _compute_centred_sums(data: np.ndarray) -> _Sums:
    """Return the row count, column means and centred cross products.

    The data is shifted by its first row beforehand so that constant columns centre to exactly zero.
    """
    num_rows, num_cols = data.shape
    if not num_rows:
        return 0, np.zeros(num_cols), np.zeros((num_cols, num_cols))
    shifted = data - data[0]
    offset = shifted.mean(axis=0)
    shifted -= offset
    return num_rows, data[0] + offset, shifted.T @ shifted


def _merge_centred_sums(left: _Sums, right: _Sums) -> _Sums:
    """Merge centred sums, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
    (left_count, left_mean, left_cross), (right_count, right_mean, right_cross) = (
        left,
        right,
    )
    if not left_count or not right_count:
        return left if left_count else right
    count = left_count + right_count
    delta = right_mean - left_mean
    correction = np.outer(delta, delta * (left_count * right_count / count))
    return (
        count,
        left_mean + delta * (right_count / count),
        left_cross + right_cross + correction,
    )

"""Train many classification trees per pass, with limits on leaf count and node size.

Trees grow level by level from histograms (Panda et al., 2009). Features are quantile-binned once
per fold layout, using its training rows. In each pass, executors count classes per pending node,
feature and bin; the counts are shuffled by node, and only each node's best split is collected.
Trees that reach the same node on the same training rows share its histogram.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from tallyfold.learning.bin_edges import bin_edges
from tallyfold.learning.blocks import Block, BlockDataset, Split
from tallyfold.learning.models import LEAF, Node, TreeModel
from tallyfold.learning.passes import KeyedValues, add_counts

CRITERIA = ("gini", "entropy")
SPLITTERS = ("best", "random")
DEFAULT_BINS = 32
# Maximum histogram counters per task in one pass; remaining nodes are deferred to the next pass.
MAX_COUNTERS = 32_000_000

# Path from the root to a node, as (feature, last left bin, goes left) steps.
Path = tuple[tuple[int, int, bool], ...]
ClassCounts = tuple[int, int]


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. Shares are fractions of the training rows; ``None`` means no limit.

    With ``max_leaves``, the tree grows best-first by impurity reduction. The ``random`` splitter
    tries one threshold per feature, drawn uniformly over the node's range and snapped to a bin edge.
    """

    criterion: str = "gini"
    max_depth: int | None = None
    max_leaves: int | None = None
    min_split_share: float = 0.0
    min_leaf_share: float = 0.0
    splitter: str = "best"

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA or self.splitter not in SPLITTERS:
            raise ValueError(
                f"the criterion must be in {CRITERIA} and the splitter in {SPLITTERS}"
            )


class _NodeSplit(NamedTuple):
    gain: float
    feature: int
    last_left_bin: int
    left: ClassCounts
    right: ClassCounts

    def children(self, path: Path) -> list[tuple[Path, ClassCounts]]:
        """Return the path and class counts of the left and right children."""
        return [
            ((*path, (self.feature, self.last_left_bin, goes_left)), counts)
            for goes_left, counts in ((True, self.left), (False, self.right))
        ]


class _TreeBuilder:
    """Builds a tree incrementally, tracking the best split, if any, of each evaluated node."""

    def __init__(
        self, params: TreeParams, split: Split, root_counts: ClassCounts
    ) -> None:
        self.setting = params
        self.split = split
        self.root = root_counts
        self.min_leaf = max(1, math.ceil(params.min_leaf_share * sum(root_counts)))
        self.min_split = max(
            2 * self.min_leaf, math.ceil(params.min_split_share * sum(root_counts))
        )
        self.rule = (params.criterion, params.splitter, self.min_leaf)
        self.measured: dict[Path, _NodeSplit | None] = {}

    def expand(self) -> tuple[dict[Path, _NodeSplit], list[Path]]:
        """Apply known splits best-first; return them and the paths of nodes still to evaluate.

        A split rejected now cannot be selected later, since new splits only add candidates.
        """
        applied_splits, pending_paths, heap = {}, [], []
        new_nodes = [((), self.root)]
        while True:
            for path, counts in new_nodes:
                if self._may_split(path, counts):
                    if path not in self.measured:
                        pending_paths.append(path)
                    elif node_split := self.measured[path]:
                        heapq.heappush(heap, (-node_split.gain, path))
            if not heap or len(applied_splits) + 1 >= (
                self.setting.max_leaves or math.inf
            ):
                return applied_splits, pending_paths
            _, path = heapq.heappop(heap)
            applied_splits[path] = self.measured[path]
            new_nodes = applied_splits[path].children(path)

    def model(self, edges: np.ndarray) -> TreeModel:
        """Build the model breadth-first, labelling each node with its majority class (0 on ties)."""
        applied_splits, _ = self.expand()
        queue, nodes = [((), self.root)], []
        while len(nodes) < len(queue):
            path, (negatives, positives) = queue[len(nodes)]
            label = int(positives > negatives)
            left_index = len(queue)
            if node_split := applied_splits.get(path):
                threshold = float(edges[node_split.feature, node_split.last_left_bin])
                nodes.append(
                    Node(
                        node_split.feature, threshold, left_index, left_index + 1, label
                    )
                )
                queue += node_split.children(path)
            else:
                nodes.append(Node(LEAF, 0.0, LEAF, LEAF, label))
        return TreeModel(nodes, [counts for _, counts in queue])

    def _may_split(self, path: Path, counts: ClassCounts) -> bool:
        at_max_depth = (
            self.setting.max_depth is not None and len(path) >= self.setting.max_depth
        )
        return not at_max_depth and min(counts) > 0 and sum(counts) >= self.min_split


class TreeTrainer:
    """Fits trees on splits of a block dataset. A layout's held-out rows never affect its trees."""

    def __init__(self, blocks: BlockDataset, bins: int = DEFAULT_BINS) -> None:
        if not 2 <= bins <= 256:
            raise ValueError("a feature needs 2 to 256 bins")
        self._edges = bin_edges(
            blocks, [Split(layout) for layout in range(blocks.layouts)], bins
        )
        self._binned = blocks.with_features(partial(_bin_features, self._edges))

    def fit(self, trials: Sequence[tuple[TreeParams, Split]]) -> list[TreeModel]:
        """Fit one tree for each ``(params, split)`` pair."""
        root_counts = self._binned.class_counts([split for _, split in trials]).tolist()
        builders = [
            _TreeBuilder(*trial, tuple(counts))
            for trial, counts in zip(trials, root_counts, strict=True)
        ]
        nodes_per_pass = max(1, MAX_COUNTERS // (self._edges[0].size * 2))
        while True:
            pending: dict[tuple[Split, Path], list[_TreeBuilder]] = defaultdict(list)
            for builder in builders:
                for path in builder.expand()[1]:
                    pending[builder.split, path].append(builder)
            if not pending:
                return [
                    builder.model(self._edges[builder.split.layout])
                    for builder in builders
                ]

            nodes = list(pending)[:nodes_per_pass]
            rules = [[builder.rule for builder in pending[node]] for node in nodes]
            best_splits = self._binned.total_by_key(
                partial(_compute_histograms, nodes, *self._edges.shape[1:]),
                add_counts,
                partial(_find_best_splits, nodes, rules, self._edges),
            )
            for index, (split, path) in enumerate(nodes):
                for builder, node_split in zip(
                    pending[split, path], best_splits[index], strict=True
                ):
                    builder.measured[path] = node_split and _NodeSplit(*node_split)


def _bin_features(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return bin indices by row, layout and feature; values ``<=`` edge ``b`` get a bin ``<= b``."""
    bins = [
        list(map(np.searchsorted, layout_edges[:, :-1], features.T))
        for layout_edges in edges
    ]
    return np.ascontiguousarray(np.array(bins, np.uint8).transpose(2, 0, 1))


def _compute_histograms(
    nodes: Sequence[tuple[Split, Path]], width: int, bins: int, block: Block
) -> KeyedValues:
    """Yield a (class, bin, feature) histogram for each node that has rows in the block."""

    @cache
    def get_flat_indices(layout: int) -> np.ndarray:
        class_and_bin = (
            block.labels.astype(int)[:, None] * bins + block.features[:, layout]
        )
        return class_and_bin * width + np.arange(width)

    row_cache: dict[tuple[Split, Path], np.ndarray] = {}
    for index, (split, path) in enumerate(nodes):
        if len(rows := _get_node_rows(block, split, path, row_cache)):
            counts = np.bincount(
                get_flat_indices(split.layout)[rows].ravel(), minlength=2 * bins * width
            )
            yield index, counts.astype(np.min_scalar_type(len(rows))).reshape(
                2, bins, width
            )


def _get_node_rows(
    block: Block, split: Split, path: Path, row_cache: dict
) -> np.ndarray:
    """Return the indices of the block's training rows that reach a node, cached in ``row_cache``.

    Defined at module level because a recursive closure would create a reference cycle, keeping
    every block alive until the next garbage collection.
    """
    if (split, path) not in row_cache:
        if path:
            feature, last_left_bin, goes_left = path[-1]
            rows = _get_node_rows(block, split, path[:-1], row_cache)
            rows = rows[
                (block.features[rows, split.layout, feature] <= last_left_bin)
                == goes_left
            ]
        else:
            rows = np.flatnonzero(split.trains(block))
        row_cache[split, path] = rows
    return row_cache[split, path]


def _find_best_splits(
    nodes: Sequence[tuple[Split, Path]],
    rules: Sequence[list],
    edges: np.ndarray,
    node: int,
    histogram: np.ndarray,
) -> list[tuple | None]:
    """Return a node's best split for each of its (criterion, splitter, minimum leaf size) rules."""
    cumulative = histogram.cumsum(axis=1, dtype=np.int64)
    parent = cumulative[:, -1:, :1]
    left = cumulative[:, :-1]
    right = parent - left
    min_child_size = np.minimum(left.sum(axis=0), right.sum(axis=0))
    gains = {
        name: _weighted_impurity(name, parent)
        - _weighted_impurity(name, left)
        - _weighted_impurity(name, right)
        for name in {criterion for criterion, _, _ in rules[node]}
    }
    best_splits, (split, path) = [], nodes[node]
    for criterion, splitter, min_leaf in rules[node]:
        candidate_mask = splitter == "best" or _sample_random_splits(
            histogram, edges[split.layout], path
        )
        masked_gains = np.where(
            candidate_mask & (min_child_size >= min_leaf), gains[criterion], -1.0
        )
        last_left_bin, feature = map(
            int, np.unravel_index(masked_gains.argmax(), masked_gains.shape)
        )
        child_counts = [
            tuple(counts[:, last_left_bin, feature].tolist())
            for counts in (left, right)
        ]
        gain = float(masked_gains[last_left_bin, feature])
        best_splits.append(
            (gain, feature, last_left_bin, *child_counts) if gain > -1 else None
        )
    return best_splits


def _sample_random_splits(
    histogram: np.ndarray, edges: np.ndarray, path: Path
) -> np.ndarray:
    """Return a (bin, feature) mask of one random split per feature, seeded only by the node path."""
    nonempty_bin_edges = np.where(histogram.any(axis=0), edges.T, np.nan)
    rng = np.random.default_rng(
        [len(path), *(int(part) for step in path for part in step)]
    )
    thresholds = rng.uniform(
        np.nanmin(nonempty_bin_edges, axis=0), np.nanmax(nonempty_bin_edges, axis=0)
    )
    return (edges.T[:-1] <= thresholds) & (thresholds < edges.T[1:])


def _weighted_impurity(criterion: str, counts: np.ndarray) -> np.ndarray:
    """Return the impurity weighted by row count. The first axis of ``counts`` is the class."""
    counts = counts.astype(float)
    num_rows = np.maximum(counts.sum(axis=0), 1)
    if criterion == "gini":
        return 2 * counts[0] * counts[1] / num_rows
    return (counts * np.log(num_rows / np.maximum(counts, 1))).sum(axis=0)

"""An unpruned Gini decision tree, stored as a table because its node count is unbounded.

The trunk (the top of the tree) is grown with distributed passes until every unfinished node fits in
one task. The rows are then shuffled once by node, and each task fully grows its branches (subtrees).
Both stages use the same algorithm, so the trunk's depth does not affect the resulting tree.

Each node evaluates up to ``NUM_HISTOGRAM_BINS`` candidate splits per feature, evenly spaced between
its own minimum and maximum on a quantile-transformed scale. The bins get finer as nodes get
smaller, and a node stays impure only if its rows are indistinguishable.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    lit,
    pmod,
    sequence,
    try_element_at,
)

from tallyfold.learning.bin_edges import bin_edges
from tallyfold.learning.blocks import Block, BlockDataset, Split
from tallyfold.learning.models import LEAF
from tallyfold.learning.passes import arrow_to_matrix
from tallyfold.small_tables import collect_at_most
from tallyfold.sources.output import write_table

HISTOGRAM_BIN_BITS = 6
NUM_HISTOGRAM_BINS = 1 << HISTOGRAM_BIN_BITS
# Feature quantisation: the number of quantile bins, and of equal-width steps within each bin.
SCALE_BINS, STEPS_PER_BIN = 256, 2.0**44
# Maximum rows a task holds in memory; training makes several copies of each row.
MAX_BRANCH_ROWS = 150_000
# Maximum histogram counters per pass; remaining nodes are deferred to the next pass. Finding the
# best splits takes about ten times the memory of the counters.
MAX_COUNTERS = 250_000
MAX_CLASSES = 100

TRUNK_BRANCH_ID = -1
NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("threshold", "f8"), ("left_node", "i4"), ("label", "i4")]
)
NODES_SCHEMA = (
    "branch int, node int, feature int, threshold double, left_node int, label int"
)


@dataclass(frozen=True)
class FullTree:
    """A decision tree whose ``nodes`` are grouped by ``branch``, with the trunk as branch -1.

    Values at or below the threshold go to ``left_node``, and all others to ``left_node + 1``. Trunk
    leaf n is the root of branch n. A node's ``label`` is an index into ``labels``.
    """

    nodes: DataFrame
    trunk: np.ndarray
    labels: list
    width: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        num_features: int,
        path: str,
        max_branch_rows: int = MAX_BRANCH_ROWS,
    ) -> Self:
        """Fit a tree on rows with ``id``, ``label`` and ``features``, and write it to ``path``."""
        spark = rows.sparkSession
        label_counts = sorted(
            collect_at_most(rows.groupBy("label").count(), MAX_CLASSES, "classes")
        )
        labels = [label for label, _ in label_counts]
        root_counts = np.array([n for _, n in label_counts] or [0])
        label_index = (
            array_position(lit(labels), col("label")) - 1 if labels else lit(0)
        )
        num_rows = int(root_counts.sum())

        with BlockDataset.pack(
            rows.withColumn("label", label_index), num_features, num_rows
        ) as blocks:
            scale = _compute_feature_quantiles(blocks)
            branch_rows = min(max_branch_rows, math.ceil(num_rows / blocks.tasks))
            trunk, unfinished = _grow_tree(
                partial(_aggregate_over_blocks, blocks, scale),
                root_counts,
                num_features,
                branch_rows,
            )
            branches_df = (
                blocks.rows()
                .withColumn("branch", _find_trunk_leaf(trunk, num_features, unfinished))
                .filter(col("branch") != TRUNK_BRANCH_ID)
                .groupBy("branch")
                .applyInArrow(
                    _make_branch_trainer(scale, len(root_counts)), NODES_SCHEMA
                )
            )
            final_leaves = np.setdiff1d(
                np.flatnonzero(trunk["feature"] == LEAF), unfinished
            )
            trunk_table = _nodes_to_arrow(trunk, TRUNK_BRANCH_ID, np.arange(len(trunk)))
            driver_nodes = pa.concat_tables(
                [trunk_table, _nodes_to_arrow(trunk[final_leaves], final_leaves, 0)]
            )
            driver_nodes_df = spark.createDataFrame(driver_nodes.combine_chunks())
            return cls(
                write_table(branches_df.unionByName(driver_nodes_df), path),
                trunk,
                labels,
                num_features,
            )

    def with_prediction(self, rows: DataFrame, label_type: str) -> DataFrame:
        """Replace ``features`` with ``prediction``, which is null if the training set was empty.

        Skewed branches are salted into shards so that each cogroup has a bounded size.
        """
        passthrough_df = rows.drop("features")
        routed_df = rows.withColumn("branch", _find_trunk_leaf(self.trunk, self.width))
        required_shards = ceil(count("*") / MAX_BRANCH_ROWS).alias("shards")
        shard_counts_df = routed_df.groupBy("branch").agg(required_shards)
        skewed_branches = collect_at_most(
            shard_counts_df.filter("shards > 1"), len(self.trunk), "branches"
        )
        shards_by_branch = create_map(
            *[
                lit(value)
                for row in [(TRUNK_BRANCH_ID, 1), *skewed_branches]
                for value in row
            ]
        )
        num_shards = coalesce(try_element_at(shards_by_branch, "branch"), lit(1))
        salted_df = routed_df.withColumn(
            "shard", pmod(F.hash(*passthrough_df.columns), num_shards)
        )
        replicated_nodes_df = self.nodes.withColumn(
            "shard", explode(sequence(lit(0), num_shards - 1))
        )
        passthrough_cols = passthrough_df.columns
        num_features = self.width

        def predict(asked: pa.Table, branch: pa.Table) -> pa.Table:
            nodes = _nodes_from_arrow(branch.sort_by("node"))
            leaves = _descend(
                nodes, arrow_to_matrix(asked["features"].combine_chunks(), num_features)
            )
            return asked.select(passthrough_cols).append_column(
                "prediction", pa.array(nodes["label"][leaves])
            )

        schema = passthrough_df.withColumn("prediction", lit(None).cast("int")).schema
        cogrouped = salted_df.groupBy("branch", "shard").cogroup(
            replicated_nodes_df.groupBy("branch", "shard")
        )
        label = get(lit(self.labels).cast(f"array<{label_type}>"), "prediction")
        return cogrouped.applyInArrow(predict, schema).withColumn("prediction", label)


class _NodeRows(NamedTuple):
    """Rows belonging to the nodes aggregated in one pass.

    ``slots`` holds each row's index into those nodes, and ``steps`` its quantised features.
    """

    slots: np.ndarray
    features: np.ndarray
    steps: np.ndarray
    labels: np.ndarray


# Maps a function over the rows of the selected tree nodes and merges the partial results.
_AggregateFn = Callable[
    [np.ndarray, np.ndarray, Callable[[_NodeRows], Any], Callable[[Any, Any], Any]], Any
]


def _grow_tree(
    aggregate: _AggregateFn,
    root_counts: np.ndarray,
    num_features: int,
    max_unsplit_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Split impure nodes that have more than ``max_unsplit_rows`` rows.

    Return all nodes, and the indices of the impure nodes small enough to be left unsplit.
    """
    nodes = np.array([(LEAF, 0, LEAF, root_counts.argmax())], NODE_DTYPE)
    counts = root_counts[None]
    nodes_per_pass = max(
        1, MAX_COUNTERS // (num_features * NUM_HISTOGRAM_BINS * len(root_counts))
    )
    next_node = 0
    while next_node < len(nodes):
        candidates = np.arange(next_node, min(len(nodes), next_node + nodes_per_pass))
        next_node = candidates[-1] + 1
        sizes = counts[candidates].sum(axis=1)
        candidates = candidates[
            (sizes > counts[candidates].max(axis=1)) & (sizes > max_unsplit_rows)
        ]
        if not len(candidates):
            continue
        spans = aggregate(
            nodes, candidates, partial(_compute_bin_ranges, len(candidates)), np.maximum
        )
        histograms = aggregate(
            nodes,
            candidates,
            partial(_compute_histograms, spans, len(root_counts)),
            _merge_histograms,
        )
        can_split, feature, threshold, left_counts = _find_best_splits(*histograms)
        parents = candidates[can_split]
        left_counts = left_counts[can_split]
        nodes["feature"][parents] = feature[can_split]
        nodes["threshold"][parents] = threshold[can_split]
        nodes["left_node"][parents] = len(nodes) + 2 * np.arange(len(parents))
        child_counts = np.stack(
            [left_counts, counts[parents] - left_counts], axis=1
        ).reshape(-1, len(root_counts))
        leaves = np.array(
            [(LEAF, 0, LEAF, label) for label in child_counts.argmax(axis=1)],
            NODE_DTYPE,
        )
        nodes = np.append(nodes, leaves)
        counts = np.vstack([counts, child_counts])
    sizes = counts.sum(axis=1)
    return nodes, np.flatnonzero(
        (sizes > counts.max(axis=1)) & (sizes <= max_unsplit_rows)
    )


def _compute_bin_ranges(slots: int, rows: _NodeRows) -> np.ndarray:
    """Return the negated minimum and the maximum quantised value per node and feature."""
    spans = np.full((2, slots, rows.steps.shape[1]), -np.iinfo(np.int64).max)
    indices = _node_feature_indices(rows).ravel()
    for bound, sign in zip(spans, (-1, 1), strict=True):
        np.maximum.at(bound.ravel(), indices, sign * rows.steps.ravel())
    return spans


def _node_feature_indices(rows: _NodeRows) -> np.ndarray:
    return rows.slots[:, None] * rows.steps.shape[1] + np.arange(rows.steps.shape[1])


def _compute_histograms(
    spans: np.ndarray, classes: int, rows: _NodeRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class counts and the maximum feature value per node, feature and bin."""
    bin_widths = (spans.sum(axis=0) >> HISTOGRAM_BIN_BITS) + 1
    bin_indices = (
        _node_feature_indices(rows) * NUM_HISTOGRAM_BINS
        + (rows.steps + spans[0, rows.slots]) // bin_widths[rows.slots]
    )
    bin_maxima = np.full((*bin_widths.shape, NUM_HISTOGRAM_BINS), -np.inf)
    np.maximum.at(bin_maxima.ravel(), bin_indices.ravel(), rows.features.ravel())
    counter_indices = (bin_indices * classes + rows.labels[:, None]).ravel()
    return (
        np.bincount(counter_indices, minlength=bin_maxima.size * classes).reshape(
            *bin_maxima.shape, -1
        ),
        bin_maxima,
    )


def _merge_histograms(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
    return one[0] + other[0], np.maximum(one[1], other[1])


def _find_best_splits(
    counts: np.ndarray, bin_maxima: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return, per node, whether a split exists and its feature, threshold and left class counts."""
    left_counts = counts.cumsum(axis=2)
    child_counts = [
        left_counts.astype(float),
        (left_counts[:, :, -1:] - left_counts).astype(float),
    ]
    purity = sum(
        (child**2).sum(axis=3) / np.maximum(child.sum(axis=3), 1)
        for child in child_counts
    )
    purity[~(counts.any(axis=3) & child_counts[1].any(axis=3))] = -1
    feature, bin_index = np.divmod(
        purity.reshape(len(purity), -1).argmax(axis=1), NUM_HISTOGRAM_BINS
    )
    best = np.arange(len(purity)), feature, bin_index
    return purity[best] > 0, feature, bin_maxima[best], left_counts[best]


def _descend(
    nodes: np.ndarray, features: np.ndarray, node_ids: np.ndarray | None = None
) -> np.ndarray:
    """Route each row to its leaf, starting from ``node_ids`` (updated in place) or the root."""
    node_ids = np.zeros(len(features), np.int32) if node_ids is None else node_ids
    active = np.arange(len(node_ids))
    while len(active := active[nodes["feature"][node_ids[active]] != LEAF]):
        current = nodes[node_ids[active]]
        node_ids[active] = current["left_node"] + (
            features[active, current["feature"]] > current["threshold"]
        )
    return node_ids


def _compute_feature_quantiles(blocks: BlockDataset) -> list[np.ndarray]:
    """Return each feature's distinct quantiles, from its minimum to its maximum."""
    (edges,) = bin_edges(blocks, [Split()], SCALE_BINS)
    minima = blocks.total(
        lambda block: block.features.min(axis=0, initial=np.inf), np.minimum
    )
    return [
        np.unique([min(minimum, feature_edges[0]), *feature_edges])
        for minimum, feature_edges in zip(minima, edges, strict=True)
    ]


def _steps(scale: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    columns = zip(features.T, scale, strict=True)
    positions = [
        np.interp(values, knots, np.arange(len(knots))) for values, knots in columns
    ]
    return (np.column_stack(positions) * STEPS_PER_BIN).astype(np.int64)


def _select_node_rows(
    asked: np.ndarray, node_ids: np.ndarray, *columns: np.ndarray
) -> _NodeRows:
    slots = np.searchsorted(asked, node_ids)
    mask = asked.take(slots, mode="clip") == node_ids
    return _NodeRows(slots[mask], *(column[mask] for column in columns))


def _aggregate_over_blocks(
    blocks: BlockDataset,
    scale: list[np.ndarray],
    nodes: np.ndarray,
    asked: np.ndarray,
    measure: Callable[[_NodeRows], Any],
    merge: Callable[[Any, Any], Any],
) -> Any:
    def aggregate_block(block: Block) -> Any:
        node_ids = _descend(nodes, block.features)
        quantised = _steps(scale, block.features)
        return measure(
            _select_node_rows(
                asked, node_ids, block.features, quantised, block.labels.astype(int)
            )
        )

    return blocks.total(aggregate_block, merge)


def _make_branch_trainer(
    scale: list[np.ndarray], classes: int
) -> Callable[[pa.Table], pa.Table]:
    def grow_branch(rows: pa.Table) -> pa.Table:
        features = arrow_to_matrix(rows["features"].combine_chunks(), len(scale))
        quantised = _steps(scale, features)
        labels = rows["label"].to_numpy()
        node_ids = np.zeros(len(rows), np.int32)

        def aggregate_in_memory(
            nodes: np.ndarray, asked: np.ndarray, measure: Callable, _: Callable
        ) -> Any:
            return measure(
                _select_node_rows(
                    asked,
                    _descend(nodes, features, node_ids),
                    features,
                    quantised,
                    labels,
                )
            )

        nodes, _ = _grow_tree(
            aggregate_in_memory, np.bincount(labels, minlength=classes), len(scale), 0
        )
        return _nodes_to_arrow(nodes, rows["branch"][0].as_py(), np.arange(len(nodes)))

    return grow_branch


def _find_trunk_leaf(
    trunk: np.ndarray, num_features: int, allowed_leaves: np.ndarray | None = None
) -> Column:
    """Return the trunk leaf that each row's ``features`` reach.

    If ``allowed_leaves`` is given, any other leaf is mapped to ``TRUNK_BRANCH_ID``.
    """

    @arrow_udf("int")
    def find_leaf(features: pa.Array) -> pa.Array:
        leaves = _descend(trunk, arrow_to_matrix(features, num_features))
        return pa.array(
            leaves
            if allowed_leaves is None
            else np.where(np.isin(leaves, allowed_leaves), leaves, TRUNK_BRANCH_ID)
        )

    # Mark the UDF nondeterministic; otherwise filtering on its result makes Spark evaluate it
    # twice, in two Python workers per task.
    return find_leaf.asNondeterministic()("features")


def _nodes_to_arrow(
    nodes: np.ndarray, branch: np.ndarray | int, node: np.ndarray | int
) -> pa.Table:
    keys = {"branch": branch, "node": node}
    columns = {
        name: np.full(len(nodes), values, np.int32) for name, values in keys.items()
    }
    return pa.table(columns | {name: nodes[name].copy() for name in NODE_DTYPE.names})


def _nodes_from_arrow(table: pa.Table) -> np.ndarray:
    columns = [table[name].to_numpy() for name in NODE_DTYPE.names]
    return np.asarray(np.rec.fromarrays(columns, dtype=NODE_DTYPE))

"""Test decision trees against a brute-force reference that evaluates every threshold."""

import math

import numpy as np
import pytest

from tallyfold.learning import full_trees, trees
from tallyfold.learning.bin_edges import bin_edges
from tallyfold.learning.blocks import Split
from tallyfold.learning.full_trees import FullTree
from tallyfold.learning.models import LEAF, Node, TreeModel
from tallyfold.learning.trees import TreeParams, TreeTrainer
from tallyfold.plans.measurements.fits import decision_tree_nodes
from tests.support import (
    make_blocks,
    make_examples_df,
    make_labelled_points,
    write_wide_train,
    to_sorted_rows,
)

SETTINGS = [
    TreeParams("gini", max_depth=1),
    TreeParams("entropy", max_depth=3, min_leaf_share=0.04),
    TreeParams("gini", max_leaves=7, min_leaf_share=0.02),
    TreeParams("entropy", max_leaves=30, min_split_share=0.2, min_leaf_share=0.05),
]


def compute_impurity(labels, criterion):
    class_probs = [p for p in (labels.mean(), 1 - labels.mean()) if p]
    terms = [p * (1 - p if criterion == "gini" else -math.log(p)) for p in class_probs]
    return len(labels) * sum(terms)


def find_best_split(x, y, criterion="gini", min_leaf=1):
    """Return the gain and left-child mask of the best split, or (-1, None) if none is valid."""
    left_masks = [column <= value for column in x.T for value in np.unique(column)]
    candidates = [
        (
            compute_impurity(y, criterion)
            - sum(
                compute_impurity(y[mask], criterion) for mask in (left_mask, ~left_mask)
            ),
            left_mask,
        )
        for left_mask in left_masks
        if min_leaf <= left_mask.sum() <= len(y) - min_leaf
    ]
    return max(candidates, key=lambda candidate: candidate[0], default=(-1, None))


def brute_force_leaves(x, y, params):
    """Grow a tree best-first and return the sorted class counts of its leaves."""
    min_leaf = max(1, math.ceil(params.min_leaf_share * len(y)))

    def make_leaf(indices, depth):
        can_split = depth != params.max_depth and len(
            indices
        ) >= params.min_split_share * len(y)
        if can_split and 0 < y[indices].mean() < 1:
            return (
                *find_best_split(x[indices], y[indices], params.criterion, min_leaf),
                indices,
                depth,
            )
        return -1, None, indices, depth

    leaves = [make_leaf(np.arange(len(y)), 0)]
    while len(leaves) != params.max_leaves and leaves[-1][1] is not None:
        _, left_mask, indices, depth = leaves.pop()
        leaves += [
            make_leaf(indices[left_mask], depth + 1),
            make_leaf(indices[~left_mask], depth + 1),
        ]
        leaves.sort(key=lambda leaf: leaf[0])
    return sorted(
        (int(np.sum(y[indices] == 0)), int(y[indices].sum()))
        for _, _, indices, _ in leaves
    )


@pytest.mark.parametrize("max_counters", [trees.MAX_COUNTERS, 8 * 6 * 256 * 2])
def test_trees_match_brute_force_when_every_value_has_a_bin(
    spark, monkeypatch, max_counters
):
    monkeypatch.setattr(trees, "MAX_COUNTERS", max_counters)
    x, y = make_labelled_points(1500, 6)
    x = np.floor(np.argsort(np.argsort(x, axis=0), axis=0) / 100)
    trials = [(params, Split(0, role)) for params in SETTINGS for role in (0, 2)]
    with make_blocks(spark, x, y) as blocks:
        models = TreeTrainer(blocks, bins=256).fit(trials)

    for (params, split), model in zip(trials, models, strict=True):
        train_mask = np.arange(len(y)) % 3 + 1 != split.role
        nodes_with_counts = zip(model.nodes, model.class_counts, strict=True)
        leaf_counts = sorted(
            counts for node, counts in nodes_with_counts if node.feature == LEAF
        )
        assert leaf_counts == brute_force_leaves(x[train_mask], y[train_mask], params)
        assert np.sum(model.predict(x[train_mask]) == y[train_mask]) == sum(
            map(max, leaf_counts)
        )


def test_node_table_counts_rows_reaching_each_node(spark, tmp_path):
    x, y = make_labelled_points(900, 6)
    nodes_df = decision_tree_nodes(spark, write_wide_train(tmp_path, x, y))
    nodes = {row.node: row for row in nodes_df.collect()}
    node_masks = {1: np.ones(len(y), bool)}
    for node_id, node in sorted(nodes.items()):
        assert (node.row_count, node.positives) == (
            node_masks[node_id].sum(),
            y[node_masks[node_id]].sum(),
        )
        assert node.row_count > 0 and node.label == (
            2 * node.positives > node.row_count
        )
        if node.feature:
            left_mask = x[:, int(node.feature[1:])] <= node.threshold
            node_masks |= {
                2 * node_id: node_masks[node_id] & left_mask,
                2 * node_id + 1: node_masks[node_id] & ~left_mask,
            }
    assert set(nodes) == set(node_masks) and max(nodes) < 32
    gain = (
        compute_impurity(y, "gini")
        - compute_impurity(y[node_masks[2]], "gini")
        - compute_impurity(y[node_masks[3]], "gini")
    )
    assert gain >= 0.95 * find_best_split(x, y)[0]


def test_node_table_is_independent_of_task_count(spark, tmp_path, monkeypatch):
    inputs = write_wide_train(tmp_path, *make_labelled_points(3000, 6))
    tables = []
    for num_tasks in (2, 8, 40):
        monkeypatch.setattr(
            "tallyfold.learning.blocks.task_count",
            lambda *_, num_tasks=num_tasks: num_tasks,
        )
        tables.append(to_sorted_rows(decision_tree_nodes(spark, inputs, max_depth=3)))
    assert tables[0] == tables[1] == tables[2]


def test_bin_edges_are_quantiles_of_training_rows(spark):
    rng = np.random.default_rng(0)
    normal = rng.normal(size=3000)
    outliers = np.r_[normal[2:], -1e300, 1e300]
    x = np.c_[
        normal,
        2e7 + np.arange(3000),
        outliers,
        normal.round(),
        normal * 0,
        normal * 1e-300,
    ]
    with make_blocks(spark, x, np.zeros(3000)) as blocks:
        (edges,) = bin_edges(blocks, [Split(0, 1)], 10)
    for feature_edges, values in zip(
        edges, np.sort(x[np.arange(3000) % 3 > 0].T), strict=True
    ):
        ranks = np.arange(200, 2001, 200)
        assert (
            np.all(values[ranks - 1] <= feature_edges)
            and np.isin(feature_edges, values).all()
        )
        assert np.all(feature_edges <= values[np.minimum(ranks + 49, 1999)])


def test_random_splitter_is_reproducible_differs_from_best_and_beats_baseline(spark):
    x, y = make_labelled_points(1500, 6)
    trials = [
        (TreeParams(max_depth=4, splitter=name), Split())
        for name in trees.SPLITTERS * 2
    ]
    with make_blocks(spark, x, y) as blocks:
        best_tree, random_tree, _, refit_random_tree = TreeTrainer(blocks).fit(trials)
    assert random_tree == refit_random_tree != best_tree
    assert max(y.mean(), 1 - y.mean()) < np.mean(random_tree.predict(x) == y)


def test_full_tree_has_pure_leaves_regardless_of_trunk_size(
    spark, tmp_path, monkeypatch
):
    x, y = make_labelled_points(2400, 5)
    x[:3, 0] = -1e300, 1e300, 1e-300
    examples_df = make_examples_df(spark, x, y)
    results = []
    monkeypatch.setattr(full_trees, "MAX_BRANCH_ROWS", 150)
    for limit in (100, 10_000):
        tree = FullTree.fit(
            examples_df.filter("id < 1200"), 5, str(tmp_path / str(limit)), limit
        )
        results.append(
            (
                len(tree.trunk),
                sorted(tree.with_prediction(examples_df, "double").collect()),
            )
        )
    (large_trunk_size, predictions), (small_trunk_size, small_trunk_predictions) = (
        results
    )
    assert (
        large_trunk_size > small_trunk_size > 1
        and predictions == small_trunk_predictions
    )
    assert all(row.prediction == row.label for row in predictions[:1200])
    assert np.mean([row.prediction == row.label for row in predictions[1200:]]) > 0.75


def test_full_tree_has_no_depth_limit(spark, tmp_path):
    examples_df = make_examples_df(spark, np.arange(40.0)[:, None], np.arange(40.0) % 2)
    tree = FullTree.fit(examples_df, 1, str(tmp_path / "tree"))
    assert (
        tree.with_prediction(examples_df, "double").filter("prediction = label").count()
        == 40
    )


def test_identical_features_with_different_labels_produce_single_leaf(spark):
    with make_blocks(spark, np.ones((6, 2)), np.array([0.0, 1.0] * 3)) as blocks:
        (tree,) = TreeTrainer(blocks).fit([(TreeParams(), Split())])
    assert tree.nodes == [Node(LEAF, 0.0, LEAF, LEAF, 0)]


def test_cyclic_tree_raises_value_error():
    with pytest.raises(ValueError, match="never reaches a leaf"):
        TreeModel([Node(0, 0.5, 0, 0, 0)]).predict(np.zeros((1, 1)))

"""Tests that splits, folds and batches are exactly sized, random and independent of partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tallyfold.learning.folds import Folds, fold_shuffle_keys
from tallyfold.operators import sampling
from tallyfold.plans.passengers.features import shuffle_batches
from tests.support import to_sorted_rows


@pytest.mark.parametrize("bits", [5, 11])
def test_split_points_match_full_sort(spark, monkeypatch, bits):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", bits)
    keys_df = spark.range(6000).select(
        expr("id % 5 = 0 AS rare"), xxhash64("id").alias("key")
    )
    sizes = {(True,): [0, 700, 499, 1], (False,): [1234, 3566, 0]}
    sorted_keys = {
        group: sorted(k for g, k in keys_df.collect() if (g,) == group)
        for group in sizes
    }
    split_points = sampling.find_split_points(keys_df, lambda counts: sizes)
    assert np.searchsorted(sorted_keys[True,], split_points[True,]).tolist() == [
        0,
        700,
        1199,
    ]
    assert np.searchsorted(sorted_keys[False,], split_points[False,]).tolist() == [1234]


@pytest.mark.parametrize(
    ("rows", "share", "tests"),
    [(0, 0.5, 0), (1, 0.5, 1), (101, 0.5, 51), (100, 0.07, 7), (5, 0, 0)],
)
def test_split_rounds_test_set_size_up(spark, rows, share, tests):
    split_df = sampling.with_train_test_split(spark.range(rows), "id", share, seed=0)
    assert Counter(row.side for row in split_df.collect()) == Counter(
        test=tests, train=rows - tests
    )


def test_split_depends_only_on_ids_and_seed(spark):
    ids_df = spark.range(4000)
    split_rows = to_sorted_rows(
        sampling.with_train_test_split(ids_df, "id", 0.5, seed=0)
    )
    assert (
        to_sorted_rows(
            sampling.with_train_test_split(ids_df.repartition(7), "id", 0.5, seed=0)
        )
        == split_rows
    )
    assert (
        to_sorted_rows(sampling.with_train_test_split(ids_df, "id", 0.5, seed=1))
        != split_rows
    )
    assert (
        900
        < sum(side == "test" and row_id < 2000 for row_id, side in split_rows)
        < 1100
    )


@pytest.mark.parametrize(("zeros", "ones"), [(4, 4), (5, 5), (7, 1), (300, 2), (0, 3)])
def test_stratified_folds_balance_classes_and_totals(spark, zeros, ones):
    df = spark.range(zeros + ones).withColumn("label", (col("id") >= zeros).cast("int"))
    counts = np.zeros((2, 3))
    for row in sampling.with_stratified_fold(df, "id", "label", 3, seed=5).collect():
        counts[row.label, row.fold - 1] += 1
    assert np.ptp(counts, axis=1).max() <= 1 and np.ptp(counts.sum(axis=0)) <= 1


def test_inner_folds_are_independent_of_held_out_labels(spark):
    def assign_roles_for_first_outer_fold(df):
        nested_folds = outer_folds.nested(df, 3)
        pdf = df.select(
            "label", outer_folds.fold().alias("fold"), *fold_shuffle_keys()
        ).toPandas()
        roles = nested_folds.role_rule()(
            pdf.iloc[:, 2:].to_numpy(), pdf.label.to_numpy()
        )
        return pdf.assign(role=roles[:, 0])

    labelled_df = spark.range(200).selectExpr("id", "int(id % 3 = 0) AS label")
    outer_folds = Folds.deal(labelled_df, 3)
    flipped_df = labelled_df.withColumn(
        "label", F.abs(col("label") - (outer_folds.fold() == 1).cast("int"))
    )
    assignments = assign_roles_for_first_outer_fold(labelled_df)
    assert assignments.role.equals(assign_roles_for_first_outer_fold(flipped_df).role)
    assert ((assignments.role == 0) == (assignments.fold == 1)).all()
    sizes = (
        assignments[assignments.role > 0].groupby(["label", "role"]).size().unstack()
    )
    assert np.ptp(sizes.to_numpy(), axis=1).max() <= 1


def test_batches_cover_all_rows_and_are_reshuffled_each_epoch(spark, medium_data):
    batches = shuffle_batches(spark, medium_data, batch_size=7).toPandas()
    slots = batches.pivot(index="passenger_id", columns="epoch", values="slot")
    assert all(sorted(slots[epoch]) == list(range(6000)) for epoch in (1, 2))
    assert (batches.batch_no == batches.slot // 7).all()
    assert batches.batch_no.nunique() == math.ceil(6000 / 7)
    correlations = np.corrcoef([np.arange(6000), slots[1], slots[2]])
    assert np.abs(correlations - np.eye(3)).max() < 0.1


def test_batches_depend_only_on_ids_and_seed(spark):
    def collect_batches(df, seed):
        return to_sorted_rows(sampling.assign_shuffled_batches(df, "id", 5, 2, seed))

    assert collect_batches(spark.range(300), 1) == collect_batches(
        spark.range(300).repartition(7), 1
    )
    assert collect_batches(spark.range(300), 1) != collect_batches(spark.range(300), 2)

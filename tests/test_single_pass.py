"""Tests that a pass over uncached blocks uses a single Python worker per task."""

import numpy as np

from tallyfold.learning import passes
from tallyfold.learning.blocks import Split
from tallyfold.learning.moments import compute_split_moments
from tallyfold.plans.measurements import fits
from tests.support import make_blocks, make_labelled_points, write_wide_train

X, Y = make_labelled_points(240, 6)


def test_lasso_path_aggregates_without_upstream_python_worker(
    spark, tmp_path, monkeypatch, capsys
):
    reduce_by_key = passes.reduce_by_key

    def explain_and_reduce(df, *args):
        df.explain()
        return reduce_by_key(df, *args)

    monkeypatch.setattr(passes, "reduce_by_key", explain_and_reduce)
    assert fits.lasso_path(spark, write_wide_train(tmp_path, X, Y)).count() == 28
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "MapInArrow" not in plan


def test_aggregates_match_with_and_without_cache(spark):
    def compute_aggregates(blocks):
        split = Split(0, 2)
        return [
            *compute_split_moments(blocks, [split])[split],
            blocks.class_counts([split]),
        ]

    blocks = make_blocks(spark, X, Y)
    with blocks:
        expected = compute_aggregates(blocks)
    assert all(
        np.array_equal(*pair)
        for pair in zip(compute_aggregates(blocks), expected, strict=True)
    )

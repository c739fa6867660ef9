"""Large aggregates are merged on executors, so driver traffic does not grow with task count."""

import os
import time
from pathlib import Path

import numpy as np
import pytest

from tallyfold.learning.bin_edges import bin_edges
from tallyfold.learning.blocks import Split
from tallyfold.learning.margins import MarginParams, MarginTrainer
from tallyfold.learning.moments import compute_split_moments
from tests.support import make_blocks, make_labelled_points

X, Y = make_labelled_points(120, 250)


def make_margin_fn(params):
    return lambda blocks: MarginTrainer(blocks).fit([(params, Split())])[0].predict(X)


MEASURES = {
    "pair_slopes": make_margin_fn(
        MarginParams("hinge", degree=2, coef0=1.0, max_iterations=1)
    ),
    "curvature": make_margin_fn(MarginParams("logistic", max_iterations=1)),
    "moments": lambda blocks: compute_split_moments(blocks, [Split()])[Split()].xx,
    "bin_edges": lambda blocks: bin_edges(blocks, [Split()], 4),
}


@pytest.mark.parametrize("name", MEASURES)
def test_collected_bytes_do_not_grow_with_task_count(spark, monkeypatch, name):
    dataframe_cls = type(spark.range(0))
    collected_bytes = []
    results = []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        collected_bytes[-1] += table.nbytes
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    for tasks in (2, 4):
        monkeypatch.setattr(
            "tallyfold.learning.blocks.task_count", lambda *_, tasks=tasks: tasks
        )
        collected_bytes.append(0)
        with make_blocks(spark, X, Y) as blocks:
            results.append(MEASURES[name](blocks))
    assert 0 < collected_bytes[1] < 1.1 * collected_bytes[0]
    assert np.allclose(*results, atol=1e-5)


def test_aggregation_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs.split(",")
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    rdd = spark.sparkContext.parallelize([0], 1)
    (local_dirs,) = rdd.map(lambda _: os.environ["SPARK_LOCAL_DIRS"]).collect()
    with make_blocks(spark, X, Y) as blocks:
        blocks.class_counts([Split()])
        files_before = list_shuffle_files()
        compute_split_moments(blocks, [Split()])
        deadline = time.monotonic() + 5
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert files_before and not list_shuffle_files() - files_before

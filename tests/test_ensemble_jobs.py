"""End-to-end tests for hyperparameter search and ensembles, using few features for speed."""

import shutil

import numpy as np
import pandas as pd
import pytest

from tallyfold.learning import blocks, families
from tallyfold.plans.measurements import resume, saved
from tallyfold.plans.measurements.table import read_wide_table
from tallyfold.sources import schemas
from tallyfold.sources.output import JobOutput
from tests import awkward_tables
from tests.support import (
    NAN,
    make_labelled_points,
    write_input_table,
    write_wide_train,
    to_sorted_rows,
)

X, Y = make_labelled_points(601, 6)
FEATURE_HEADER = "0,1,2,3,4,5"


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("wide")
    unlabelled_rows = [(i, *row) for i, row in enumerate([*X, X[0], [NAN, *X[0, 1:]]])]
    write_input_table(
        input_dir, schemas.with_features(schemas.WIDE_TEST, 6), unlabelled_rows
    )
    return write_wide_train(input_dir, X, Y)


def test_sampled_hyperparameters_cover_search_space():
    margin_params = families.LOGISTIC.settings(3000, 0) + families.SVM_LINEAR.settings(
        3000, 0
    )
    assert all(0 < params.c <= 4 for params in margin_params)
    assert {params.max_iterations for params in margin_params} == set(range(50, 251))
    tree_params = families.DECISION_TREE.settings(500, 0)
    assert {params.max_depth for params in tree_params} == {None, 1, 2, 3, 4}
    assert {params.max_leaves for params in tree_params} == {None, *range(10, 101, 10)}
    assert families.LASSO.settings(5, 1) == families.LASSO.settings(5, 1)
    assert families.LASSO.settings(5, 1) != families.LASSO.settings(5, 2)


def test_missing_ensemble_member_raises(spark, awkward_data, tmp_path):
    shutil.copy(f"{awkward_data}/wide_test.parquet", tmp_path)
    input_dir = write_input_table(
        tmp_path, schemas.SAVED_MODELS, awkward_tables.saved_models()[1:]
    )
    with pytest.raises(LookupError, match="logistic_fold_1"):
        saved.saved_model_submission(spark, input_dir)


def test_resume_trains_only_missing_and_partially_written_models(
    spark, inputs, tmp_path
):
    initial = resume.model_store_resume(spark, inputs, str(tmp_path)).toPandas()
    assert len(initial) == 3 * 601 and (initial.score == initial.reloaded_score).all()
    assert (initial.trained_in_run == np.where(initial.fold < 3, 1, 2)).all()

    table = read_wide_table(spark, inputs)
    output = JobOutput(spark, str(tmp_path), "resume")
    assert resume.train_missing_models(table, output) == []
    (tmp_path / "models" / "decision_tree_fold_2" / "_SUCCESS").unlink()
    assert resume.train_missing_models(table, output) == [("decision_tree", 2)]
    resumed_df = resume.compare_reloaded_scores(table, output)
    assert to_sorted_rows(
        resumed_df.where("trained_in_run = 3").groupBy("family", "fold").count()
    ) == [("decision_tree", 2, 200)]
    assert resumed_df.where("score = reloaded_score").count() == 3 * 601
    with pytest.raises(ValueError, match="3 folds"):
        resume.train_missing_models(table, output, folds=4)
    for changed_data in ((X[:-1], Y[:-1]), (X + np.eye(*X.shape), Y)):
        with pytest.raises(ValueError, match="other rows"):
            resume.model_store_resume(
                spark, write_wide_train(tmp_path / "new", *changed_data), str(tmp_path)
            )

"""Tests for the toxicity model: finite-difference gradient checks and scores on held-out texts."""

import random

import numpy as np
import pandas as pd
import pytest

from tallyfold.llm import jobs, recurrent
from tallyfold.llm.tables import LABELS
from tallyfold.llm.texts import Texts
from tallyfold.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyfold.small_tables import create_literal_table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

# Made-up words used as placeholders for real insults.
INSULTS = ["grobnik", "vexmuck", "zagwart"]


def make_toxic_text(seed, n_insults):
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for _ in range(n_insults):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def score_texts(model, texts):
    return model.score(Texts.of([text.encode() for text in texts]))[0]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_toxic_text(n, 2 * (n % 4 == 0))) for n in range(200)] + [
        (200, None),
        (201, "!"),
    ]
    labels = [(n, None, int(n % 4 == 0)) for n in range(203)] + [
        (None, 1, 1),
        (1, 1, None),
    ]
    return fit_toxicity_model(
        documents(spark, rows), create_literal_table(spark, labels * 2, LABELS.ddl)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_parameters = recurrent.init_parameters(3, 2, rng)
    parameters = {
        name: rng.normal(size=values.shape)
        for name, values in initial_parameters.items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    logit_grads = rng.normal(size=3)
    mask = np.arange(5)[:, None] < [5, 1, 3]
    forward_pass = recurrent.forward(parameters, inputs, mask, remember=True)
    parameter_grads, input_grads = recurrent.backward(
        parameters, forward_pass, logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *zip(parameters.values(), parameter_grads.values()),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(
                    recurrent.forward(parameters, inputs, mask).logits @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_job_is_accurate_on_held_out_labels(spark, large_data):
    scores = jobs.toxicity_scores(spark, large_data).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_data}/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )


def test_classifies_unseen_texts_correctly(model):
    assert (
        score_texts(model, [make_toxic_text(seed, 2) for seed in range(500, 550)]).min()
        > 0.5
    )
    assert (
        score_texts(model, [make_toxic_text(seed, 0) for seed in range(500, 550)]).max()
        < 0.5
    )


def test_detects_insult_at_any_position(model):
    words = generate_text(900, 90).split()
    texts = [
        " ".join([*words[:n], "“GROBNIK!”", *words[n:]]) for n in range(len(words) + 1)
    ]
    assert score_texts(model, [*texts, " ".join(words * 500) + " vexmuck"]).min() > 0.5


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score predicted n_windows toxic"
    )
    for row in score_toxicity(docs_df, model).collect():
        assert row.score == pytest.approx(
            score_texts(model, [row.text or ""])[0], abs=1e-6
        )
        assert (
            (row.n_windows > 0)
            == (row.score > 0)
            == any(map(str.isalpha, row.text or ""))
        )


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = documents(spark, [(1, "a text"), (2, None)])
    untrained_model = fit_toxicity_model(
        docs_df, create_literal_table(spark, labels, LABELS.ddl)
    )
    assert [
        row.predicted for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [0, 0]
    assert score_toxicity(docs_df.limit(0), untrained_model).count() == 0

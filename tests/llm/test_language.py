"""Tests for language identification: held-out accuracy and rejection criteria."""

import numpy as np
import pandas as pd
import pytest

from tallyfold.llm import jobs
from tallyfold.llm.language import fit_language_model, identify_language
from tallyfold.llm.samples import sample_by_column
from tallyfold.llm.texts import Texts
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(90)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (100, None, "north"),
        (101, "123", "digits"),
        (102, generate_text(1, 9), None),
    ]
    return fit_language_model(documents(spark, TRAINING_ROWS + invalid_rows))


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = jobs.document_languages(spark, medium_data).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{medium_data}/documents.parquet")
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.98 and predictions.rejected.mean() <= 0.005


def test_single_word_scores_are_calibrated(model):
    labels = np.array(LANGUAGES * 300)
    words = [
        generate_text(1000 + n, 1, language).encode()
        for n, language in enumerate(labels)
    ]
    predictions, scores, _ = model.predict(Texts.of(words), 0.5)
    assert (predictions == labels).mean() > 0.9
    assert scores.mean() == pytest.approx((predictions == labels).mean(), abs=0.05)


def test_rejects_unknown_languages_but_accepts_uppercase_text(spark, model):
    texts = [
        "Это совсем другой язык",
        "这是另一种语言",
        "xqj vbf jjxk",
        generate_text(500, 30, "east").upper(),
    ]
    rows = identify_language(documents(spark, list(enumerate(texts))), model).collect()
    assert [row.rejected for row in rows] == [True, True, True, False]
    assert {row.lang_pred for row in rows} <= set(LANGUAGES) and rows[
        -1
    ].lang_pred == "east"


def test_prediction_uses_full_text(model):
    text = generate_text(0, 2000, "north") + " " + generate_text(0, 40_000, "south")
    assert model.predict(Texts.of([text.encode()]), 0.5)[0].tolist() == ["south"]


def test_edge_case_predictions_depend_only_on_text(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score lang_pred rejected label"
    )
    for row in identify_language(docs_df, model).collect():
        expected = [
            value[0]
            for value in model.predict(Texts.of([(row.text or "").encode()]), 0.5)
        ]
        assert [
            row.lang_pred,
            row.score,
            row.rejected,
        ] == expected and 0 <= row.score <= 1
        assert (expected == ["und", 0, True]) == (
            not any(map(str.isalpha, row.text or ""))
        )


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 20), "rare" if n < 10 else "common") for n in range(1000)
    ]
    baseline, repartitioned, byte_limited = (
        sample_by_column(docs_df, "text", "lang", max_rows=60, max_bytes=max_bytes)
        for docs_df, max_bytes in [
            (documents(spark, rows), 1 << 20),
            (documents(spark, rows[::-1]).repartition(7), 1 << 20),
            (documents(spark, rows), 3000),
        ]
    )
    assert (
        list(baseline.texts) == list(repartitioned.texts)
        and 40 < len(baseline.texts) <= 60
    )
    assert np.sum(baseline.labels == "rare") >= 8 and baseline.totals == {
        "rare": 10,
        "common": 990,
    }
    assert 2500 < len(byte_limited.texts.data) <= 3000


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert identify_language(documents(spark, []), untrained_model).count() == 0
    assert identify_language(documents(spark, [(1, "a")]), untrained_model).first()[
        -3:
    ] == ("und", 0, 1)


def test_fits_on_single_labelled_document(spark):
    docs_df = documents(spark, [(1, "word", "north")])
    assert identify_language(docs_df, fit_language_model(docs_df)).first()[-3:] == (
        "north",
        1,
        False,
    )

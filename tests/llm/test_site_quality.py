"""Tests for the quality classifier on held-out labels, and site posteriors against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyfold.llm import jobs, site_quality
from tallyfold.llm.site_quality import (
    MAX_STRENGTH,
    fit_quality_model,
    prior_strength,
    score_quality,
    add_site_posteriors,
    extract_url_host,
    extract_url_section,
)
from tallyfold.llm.tables import LABELS
from tallyfold.small_tables import create_literal_table
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

SCORED_SCHEMA = "id long, host string, path string, text_score double"


def test_job_is_accurate_on_held_out_labels(spark, medium_data):
    scores = jobs.document_quality(spark, medium_data).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_data}/labels.parquet")
    )
    assert len(scores) == 1000 and (held_out.kept == held_out.quality).mean() >= 0.97


def test_pages_are_scored_by_host_and_section(spark, small_data):
    pages = jobs.page_quality(spark, small_data).toPandas()
    assert pages.page_id.is_unique and pages.score.between(0, 1).all()
    assert set(pages.path) == {"en", "de", "fr", "es"} and 0.5 < pages.kept.mean() < 1


def test_posteriors_are_leave_one_out(spark, monkeypatch):
    monkeypatch.setattr(site_quality, "prior_strength", lambda _: 4.0)
    sites = (
        [("good", "a", 0.95)] * 30
        + [("good", "forum", 0.05)] * 10
        + [("bad", "a", 0.05)] * 20
    )
    borderline_sites = [
        ("good", "a"),
        ("good", "forum"),
        ("good", "new"),
        ("bad", None),
        ("lone", "a"),
    ]
    sites += [(*site, 0.5) for site in [*borderline_sites, (None, "a")]]
    scored_df = create_literal_table(
        spark, [(n, *site) for n, site in enumerate(sites)], SCORED_SCHEMA
    )
    result = add_site_posteriors(scored_df).toPandas().sort_values("id")

    def compute_posterior(group_keys, prior):
        groups = result.groupby(group_keys).text_score
        leave_one_out_sum = groups.transform("sum") - result.text_score
        return (
            (leave_one_out_sum + 4 * prior) / (groups.transform("count") - 1 + 4)
        ).fillna(prior)

    corpus_rate = (result.text_score.sum() + 0.5) / (len(result) + 1)
    path_rate = compute_posterior(
        ["host", "path"], compute_posterior("host", corpus_rate)
    )
    odds = (
        result.text_score
        / (1 - result.text_score)
        * path_rate
        / (1 - path_rate)
        * (1 / corpus_rate - 1)
    )
    assert result.score.tolist() == pytest.approx((odds / (1 + odds)).tolist())
    assert result.kept.tolist()[60:64] == [True, False, True, False]
    assert result.score.tolist()[64:] == pytest.approx([0.5, 0.5])


def test_estimates_prior_strength_from_group_counts(spark):
    def estimate_strength(positives):
        rows = [
            (n, k, group_sizes.sum(), positives.sum())
            for n, k in zip(group_sizes, positives, strict=True)
        ]
        return prior_strength(
            create_literal_table(spark, rows, "a long, b double, c long, d double")
        )

    rng = np.random.default_rng(0)
    group_sizes = rng.integers(1, 40, 3000)
    assert estimate_strength(
        rng.binomial(group_sizes, rng.beta(7, 3, 3000))
    ) == pytest.approx(10, rel=0.15)
    assert estimate_strength(0.7 * group_sizes) == MAX_STRENGTH


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.com:80/news/1?a=/b/",
        "http://example.org/top",
        "not a url",
        None,
    ]
    urls_df = create_literal_table(spark, [(url,) for url in urls], "url string")
    assert list(
        map(
            tuple,
            urls_df.select(
                extract_url_host(urls_df.url), extract_url_section(urls_df.url)
            ).collect(),
        )
    ) == [
        *[("example.com", "news"), ("example.org", "")],
        *[(None, None)] * 2,
    ]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(20, 1, 0)],
        [(20, 1, 0), (21, 0, 0), (21, 0, 0), (0, None, 0), (None, 1, 0)],
    ],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(1, 60), "en", "a"),
        (21, "### " * 60, None, "a"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "id host path score label odds quality"
    )
    model = fit_quality_model(docs_df, create_literal_table(spark, labels, LABELS.ddl))
    scores = score_quality(docs_df, model, col("source"), col("lang")).collect()
    assert sort_rows([row.doc_id] for row in scores) == sort_rows(
        row[:1] for row in rows
    )
    assert all(0 < row.score < 1 for row in scores)
    assert not any(row.kept for row in scores if row.doc_id in (-3, -2, -1))


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    model = fit_quality_model(docs_df, create_literal_table(spark, [], LABELS.ddl))
    assert score_quality(docs_df, model, col("source"), col("lang")).count() == 0

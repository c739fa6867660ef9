"""Tests for count-based rules against SQL, and the hashed likelihood ratio against exact counts."""

import math
from collections import Counter

import pandas as pd
import pytest

from tallyfold.llm import jobs, sql
from tallyfold.llm.quality_rules import apply_quality_rules
from tallyfold.llm.tables import DOCUMENTS
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, write_input_table

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_ngrams(text):
    words = text.split()
    padded = b"  " + text.encode()
    return [*words, *zip([None, *words], words), *zip(padded, padded[1:], padded[2:])]


def test_job_counts_match_sql_and_high_quality_documents_are_kept(spark, medium_data):
    result = jobs.quality_verdicts(spark, medium_data).toArrow()
    assert_matches_sql(result.select(COUNT_COLUMNS), sql.QUALITY_COUNTS, medium_data)
    labelled = result.to_pandas().merge(
        pd.read_parquet(f"{medium_data}/labels.parquet")
    )
    assert (labelled.kept == (~labelled.base_failed & (labelled.quality == 1))).all()


def test_only_base_rules_apply_to_edge_case_rows_without_trusted_text(spark, tmp_path):
    half_repeated = " ".join(["a"] * 25 + list(map(str, range(25))))
    docs_df = documents(
        spark,
        [*make_edge_case_rows()[:-3], (50, half_repeated), (51, "a " + half_repeated)],
    )
    result_df = apply_quality_rules(
        add_conflicting_columns(docs_df, "kept N_WORDS count"), docs_df.limit(0)
    )
    input_dir = write_input_table(tmp_path, DOCUMENTS, docs_df.collect())
    assert_matches_sql(result_df.select(COUNT_COLUMNS), sql.QUALITY_COUNTS, input_dir)
    rows = result_df.drop("text").collect()
    assert all(row.log_ratio == 0 and row.kept != row.base_failed for row in rows)
    assert [row.kept for row in rows[-2:]] == [True, False]


def test_hashed_scores_match_exact_ngram_counts(spark):
    clean_texts = [generate_text(seed, 80) for seed in range(30)]
    texts = [
        *clean_texts,
        clean_texts[0],
        *(generate_text(seed, 80).upper().replace(" ", "!! ") for seed in (40, 41)),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    rows = apply_quality_rules(
        docs_df, docs_df.where("doc_id < 20"), hash_bits=22
    ).collect()

    raw_counts = Counter(ngram for text in texts for ngram in reference_ngrams(text))
    target_counts = Counter(
        ngram for text in clean_texts[:20] for ngram in reference_ngrams(text)
    )
    scale = target_counts.total() / raw_counts.total()
    for row in rows:
        ratios = [
            (target_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1)
            for ngram in reference_ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(map(math.log, ratios)) / len(ratios), abs=0.01
        )
    assert [row.kept for row in rows] == [True] * 31 + [False] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(documents(spark, []), documents(spark, [(1, "a")])).count()
        == 0
    )

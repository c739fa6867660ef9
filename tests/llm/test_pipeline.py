"""End-to-end tests for the corpus pipeline, checking each stage's output against its input."""

from collections import Counter

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyfold.llm import jobs
from tallyfold.llm.frames import materialise
from tallyfold.llm.tables import DOCUMENTS
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import write_input_table

LANGUAGES = list(SYLLABLES)
CLEAN_ROWS = [
    (100 + n, generate_text(n, 60, LANGUAGES[n % 3]), LANGUAGES[n % 3], "abc"[n // 24])
    for n in range(72)
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_text(99, 60) + (" " + generate_text(98, 20)) * 3
    injected_rows = [
        (1, "12345", "north", "a"),
        (2, "Это совсем другой язык", None, "a"),
        (200, CLEAN_ROWS[0][1].replace(" ", "\n "), None, "b"),
        (201, long_text, "north", "a"),
        (202, long_text.upper(), "north", "c"),
    ]
    input_dir = write_input_table(
        tmp_path, DOCUMENTS, documents(spark, CLEAN_ROWS + injected_rows).collect()
    )
    encoded = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")).collect()
    stage_dirs = [tmp_path / "out" / name for name, _ in corpus_pipeline.STAGES]
    *filter_outputs, mixed, _ = map(pd.read_parquet, stage_dirs)

    clean_ids = [row[0] for row in CLEAN_ROWS]
    assert [sorted(output.doc_id) for output in filter_outputs] == [
        [*clean_ids, 200, 201, 202],
        [*clean_ids, 201, 202],
        [*clean_ids, 201],
    ]
    assert all(
        list(output) == list(DOCUMENTS.columns) for output in [*filter_outputs, mixed]
    )
    words_per_source = mixed.text.str.split().str.len().groupby(mixed.source).sum()
    assert words_per_source.tolist() == pytest.approx(
        [74 * 60 * weight / 8 for weight in (5, 2, 1)], abs=60
    )
    tokenizer = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    decoded = Counter((row.doc_id, tokenizer.decode(row.ids)) for row in encoded)
    assert decoded == Counter(zip(mixed.doc_id, mixed.text, strict=True))


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark):
    rows = CLEAN_ROWS + CLEAN_ROWS[:2] + make_edge_case_rows()
    docs_df = add_conflicting_columns(
        documents(spark, rows), "score rejected kept size row_key input_text"
    )
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialise(stage(spark, docs_df, ""))
    preserved_df = docs_df.where("score = 'mine' AND kept = 'mine' AND n_tokens > 0")
    assert preserved_df.count() == docs_df.count() > 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_table(tmp_path, DOCUMENTS, [])).count()
        == 0
    )

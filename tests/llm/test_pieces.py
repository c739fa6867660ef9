"""Tests for piece encoding against the SentencePiece library and exhaustive segmentation search."""

import functools
from pathlib import Path

import hypothesis
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies
from sentencepiece import SentencePieceProcessor

from tallyfold.llm import jobs
from tallyfold.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from tallyfold.llm.texts import Texts
from tallyfold.small_tables import create_literal_table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

common = strategies.sampled_from("aaeinrst  \n\r\x01.=-é▁漢🌿")
texts = strategies.text(common | strategies.characters(codec="utf-8"))


@pytest.fixture(scope="module")
def model_path():
    return jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def encoder(model_path):
    return PieceEncoder(Path(model_path).read_bytes())


def test_job_matches_sentencepiece_and_round_trips(spark, small_data, library):
    table = pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id")
    rows = sorted(jobs.piece_ids(spark, small_data).collect())
    assert [row.ids for row in rows] == library.encode(table["text"].to_pylist())
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


@hypothesis.settings(max_examples=200, deadline=None, database=None, derandomize=True)
@hypothesis.given(batch=strategies.lists(texts, min_size=1, max_size=5))
@hypothesis.example(batch=[" " * count + "a" * count for count in range(70)])
def test_encoder_matches_sentencepiece_on_arbitrary_text(encoder, library, batch):
    encoded = encoder.encode(Texts.of([text.encode() for text in batch]))
    assert encoded.to_pylist() == library.encode(batch)


def test_unigram_model_selects_highest_scoring_segmentation(model_path, library):
    # Protobuf keeps the last value of a field, so appending this one sets the model type to unigram.
    unigram_encoder = PieceEncoder(Path(model_path).read_bytes() + b"\x12\x02\x18\x01")

    @functools.cache
    def compute_best_score(word):
        pieces = [
            (library.piece_to_id(word[:end]), end) for end in range(1, len(word) + 1)
        ]
        scores = [
            library.get_score(id_) + compute_best_score(word[end:])
            for id_, end in pieces
            if id_
        ]
        return max(scores, default=0)

    words = ["▁" + word for word in generate_text(0, 300).split()]
    segmentations = unigram_encoder.segment(words).to_pylist()
    assert [sum(map(library.get_score, ids)) for ids in segmentations] == list(
        map(compute_best_score, words)
    )
    assert ["".join(library.id_to_piece(ids)) for ids in segmentations] == words
    assert segmentations != library.encode([word[1:] for word in words])


def test_edge_case_rows_round_trip(spark, model_path, library):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "ids decoded"
    )
    rows = decode_pieces(encode_pieces(docs_df, model_path), model_path).collect()
    assert [row.decoded for row in rows] == [
        text or "" for _, text in make_edge_case_rows()
    ]
    assert [row.ids for row in rows] == library.encode([row.decoded for row in rows])


def test_invalid_ids_decode_to_null(spark, model_path):
    id_lists = [None, [], [1, 264, 2], [264, None], [32_000], [-1], [258]]
    ids_df = create_literal_table(spark, [(ids,) for ids in id_lists], "ids array<int>")
    decoded = [row.decoded for row in decode_pieces(ids_df, model_path).collect()]
    assert decoded == [None, "", "a", None, None, None, "\ufffd"]


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).count()
        == 0
    )

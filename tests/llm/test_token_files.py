"""Tests for bit packing against big-integer arithmetic, and token files against full-text tokenization."""

import json
import zlib
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies
from tokenizers import Tokenizer

from tallyfold.llm import bit_packing, jobs, token_files
from tallyfold.llm.texts import Texts
from tallyfold.llm.token_files import TokenEncoder, read_token_files, write_token_files
from tallyfold.llm.word_cache import WordCache
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"astZ  \n\t.,'!@[1éÉß×÷ж漢🌿",
    *"\x1c\x85\xa0\u1680\u2003\u2029\u205f\u3000",
]
TEXT_FRAGMENTS += ["'s", "<|endoftext|>"]
texts = strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer_path():
    return jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))


@pytest.mark.parametrize("bits", range(1, 32))
def test_bit_packing_matches_big_integer_encoding(bits):
    ids = np.r_[np.random.default_rng(bits).integers(2**bits, size=20), 2**bits - 1]
    packed = bit_packing.pack(ids, bits)
    expected = sum(id_ << bits * position for position, id_ in enumerate(ids.tolist()))
    assert packed == expected.to_bytes(3 * bits, "little")
    offset, length = bit_packing.byte_range(9, 21, bits)
    assert bit_packing.unpack(packed[offset : offset + length], bits)[
        :13
    ].tolist() == list(ids[8:])
    with pytest.raises(ValueError, match="do not fit"):
        bit_packing.pack(ids + 1, bits)


@hypothesis.settings(max_examples=300, deadline=None, database=None, derandomize=True)
@hypothesis.given(batch=strategies.lists(texts, min_size=1, max_size=5))
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, batch):
    encoded = encoder.encode(Texts.of([text.encode() for text in batch]))
    assert encoded.to_pylist() == list(map(ids_of, batch))


def test_pre_tokenizer_treats_all_plain_word_characters_as_letters(tokenizer_path):
    letters = "".join(
        filter(token_files.PLAIN_WORD_PATTERN.fullmatch, map(chr, range(0xD800)))
    )
    assert (
        len(Tokenizer.from_file(tokenizer_path).pre_tokenizer.pre_tokenize_str(letters))
        == 1
    )


def test_cache_eviction_does_not_change_ids():
    def encode_as_bytes(words):
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    cache = WordCache(max_bytes=500)
    for text in (generate_text(seed, 200).encode() for seed in range(4)):
        batch = Texts.of([text, b""])
        assert cache.encode(batch, batch.data == 32, encode_as_bytes).to_pylist() == [
            list(text),
            [],
        ]


def test_job_matches_tokenizer(spark, small_data, ids_of):
    table = pq.read_table(f"{small_data}/documents.parquet")
    start = 0
    expected = []
    for row in table.sort_by("doc_id").to_pylist():
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, jobs.packed_tokens(spark, small_data).collect())) == expected
    )


def test_edge_case_rows_are_written_in_order(
    spark, tmp_path, tokenizer_path, ids_of, monkeypatch
):
    monkeypatch.setattr(token_files, "ENCODING_SLICE_BYTES", 40)
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()[::-1]), "start file position shard ids"
    )
    output_dir = str(tmp_path / "a folder 100%")
    write_token_files(docs_df, output_dir, tokenizer_path, end_id=2)
    result = read_token_files(spark, output_dir).toPandas().sort_values("start")
    sorted_rows = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is None, row[0], row[1] or "")
    )
    assert [list(ids) for ids in result.ids] == [
        [*ids_of(text), 2] for _, text in sorted_rows
    ]
    assert (result.start == result.n_tokens.cumsum() - result.n_tokens).all()


def test_shards_use_minimal_bit_width_and_support_random_access(spark, tmp_path):
    vocabulary = {word: token_id for token_id, word in enumerate("? end a b c".split())}
    model = {"type": "WordLevel", "vocab": vocabulary, "unk_token": "?"}
    path = tmp_path / "words.json"
    path.write_text(
        json.dumps({"pre_tokenizer": {"type": "Whitespace"}, "model": model})
    )
    docs_df = documents(spark, [(doc_id, "a b c " * doc_id) for doc_id in range(100)])
    index = write_token_files(docs_df, str(tmp_path), str(path), end_id=1).toPandas()
    shards = list((tmp_path / "shards").iterdir())
    total_bytes = sum(shard.stat().st_size for shard in shards)
    assert 0 <= total_bytes - index.n_tokens.sum() * 3 / 8 <= (8 + 3) * len(shards)

    (target_shard_name,) = index.file[index.doc_id == 71]
    for shard in shards:
        if shard.name != target_shard_name:
            shard.write_bytes(b"damaged for the test")
    tokens_df = read_token_files(spark, str(tmp_path))
    assert tokens_df.where("doc_id = 71").first().ids == [2, 3, 4] * 71 + [1]
    with pytest.raises(Exception, match="not a token shard"):
        tokens_df.collect()


def test_reader_ignores_files_not_in_index(spark, tmp_path, tokenizer_path):
    for rows in ([(1, "left by an earlier attempt")], []):
        write_token_files(
            documents(spark, rows), str(tmp_path), tokenizer_path, end_id=2
        )
    assert read_token_files(spark, str(tmp_path)).collect() == []

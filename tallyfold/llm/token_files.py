"""Write token ids to bit-packed binary files and read them back with random access by document.

A token folder contains ``shards`` and ``index``. A shard is a header followed by blocks. A block
stores the token ids of consecutive documents at the minimum bit width for the vocabulary. The index
is a Parquet table with one row per document:

- ``doc_id``, ``n_tokens``, and ``start``, the total token count of all preceding documents;
- ``file``, the ``block_offset`` in bytes, and the ``position`` of its first token in the block.

Each task attempt writes its shard under a unique name, and the shard only becomes part of the
output when Spark commits the index. Shards from failed or duplicate attempts are never read.
"""

import codecs
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, substring
from tokenizers import Tokenizer

from tallyfold.llm import bit_packing
from tallyfold.llm.frames import column, broadcast_model, materialise, text_or_empty
from tallyfold.llm.texts import SPACE_CODE_POINT, Texts, lengths_to_offsets, ranges
from tallyfold.llm.word_cache import ENCODING_SLICE_BYTES, WordCache
from tallyfold.session import get_shuffle_partitions
from tallyfold.sources.folders import child, make_folder, qualify_path
from tallyfold.sources.output import JobOutput

# The shard header is these seven magic bytes followed by one byte for the token id bit width.
MAGIC = b"TFTOK01"
LOCATION_COLUMNS = ("file", "block_offset", "position", "n_tokens")
SHARD_INDEX_SCHEMA = (
    "doc_id long, shard int, shard_start long, "
    "file string, block_offset long, position long, n_tokens long"
)
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Matches an optional space, then common Latin, Greek, Cyrillic, Japanese, Chinese or Korean
# letters. The byte-level pre-tokenizer never splits such a word.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁぁ-ゖァ-ヺ一-龥가-힣]+")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every text, write the tokens in ascending document id order, and return the index.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, read on the driver. The only special token
    added is ``end_id`` after each document, so a null or empty text produces just that token. Null
    ids sort last, ties are ordered by text, and duplicate rows are all written. Other columns are
    ignored, and empty input gives an empty index. One shard is written per shuffle partition.
    ``folder`` must be accessible through PyArrow from every executor.
    """
    spark = docs.sparkSession
    encoder = TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    if not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(f"the end id {end_id} is not in the vocabulary")
    output = JobOutput(spark, folder, "token_files")
    make_folder(spark, shards_path := qualify_path(spark, output.path("shards")))

    input_df = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    id_order = col("doc_id").asc_nulls_last()
    write_partition = partial(
        _write_shard,
        encoder=broadcast_model(spark, encoder),
        folder=shards_path,
        end_id=end_id,
    )
    shard_index_df = materialise(
        # Partition by text prefix as well, so that a skewed id such as null can span shards.
        input_df.repartitionByRange(
            get_shuffle_partitions(spark), id_order, substring("text", 1, 32)
        )
        .sortWithinPartitions(id_order, "text")
        .mapInArrow(write_partition, SHARD_INDEX_SCHEMA)
    )
    # These DataFrames have one row per shard, so they stay small regardless of corpus size.
    shard_sizes_df = shard_index_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("size")
    )
    cumulative_tokens = F.sum("size").over(Window.partitionBy(lit(0)).orderBy("shard"))
    shard_offsets_df = broadcast(
        shard_sizes_df.select("shard", (cumulative_tokens - col("size")).alias("shift"))
    )
    global_start = (col("shift") + col("shard_start")).alias("start")
    return output.table(
        "index",
        shard_index_df.join(shard_offsets_df, "shard").select(
            "doc_id", global_start, *LOCATION_COLUMNS
        ),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of the documents in a token folder.

    Filters on the first three columns are pushed down to the index, so only blocks with matching
    documents are read. This allows random access by document or by position in the corpus.
    """
    shards_path = qualify_path(spark, child(folder, "shards"))

    @arrow_udf("array<int>")
    def read_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_documents(batches, shards_path)

    index_df = spark.read.parquet(child(folder, "index"))
    return index_df.select(
        "doc_id", "start", "n_tokens", read_ids(struct(*LOCATION_COLUMNS)).alias("ids")
    )


class TokenEncoder:
    """A tokenizer wrapper that caches token ids per word when that cannot change the output."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._byte_characters = _byte_characters()
        self._cache = WordCache()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: Texts) -> pa.Array:
        """Return the token ids of each text."""
        word_starts = (
            _find_word_starts(texts.data)
            if self._by_word
            else np.zeros(len(texts.data), bool)
        )
        return self._cache.encode(texts, word_starts, self._encode_each)

    def _encode_each(self, words: list[str]) -> pa.Array:
        token_ids, offsets = [], [0]
        for word in words:
            token_ids += self._encode_word(word)
            offsets.append(len(token_ids))
        return pa.ListArray.from_arrays(offsets, pa.array(token_ids, pa.int32()))

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word. Plain words skip pre-tokenization, which costs more than BPE merging."""
        if self._by_word and PLAIN_WORD_PATTERN.fullmatch(word):
            byte_level_word, _ = codecs.charmap_decode(
                word.encode(), "strict", self._byte_characters
            )
            return [
                token.id for token in self._tokenizer.model.tokenize(byte_level_word)
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _byte_characters() -> str:
    """Return the byte-to-character table used by byte-level vocabularies.

    Spaces and non-printable bytes map to code points from U+0100. Other bytes map to themselves.
    """
    remapped_bytes = [
        byte
        for byte in range(256)
        if byte == SPACE_CODE_POINT or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer splits in any context.

    These are spaces after non-whitespace, and punctuation from ! to / after a Latin letter.
    """
    second_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    word_starts = np.zeros(len(data), bool)
    maybe_multibyte_space = reduce(
        np.logical_or, [second_previous == byte for byte in MULTIBYTE_SPACE_BYTES]
    )
    after_non_space = (previous > SPACE_CODE_POINT) & ~(
        (previous >= 0x80) & maybe_multibyte_space
    )
    previous_lower = previous | 0x20
    # Every character with lead byte C3 is a letter, except the multiplication and division signs.
    after_accent = (
        (second_previous == 0xC3) & (previous >> 6 == 2) & (previous_lower != 0xB7)
    )
    after_letter = (
        (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
    ) | after_accent
    is_punctuation = (current > SPACE_CODE_POINT) & (current <= ord("/"))
    word_starts[2:] = ((current == SPACE_CODE_POINT) & after_non_space) | (
        is_punctuation & after_letter
    )
    return word_starts


def _supports_per_word_encoding(tokenizer_config: dict) -> bool:
    """Return whether words can be encoded independently without changing the token ids.

    This requires that only the byte-level pre-tokenizer's regex matches across or within words.
    """

    def affects_word_splitting(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return bool(is_context_sensitive or re.search(r"[ -/]|^\w+$", token["content"]))

    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(affects_word_splitting, tokenizer_config.get("added_tokens", []))
        )
    )


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a file system and path."""
    uri = urlsplit(folder)
    root = f"{uri.scheme}://{uri.netloc}" if uri.netloc else f"{uri.scheme}:"
    return fs.FileSystem.from_uri(
        root.replace("s3a:", "s3:") + quote(folder.removeprefix(root))
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], TokenEncoder],
    folder: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as one shard and yield the index rows for its documents."""
    file_system, path = _resolve_file_system(folder)
    bit_width = bit_packing.required_bit_width(encoder().vocabulary_size)
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.bin"
    with file_system.open_output_stream(child(path, file_name)) as stream:
        stream.write(MAGIC + bytes([bit_width]))
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in Texts.of(batch["text"]).slices(ENCODING_SLICE_BYTES):
                encoded, num_docs = encoder().encode(texts), len(texts)
                lengths = encoded.value_lengths().to_numpy()
                token_ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
                )
                positions, block_offset = lengths_to_offsets(lengths + 1), stream.tell()
                stream.write(bit_packing.pack(token_ids, bit_width))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[:num_docs],
                        "shard": np.full(num_docs, shard, np.int32),
                        "shard_start": tokens_written + positions[:-1],
                        "file": pa.repeat(file_name, num_docs),
                        "block_offset": np.full(num_docs, block_offset),
                        "position": positions[:-1],
                        "n_tokens": np.diff(positions),
                    }
                )
                doc_ids, tokens_written = doc_ids[num_docs:], tokens_written + len(
                    token_ids
                )


def _read_documents(batches: Iterable[pa.Array], folder: str) -> Iterator[pa.Array]:
    """Yield the token ids at each location, coalescing consecutive reads from the same block."""
    file_system, path = _resolve_file_system(folder)
    locations = (
        row
        for batch in batches
        for row in zip(*(f.to_pylist() for f in batch.flatten()))
    )
    for file_name, file_locations in groupby(locations, lambda location: location[0]):
        with file_system.open_input_file(child(path, file_name)) as shard:
            header = shard.read(len(MAGIC) + 1)
            if header[:-1] != MAGIC:
                raise ValueError(f"{file_name} is not a token shard")
            for block_offset, block_locations in groupby(
                file_locations, lambda location: location[1]
            ):
                positions, token_counts = np.array(
                    [location[2:] for location in block_locations]
                ).T
                yield _read_block(
                    shard, block_offset, header[-1], positions, token_counts
                )


def _read_block(
    shard: pa.NativeFile,
    block_offset: int,
    bit_width: int,
    positions: np.ndarray,
    token_counts: np.ndarray,
) -> pa.Array:
    first_position = int(positions.min())
    byte_offset, num_bytes = bit_packing.byte_range(
        first_position, int((positions + token_counts).max()), bit_width
    )
    packed = shard.read_at(num_bytes, block_offset + byte_offset)
    if len(packed) < num_bytes:
        raise ValueError("a token shard is shorter than its index says")
    token_indices = ranges(
        positions - first_position + first_position % bit_packing.IDS_PER_GROUP,
        token_counts,
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(token_counts),
        bit_packing.unpack(packed, bit_width)[token_indices],
    )

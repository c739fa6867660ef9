"""Job entry points that run the corpus operators on ``documents``, ``labels`` and ``pages``."""

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, lower, lpad, sha2, size

from tallyfold.llm.exact_dedup import mark_exact_duplicates, normalise_whitespace
from tallyfold.llm.frames import broadcast_if_small, text_or_empty
from tallyfold.llm.html_text import extract_main_text
from tallyfold.llm.language import fit_language_model, identify_language
from tallyfold.llm.mixing import mix_sources
from tallyfold.llm.pieces import encode_pieces
from tallyfold.llm.quality_rules import apply_quality_rules
from tallyfold.llm.samples import is_held_out
from tallyfold.llm.simhash import cluster_near_duplicates
from tallyfold.llm.site_quality import (
    fit_quality_model,
    score_quality,
    extract_url_host,
    extract_url_section,
)
from tallyfold.llm.tables import DOCUMENTS, LABELS, PAGES
from tallyfold.llm.texts import lengths_to_offsets
from tallyfold.llm.token_files import read_token_files, write_token_files
from tallyfold.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyfold.sources.output import JobOutput
from tallyfold.sources.tables import Inputs, read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
# Estimated size of one id in a broadcast hash table.
BROADCAST_ID_BYTES = 32


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"no tokenizer at {path}; give a full path or set TOKENIZER_DIR"
        )
    return path


def source_mix(
    spark: SparkSession,
    inputs: Inputs,
    *,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    budget: float = 1.0,
    max_repeats: int = 3,
) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    docs = _read_documents(spark, inputs)
    return mix_sources(docs, weights, budget=budget, max_repeats=max_repeats).usage()


def document_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each document's quality from its own text and the other texts in its source.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    docs = _read_documents(spark, inputs)
    model = fit_quality_model(docs, _read_training_labels(spark, inputs))
    scored = score_quality(docs, model, col("source"), col("lang"))
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        *("score", "kept", "text_score", "host", "host_rate", "path", "path_rate"),
    )


def page_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each web page's quality from its main text and that of its host and URL section."""
    model = fit_quality_model(
        _read_documents(spark, inputs), _read_training_labels(spark, inputs)
    )
    pages = page_texts(spark, inputs)
    url = col("url")
    return score_quality(
        pages, model, extract_url_host(url), extract_url_section(url), id_col="page_id"
    )


def near_copies(
    spark: SparkSession,
    inputs: Inputs,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, inputs),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_copies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and mark the document to keep."""
    marked = mark_exact_duplicates(
        read_table(spark, inputs, DOCUMENTS).select("doc_id", "text")
    )
    digest = sha2(normalise_whitespace(text_or_empty("text")), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def toxicity_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = _read_documents(spark, inputs)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, _read_training_labels(spark, inputs))
    )
    held_out = is_held_out("doc_id").alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "n_windows")


def quality_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag the documents that pass the heuristic rules and resemble those labelled high quality."""
    docs = _read_documents(spark, inputs).select("doc_id", "text")
    trusted_ids = (
        _read_training_labels(spark, inputs).filter("quality = 1").select("doc_id")
    )
    trusted_docs = docs.join(
        broadcast_if_small(trusted_ids, lit(BROADCAST_ID_BYTES)), "doc_id", "left_semi"
    )
    return apply_quality_rules(docs, trusted_docs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def piece_ids(
    spark: SparkSession, inputs: Inputs, *, model: str = SENTENCEPIECE_MODEL_FILE
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    encoded = encode_pieces(
        _read_documents(spark, inputs), resolve_tokenizer_path(model), verify=True
    )
    token_count = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", token_count, "round_trip")


def document_languages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict every document's language."""
    docs = _read_documents(spark, inputs)
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out("doc_id")))
    )
    held_out = is_held_out("doc_id").alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def packed_tokens(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    tokenizer: str = BYTE_TOKENIZER_FILE,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as bit-packed token ids and return checksums of the ids read back."""
    output_dir = JobOutput(spark, output, "packed_tokens").path("tokens")
    docs = read_table(spark, inputs, DOCUMENTS)
    write_token_files(docs, output_dir, resolve_tokenizer_path(tokenizer), end_id)
    checksum = arrow_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def page_texts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, inputs, PAGES, spread=True)
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def _read_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs, DOCUMENTS, spread=True)


def _read_training_labels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs, LABELS).filter(~is_held_out("doc_id"))


def _compute_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the CRC-32 of each id list, serialised as little-endian 32-bit integers."""
    for id_lists in batches:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy()).tolist()
        yield pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

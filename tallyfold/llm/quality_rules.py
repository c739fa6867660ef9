"""Filter documents using heuristic rules and similarity to trusted text.

Word unigrams, word bigrams and byte trigrams are hashed into buckets. One multinomial distribution
over the buckets is estimated from the trusted texts and another from the whole corpus. A document's
score is the mean log likelihood ratio of its n-grams (Xie et al., 2023), which is compared with a
fixed threshold.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfold.llm.frames import SLICE_BYTES, text_or_empty, map_text_batches
from tallyfold.llm.texts import (
    SPACE_CODE_POINT,
    Texts,
    Words,
    hash_to_buckets,
    combine_hashes,
    segment_sums,
)
from tallyfold.session import run_concurrently

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Additive smoothing pseudocount, in trusted n-grams, that shrinks each bucket's ratio towards 1.
SMOOTHING = 1.0


def apply_quality_rules(
    docs: DataFrame,
    trusted_docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.5,
    hash_bits: int = 17,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's quality metrics, its ``log_ratio``, and ``base_failed`` and ``kept`` flags.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words in trigrams that occur more than once. A text fails the base rules if it has too few words
    or too many repeated words. It is kept if it passes them and scores at least ``min_log_ratio``,
    in nats per n-gram. The default is negative because scores in a clean corpus vary around 0.

    Null and empty texts have zero counts and score 0. With no trusted text, all scores are 0 and
    only the base rules apply. Duplicate rows are each counted and get the same result. Existing
    columns with the output names are overwritten. Empty input produces empty output.
    """
    trusted_counts, corpus_counts = run_concurrently(
        docs.sparkSession,
        partial(count_ngrams, trusted_docs, text_col, hash_bits),
        partial(count_ngrams, docs, text_col, hash_bits),
    )
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    log_ratios = np.log(
        (trusted_counts + SMOOTHING) / (expected_counts + SMOOTHING)
    ).astype(np.float32)
    compute_metrics = partial(_measure, log_ratios=log_ratios, hash_bits=hash_bits)
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        map_text_batches(docs, text_col, compute_metrics, METRICS_SCHEMA)
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def count_ngrams(docs: DataFrame, text_col: str, hash_bits: int) -> np.ndarray:
    """Count n-grams by hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << hash_bits, np.int64)
        for batch in batches:
            for texts in Texts.of(batch[0]).slices(SLICE_BYTES):
                for hashes, _ in hash_ngrams(texts, texts.words()):
                    counts += np.bincount(
                        hash_to_buckets(hashes, hash_bits), minlength=len(counts)
                    )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    texts = docs.select(text_or_empty(text_col).cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket long, count long")
    table = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(1 << hash_bits, np.int64)
    totals[table["bucket"].to_numpy()] = table["count"].to_numpy()
    return totals


def hash_ngrams(texts: Texts, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and per-text offsets for word unigrams, word bigrams and byte trigrams."""
    unigram_hashes = words.spellings.hashes()[words.codes]
    yield unigram_hashes, words.bounds
    yield combine_hashes(
        combine_hashes(1, unigram_hashes), _lag_values(unigram_hashes, words.bounds)
    ), words.bounds
    lag1 = _lag_values(texts.data, texts.bounds)
    lag2 = _lag_values(lag1, texts.bounds)
    trigrams = (
        (lag2.astype(np.uint32) << 16) | (lag1.astype(np.uint32) << 8) | texts.data
    )
    yield combine_hashes(2, trigrams), texts.bounds


def _lag_values(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag the values by one position, padding the start of each text with a space."""
    shifted = np.insert(values, 0, SPACE_CODE_POINT)
    shifted[offsets] = SPACE_CODE_POINT
    return shifted[:-1]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(texts: Texts, log_ratios: np.ndarray, hash_bits: int) -> list:
    words = texts.words()
    vocab = words.spellings

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return segment_sums(segment_sums(mask, vocab.bounds)[words.codes], words.bounds)

    log_ratio_sums, ngram_counts = np.zeros((2, len(texts)))
    for hashes, offsets in hash_ngrams(texts, words):
        log_ratio_sums += segment_sums(
            log_ratios.take(hash_to_buckets(hashes, hash_bits)), offsets
        )
        ngram_counts += np.diff(offsets)
    return [
        words.counts,
        count_bytes((vocab.data & 0xC0) != 0x80),
        count_bytes(np.isin(vocab.data, list(SYMBOLS))),
        [_count_duplicate_lines(text) for text in texts],
        words.repeated(REPEAT_WINDOW),
        log_ratio_sums / np.maximum(ngram_counts, 1),
    ]

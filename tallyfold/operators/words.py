"""Word frequencies per key.

A key's texts are never concatenated or collected. Each task holds a counter per key and word, so
large inputs are first repartitioned to bound task size, with skewed keys spread over many tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyfold.functions.text import is_in_ignore_case, words

MAX_WORDS_PER_TEXT = 2**31
# Inputs larger than MAX_UNDEALT_BYTES are repartitioned to about TASK_TEXT_BYTES of text per task.
MAX_UNDEALT_BYTES = 16 << 20
TASK_TEXT_BYTES = 4 << 20
# Text size is measured per hash bucket, so memory use does not depend on key cardinality.
KEY_BUCKETS = 1 << 16
# Streams cannot measure skew up front, so they partition by key and order ranges of this width.
RUN_LENGTH = 1_000_000


def count_words_by_key(
    rows: DataFrame, key: str, text: str, order: str, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Count words per key, returning ``key``, ``word``, ``occurrences`` and ``first_seen``.

    ``first_seen`` orders a key's words by ``order``, then by position in the text. Stop words and
    texts with no words produce a row with a null word and 0 occurrences, so no key is dropped.
    """
    bucket = pmod(xxhash64(key), lit(KEY_BUCKETS))
    unskewed_bytes, skewed_bytes, skewed_buckets = _measure_bucket_skew(
        rows, bucket, text
    )
    if unskewed_bytes + skewed_bytes <= MAX_UNDEALT_BYTES:
        return _count_words(rows, key, text, order, stop_words)

    def repartition_and_count(
        condition: Column, size_bytes: int, *partition_cols: str
    ) -> DataFrame:
        partitioned_df = rows.filter(condition).repartition(
            max(1, math.ceil(size_bytes / TASK_TEXT_BYTES)), *partition_cols
        )
        return _count_words(partitioned_df, key, text, order, stop_words)

    # Each unskewed key lands in a single partition, so its counts need no second shuffle.
    is_skewed = bucket.isin(skewed_buckets)
    unskewed_counts_df = repartition_and_count(~is_skewed, unskewed_bytes, key)
    return unskewed_counts_df.unionByName(
        repartition_and_count(is_skewed, skewed_bytes, key, order)
    )


def running_word_counts(
    rows: DataFrame, key: str, text: str, order: str, tasks: int | None = None
) -> DataFrame:
    """Count words like ``count_words_by_key``, storing each key's total under the empty string.

    A stream needs this total because it only sees the counts updated by a micro-batch and cannot
    sum the rest. For large batches, set ``tasks`` to a partition count that suits their size.
    """
    if tasks:
        rows = rows.repartition(tasks, key, floor(col(order) / RUN_LENGTH))
    tokenised_df = rows.select(
        key, _text_start_offset(order), words(col(text)).alias("_words")
    )
    exploded_df = tokenised_df.select(
        key,
        "_start",
        F.size("_words").alias("_size"),
        concat("_words", lit([""])).alias("_entries"),
    ).select(
        key, "_start", "_size", posexplode_outer("_entries").alias("_position", "word")
    )
    weight = when(col("word") == "", col("_size")).otherwise(1)
    return exploded_df.groupBy(key, "word").agg(
        F.sum(weight).alias("occurrences"), _first_seen()
    )


def favourite_words(counts_df: DataFrame, key: str) -> DataFrame:
    """Return each key's most frequent word from the output of ``count_words_by_key``.

    Ties are broken by ``first_seen``. The result has ``key``, ``word`` (null if the key has no
    words), ``occurrences`` and ``total_words``.
    """
    top_word = F.min(
        struct((-col("occurrences")).alias("rarity"), "first_seen", "word")
    )
    return counts_df.groupBy(key).agg(
        top_word["word"].alias("word"),
        F.max("occurrences").alias("occurrences"),
        F.sum("occurrences").alias("total_words"),
    )


def rank_top_words(counts_df: DataFrame, key: str, count: int) -> DataFrame:
    """Rank each key's ``count`` most frequent words; a key with no words gets one null-word row.

    Spark also applies the rank limit before the shuffle, so each task sends at most ``count`` rows
    per key.
    """
    frequency_window = Window.partitionBy(key).orderBy(
        desc("occurrences"), "first_seen"
    )
    return (
        counts_df.withColumn("word_rank", row_number().over(frequency_window))
        .filter(col("word_rank") <= count)
        .filter(col("word").isNotNull() | (col("word_rank") == 1))
        .select(key, "word_rank", "word", "occurrences")
    )


def _measure_bucket_skew(rows: DataFrame, bucket: Column, text: str) -> Row:
    """Return unskewed bytes, skewed bytes and the skewed buckets (those too large for one task)."""
    sizes_df = rows.groupBy(bucket.alias("bucket")).agg(
        F.sum(octet_length(text)).alias("size")
    )
    size = col("size")
    is_skewed = col("size") > TASK_TEXT_BYTES
    totals = [
        coalesce(F.sum(when(condition, size)), lit(0))
        for condition in (~is_skewed, is_skewed)
    ]
    return sizes_df.agg(*totals, collect_list(when(is_skewed, col("bucket")))).first()


def _count_words(
    rows: DataFrame, key: str, text: str, order: str, stop_words: Sequence[str]
) -> DataFrame:
    exploded_df = rows.select(key, text, _text_start_offset(order)).select(
        key, "_start", posexplode_outer(words(col(text))).alias("_position", "word")
    )
    masked_df = exploded_df.withColumn(
        "word", when(~is_in_ignore_case(col("word"), stop_words), col("word"))
    )
    return masked_df.groupBy(key, "word").agg(
        F.count("word").alias("occurrences"), _first_seen()
    )


def _text_start_offset(order: str) -> Column:
    """Return a text's base offset for word positions; a struct would force a sort aggregation."""
    return (col(order).cast("decimal(19,0)") * MAX_WORDS_PER_TEXT).alias("_start")


def _first_seen() -> Column:
    return F.min(col("_start") + col("_position")).alias("first_seen")

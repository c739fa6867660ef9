"""Size-limited samples of labelled texts for training the corpus classifiers.

A sample has at most ``max_rows`` untruncated texts and ``max_bytes`` bytes. Texts larger than a
sixteenth of ``max_bytes`` are excluded. Sampling is hash-based, so it does not depend on row order
or partitioning.
"""

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tallyfold.llm.frames import column, text_or_empty
from tallyfold.llm.texts import Texts
from tallyfold.small_tables import collect_at_most, create_literal_table

MAX_CLASSES = 10_000
MAX_TEXT_FRACTION = 1 / 16


@dataclass(frozen=True)
class LabelledSample:
    """Distinct labelled texts, deterministically shuffled, with the source table's label counts."""

    texts: Texts
    labels: np.ndarray
    totals: dict[Any, int]


def is_held_out(id_col: str) -> Column:
    """Flag the roughly 20% of ids in the evaluation holdout. Null ids are never held out."""
    return (crc32(column(id_col).cast("string")) % 5).eqNullSafe(0)


def sample_by_column(
    docs: DataFrame, text_col: str, label_col: str, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Return a roughly class-balanced sample, stratified by the non-null values of a column."""
    labelled_df = docs.select(
        text_or_empty(text_col).alias("text"), column(label_col).alias("label")
    )
    sampled_df, label_counts = _downsample_frequent_labels(
        labelled_df, "text", max_rows
    )
    return _collect_sample(sampled_df, label_counts, max_rows, max_bytes)


def sample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> LabelledSample:
    """Return a roughly class-balanced sample using the 0/1 labels in a separate table.

    Up to ``max_rows`` ids are sampled first and broadcast to avoid shuffling the corpus.
    """
    labels_df = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    sampled_df, label_counts = _downsample_frequent_labels(
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)"), "id", max_rows
    )
    sampled_ids_df = (
        sampled_df.distinct()
        .orderBy(xxhash64("label", "id"), "id", "label")
        .limit(max_rows)
    )
    texts_df = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return _collect_sample(
        texts_df.join(broadcast(sampled_ids_df), "id"),
        label_counts,
        max_rows,
        max_bytes,
    )


def _downsample_frequent_labels(
    df: DataFrame, key_col: str, max_rows: int
) -> tuple[DataFrame, dict[Any, int]]:
    """Downsample frequent labels by a hash of ``key_col``, leaving about ``max_rows`` rows."""
    counts_df = df.filter("label IS NOT NULL").groupBy("label").count()
    label_counts = dict(collect_at_most(counts_df, MAX_CLASSES, "distinct labels"))
    fractions, remaining_rows = [], max_rows
    for label, count in sorted(label_counts.items(), key=lambda item: item[::-1]):
        quota = min(count, remaining_rows / (len(label_counts) - len(fractions)))
        fractions.append((label, quota / count))
        remaining_rows -= quota
    schema = f"label {dict(df.dtypes)['label']}, share double"
    fractions_df = broadcast(create_literal_table(df.sparkSession, fractions, schema))
    uniform_hash = shiftrightunsigned(xxhash64(key_col), 11) / 2.0**53
    return (
        df.join(fractions_df, "label")
        .filter(uniform_hash < col("share"))
        .drop("share"),
        label_counts,
    )


def _collect_sample(
    df: DataFrame, label_counts: dict[Any, int], max_rows: int, max_bytes: int
) -> LabelledSample:
    text_bytes = octet_length("text")
    sort_cols = [xxhash64("label", "text").alias("draw"), "label", "text"]
    distinct_df = (
        df.filter(text_bytes <= max_bytes * MAX_TEXT_FRACTION)
        .select(*sort_cols)
        .distinct()
    )
    limited_df = distinct_df.orderBy(*distinct_df.columns).limit(max_rows)
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy(lit(0)).orderBy(*distinct_df.columns)
    )
    sample_df = limited_df.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= max_bytes
    )
    table = (
        sample_df.select("draw", "label", col("text").cast("binary"))
        .toArrow()
        .sort_by("draw")
    )
    labels = np.array(table["label"].to_pylist())
    return LabelledSample(
        Texts.of(table["text"].combine_chunks()), labels, label_counts
    )

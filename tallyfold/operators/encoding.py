"""Feature encoding: integer category codes, one-hot vectors and standardisation.

A vocabulary is a DataFrame built for all its columns in one scan. Codes are assigned after
deduplicating the categories, so frequent categories do not cause skew.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    stddev_pop,
    try_divide,
    when,
)

from tallyfold.functions.values import category_index, quoted, total
from tallyfold.operators.ordering import with_sorted_row_index
from tallyfold.small_tables import collect_at_most

UNKNOWN_CODE = -1
# A dense vector with more categories than this is usually a mistake, such as an id column.
MAX_ONE_HOT_CATEGORIES = 10_000
# A model is saved as a single row, which cannot hold more categories than this.
MAX_SAVED_CATEGORIES = 50_000_000
MAX_BROADCAST_BYTES = 16 << 20
# Per-category overhead in a broadcast hash table, excluding the string itself.
ENTRY_BYTES = 64

Categories = Mapping[str, Sequence[str | None]]


class ScalingStats(NamedTuple):
    """Row count, and each feature's mean and inverse standard deviation (0 if it is constant)."""

    rows: int
    means: np.ndarray
    scales: np.ndarray

    def apply(self, features: Column) -> Column:
        """Standardise an array of features."""
        feature_stats = enumerate(
            zip(self.means.tolist(), self.scales.tolist(), strict=True)
        )
        return array(
            *[
                (features[index] - mean) * scale
                for index, (mean, scale) in feature_stats
            ]
        )


def unpivot_categories(
    rows: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``category``, keeping ``id_cols``."""
    string_df = rows.select(*id_cols, *[col(name).cast("string") for name in columns])
    return string_df.unpivot(list(id_cols), list(columns), "column_name", "category")


def build_sorted_vocabulary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each column's distinct non-null values a 0-based ``code`` in code point order."""
    categories_df = unpivot_categories(rows, columns).dropna().distinct()
    return _assign_sorted_codes(categories_df, "column_name")


def build_first_seen_vocabulary(
    rows: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Assign each column's values, including null, a ``code`` in order of first appearance."""
    grouped = unpivot_categories(rows, columns, order_col).groupBy(
        "column_name", "category"
    )
    row_number = F.row_number().over(
        Window.partitionBy("column_name").orderBy(order_col)
    )
    return (
        grouped.agg(F.min(order_col).alias(order_col))
        .withColumn("code", row_number - 1)
        .drop(order_col)
    )


def with_category_codes(
    rows: DataFrame,
    vocabulary_df: DataFrame,
    columns: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``<column>_code`` for each column; a null or unknown value gets -1.

    Each column's lookup table is sized separately and broadcast if it is small enough, so one
    high-cardinality column never forces a shuffle on a skewed, low-cardinality one.
    """
    size_bytes = F.sum(octet_length("category") + ENTRY_BYTES)
    lookup_sizes = (
        vocabulary_df.groupBy()
        .pivot("column_name", list(columns))
        .agg(size_bytes)
        .first()
    )
    for name in columns:
        lookup_df = vocabulary_df.filter(col("column_name") == name).select(
            col("category").alias(name), col("code").alias(f"{name}_code")
        )
        if (lookup_sizes[name] or 0) <= max_broadcast_bytes:
            lookup_df = broadcast(lookup_df)
        rows = rows.join(lookup_df, name, "left").select(*rows.columns, f"{name}_code")
    return rows.fillna(UNKNOWN_CODE, [f"{name}_code" for name in columns])


def collect_categories(
    vocabulary_df: DataFrame,
    columns: Sequence[str],
    max_categories: int = MAX_SAVED_CATEGORIES,
) -> Categories:
    """Collect a model's vocabulary to the driver as each column's values in code order."""
    entries = collect_at_most(vocabulary_df, max_categories, "categories in a model")
    entries.sort(key=lambda entry: entry.code)
    return {
        name: [e.category for e in entries if e.column_name == name] for name in columns
    }


def assemble_encoded_features(columns: Sequence[str], categories: Categories) -> Column:
    """Assemble columns into an array of doubles, replacing categorical values with their codes."""
    features = [
        category_index(col(name), categories[name]) if name in categories else col(name)
        for name in columns
    ]
    return array(*[feature.cast("double") for feature in features])


def with_one_hot(
    rows: DataFrame, categories: Categories, numeric: Sequence[str]
) -> DataFrame:
    """Add ``features``: a one-hot vector per categorical column, followed by the numeric columns.

    Null is treated as a regular category. An unseen value is encoded as all zeros, and
    ``unseen_columns`` counts the columns with such a value.
    """
    code_cols = {
        f"_code_{name}": _encode_nullable_category(name, categories[name])
        for name in categories
    }
    indicator_exprs = [
        f"double({quoted(column)} = {code})"
        for column, known_categories in zip(code_cols, categories.values(), strict=True)
        for code in range(len(known_categories))
    ]
    numeric_exprs = [f"nanvl({quoted(name)}, null)" for name in numeric]
    unseen_count = total(
        [(col(column) == UNKNOWN_CODE).cast("int") for column in code_cols]
    )
    return rows.withColumns(code_cols).select(
        *rows.columns,
        expr(f"array({', '.join(indicator_exprs + numeric_exprs)})").alias("features"),
        unseen_count.alias("unseen_columns"),
    )


def compare_vocabularies(
    train_df: DataFrame, eval_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each category's row count and independently assigned code across two datasets."""
    splits = [(train_df, True), (eval_df, False)]
    long_dfs = [
        unpivot_categories(df, columns).withColumn("in_train", lit(flag))
        for df, flag in splits
    ]
    counts_df = (
        long_dfs[0].union(long_dfs[1]).dropna().groupBy(long_dfs[0].columns).count()
    )

    def get_split_value(name: str, in_train: bool, default: int) -> Column:
        return F.max(when(col("in_train") == in_train, col(name)).otherwise(default))

    comparison_df = (
        _assign_sorted_codes(counts_df, "column_name", "in_train")
        .groupBy("column_name", "category")
        .agg(
            get_split_value("count", True, 0).alias("train_rows"),
            get_split_value("count", False, 0).alias("eval_rows"),
            get_split_value("code", True, UNKNOWN_CODE).alias("train_code"),
            get_split_value("code", False, UNKNOWN_CODE).alias("eval_code"),
        )
    )
    return comparison_df.withColumn(
        "codes_agree", col("train_code") == col("eval_code")
    )


def fit_scaling(rows: DataFrame, features_col: str, num_features: int) -> ScalingStats:
    """Compute the mean and inverse population standard deviation of each feature in an array."""
    features = [col(features_col)[index] for index in range(num_features)]
    scales = [
        when(F.min(x) < F.max(x), try_divide(lit(1), stddev_pop(x))) for x in features
    ]
    row_count, *stats = rows.agg(
        count("*"), array(*map(avg, features)), array(*scales)
    ).first()
    return ScalingStats(row_count, *np.nan_to_num(np.array(stats, float)))


def _assign_sorted_codes(categories_df: DataFrame, *group_cols: str) -> DataFrame:
    indexed_df = with_sorted_row_index(categories_df, "code", ["category"], group_cols)
    return indexed_df.withColumn("code", col("code").cast("int"))


def _encode_nullable_category(
    name: str, known_categories: Sequence[str | None]
) -> Column:
    null_code = (
        known_categories.index(None) if None in known_categories else UNKNOWN_CODE
    )
    value = col(name).cast("string")
    return when(value.isNull(), null_code).otherwise(
        category_index(value, known_categories)
    )

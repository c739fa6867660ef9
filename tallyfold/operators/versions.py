"""Deduplication, upserts and change detection for tables of versioned rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, xxhash64


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, plus any extra aggregates.

    Using an aggregation reduces duplicates before the shuffle and also works on streams.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), version_col).alias("_latest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return latest_df.select(*keys, "_latest.*", *aggregates).select(
        *df.columns, *aggregates
    )


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace target rows that have a matching update, and insert updates with new keys."""
    unchanged_df = target_df.join(updates_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(updates_df).select(*target_df.columns)


def filter_newer_than_stored(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep incoming rows whose key is new, or whose stored version is null or lower."""
    versions_df = stored_df.filter(col(version_col).isNotNull()).select(
        *keys, col(version_col).alias("_stored")
    )
    joined_df = incoming_df.join(versions_df, list(keys), "left")
    is_newer = col("_stored").isNull() | (col("_stored") < col(version_col))
    return joined_df.filter(is_newer).select(*incoming_df.columns)


def content_fingerprint(df: DataFrame) -> str:
    """Return the row count and a content hash that is independent of row order and file layout."""
    row_hash = xxhash64(*df.columns).cast("decimal(38, 0)")
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"

"""Grouped summaries. All of them use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    desc,
    grouping_id,
    lit,
    min_by,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallyfold.session import get_shuffle_partitions

# Several salts per shuffle partition spread a hot key evenly across the partitions.
SALTS_PER_PARTITION = 4


def aggregate_grouping_sets(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], **aggregates: Column
) -> DataFrame:
    """Aggregate over several grouping sets in one scan and one shuffle.

    ``levels`` maps each level name to its grouping keys. The result has ``level``, every key (null
    where the level does not use it) and the aggregates.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )
    level_name = lit(None)
    for name, level_keys in levels.items():
        grouping_mask = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )
        level_name = when(grouping_id() == grouping_mask, name).otherwise(level_name)
    grouped = rows.groupingSets(
        [list(level_keys) for level_keys in levels.values()], *keys
    )
    return grouped.agg(
        level_name.alias("level"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    ).select("level", *keys, *aggregates)


def first_non_null(column: str, order_col: str) -> Column:
    """Return an aggregate for a group's first non-null value, ordered by ``order_col``."""
    return min_by(column, when(col(column).isNotNull(), col(order_col)))


def rank_top_rows(rows: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with a 1-based ``rank``."""
    top_df = rows.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def rank_top_values(
    rows: DataFrame, value_col: str, order_col: str, limit: int
) -> DataFrame:
    """Rank a column's most frequent non-null values, breaking ties by first appearance.

    The result has ``rank``, the value, ``row_count`` and ``first_seen`` (minimum ``order_col``).
    """
    counts_df = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(count("*").alias("row_count"), F.min(order_col).alias("first_seen"))
    )
    return rank_top_rows(counts_df, [desc("row_count"), asc("first_seen")], limit)


def with_group_flags(
    rows: DataFrame, key_col: str, salt_by: str, **conditions: Column
) -> DataFrame:
    """Add a flag per condition that is true if any row with the same non-null key meets it.

    A window or a plain join on the key would send a hot key to a single task. Instead, rows are
    salted with a hash of ``salt_by``, and the window sees only one aggregate per key and salt.
    ``rows`` is scanned twice.
    """
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    partial_flags_df = salted_df.groupBy(key_col, "_salt").agg(
        *[bool_or(condition).alias(name) for name, condition in conditions.items()]
    )
    key_window = Window.partitionBy(key_col)
    flags_df = partial_flags_df.withColumns(
        {name: bool_or(name).over(key_window) for name in conditions}
    )
    return salted_df.join(flags_df, [key_col, "_salt"]).select(
        *rows.columns, *conditions
    )

"""Order-dependent operators. DataFrames are unordered, so each takes explicit ordering columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from tallyfold.session import checkpoint_dataframe

# A range of 2**18 positions holds at most that many rows, since positions are unique.
POSITION_RANGE_BITS = 18


def with_row_index(
    df: DataFrame,
    index_col: str,
    order_cols: Sequence[str],
    *,
    ranges: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row index within each group, without shuffling a whole group to one task.

    The ``ranges`` columns split a group into contiguous ranges of its sort order. Rows are numbered
    within their range and offset by the total size of the preceding ranges. The ``groups`` and
    ``ranges`` columns must not contain nulls.
    """
    partition_cols = [*groups, *ranges]
    cumulative_window = Window.partitionBy(*groups).orderBy(*ranges)
    offsets_df = (
        df.groupBy(*partition_cols)
        .agg(count("*").alias("_size"))
        .select(
            *partition_cols,
            (F.sum("_size").over(cumulative_window) - col("_size")).alias("_offset"),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    row_index = col("_offset") + local_row_number - 1
    return (
        df.join(offsets_df, partition_cols)
        .withColumn(index_col, row_index)
        .drop("_offset")
    )


def with_sorted_row_index(
    df: DataFrame, index_col: str, order_cols: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Index rows like ``with_row_index``, for sort keys with no predefined ranges, such as strings.

    Range partitioning samples its boundaries, so a checkpoint keeps them stable across both scans.
    """
    partitioned_df = df.repartitionByRange(*groups, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    indexed_df = with_row_index(
        checkpoint_dataframe(partitioned_df),
        index_col,
        order_cols,
        ranges=["_range"],
        groups=groups,
    )
    return indexed_df.select(*df.columns, index_col)


def concat_in_order(
    df: DataFrame, key_col: str, text_col: str, order_col: str, chunk_size: int
) -> DataFrame:
    """Concatenate each key's texts with single spaces, ordered by a unique integer column.

    A key's text can exceed the size limit of a single value, so it is split into chunks of
    ``chunk_size`` rows. The result has ``key_col``, a 1-based ``piece_no``, ``row_count`` and
    ``text_col``.
    """
    if chunk_size < 1:
        raise ValueError("a piece must hold at least one row")
    bucketed_df = df.select(
        key_col,
        order_col,
        text_col,
        shiftright(order_col, POSITION_RANGE_BITS).alias("_range"),
    ).dropna()
    indexed_df = with_row_index(
        bucketed_df, "_position", [order_col], ranges=["_range"], groups=[key_col]
    )
    chunk_no = (expr(f"_position div {chunk_size}") + 1).cast("int")
    sorted_texts = sort_array(collect_list(struct(order_col, text_col)))[text_col]
    return indexed_df.groupBy(key_col, chunk_no.alias("piece_no")).agg(
        count("*").alias("row_count"), array_join(sorted_texts, " ").alias(text_col)
    )


def take_first_rows(df: DataFrame, order_col: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_col``; each task emits at most that many."""
    return df.orderBy(order_col).limit(limit)


def drop_last_per_group(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Drop the last row of each group. ``df`` is scanned twice.

    The join key includes ``order_col``, so a large group does not skew the anti join.
    """
    last_rows_df = df.groupBy(group_col).agg(F.max(order_col).alias(order_col))
    return df.join(last_rows_df, [group_col, order_col], "left_anti").select(
        *df.columns
    )

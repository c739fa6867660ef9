"""Approximate aggregations using mergeable sketches, which shuffle bounded summaries, not values.

Sketches are merged in two stages, first within a bucket of input partitions and then across
buckets, so that no single task has to merge a sketch from every input partition.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tallyfold.operators.grouping import aggregate_grouping_sets, rank_top_rows
from tallyfold.small_tables import create_literal_table

MERGE_BUCKETS = 64

# A theta sketch with 2**14 entries is exact up to that many values, with 0.8% error above that.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch tracking m items has a count error below 4/m of the total row count.
FREQUENT_ITEMS_ERROR = 4


def approximate_distinct(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], **distinct_cols: str
) -> DataFrame:
    """Estimate distinct non-null counts for several grouping sets in a single scan.

    Rows are sketched once at the finest granularity, then the sketches are unioned for each set.
    The result has ``level``, the keys, the exact ``row_count`` and one estimate per keyword
    argument. Estimates depend only on the set of values, not on their order or on duplicates.
    """
    keys = list(
        dict.fromkeys(
            key for grouping_set in grouping_sets.values() for key in grouping_set
        )
    )
    sketches_df = (
        df.withColumn("_lane", _lane())
        .groupBy(*keys, "_lane")
        .agg(
            count("*").alias("row_count"),
            *[
                _distinct_sketch(column).alias(name)
                for name, column in distinct_cols.items()
            ],
        )
    )
    estimates = {
        name: theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS))
        for name in distinct_cols
    }
    return aggregate_grouping_sets(
        sketches_df, grouping_sets, row_count=F.sum("row_count"), **estimates
    )


def approximate_top_values(
    df: DataFrame, value_col: str, k: int, count_error: float
) -> DataFrame:
    """Rank the ``k`` most frequent strings, with counts within ``count_error`` times the total.

    The result has ``rank``, the value column, ``occurrences`` and the exact ``total``. Falls back
    to exact counts if fewer than ``k`` values exceed the sketch's error bound.
    """
    if not 0 < count_error < 1:
        raise ValueError("the count error must lie between 0 and 1")
    max_tracked = max(k, math.ceil(FREQUENT_ITEMS_ERROR / count_error))
    items_df = df.select(col(value_col).alias("item")).dropna()
    sketches_df = (
        items_df.withColumn("_lane", _lane())
        .groupBy("_lane")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    estimate = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    # Group by a constant so that an empty input, which has no sketch to combine, yields no row.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        estimate.alias("top"), F.sum("total").alias("total")
    )
    _, top_items, total = merged_df.first() or (None, [], 0)

    if len(top_items) < k:
        counts_df = items_df.groupBy("item").count()
    else:
        counts_df = create_literal_table(
            df.sparkSession, top_items, "item string, count bigint"
        )
    return rank_top_rows(counts_df, [desc("count"), asc("item")], k).select(
        "rank",
        col("item").alias(value_col),
        col("count").alias("occurrences"),
        lit(total).cast("bigint").alias("total"),
    )


def _lane() -> Column:
    return spark_partition_id() % MERGE_BUCKETS


def _distinct_sketch(column: str) -> Column:
    """Build a theta sketch of hashed values, since the sketch would ignore raw empty strings."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return theta_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

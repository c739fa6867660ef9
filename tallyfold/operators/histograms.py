"""Compute density histograms. Each operator builds many histograms at once.

Input is in long format: key columns identify the histogram, and ``value`` holds the observation.
Bins are equal-width and half-open, except that the last one includes the upper bound.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallyfold.operators.statistics import known_values, per_variable

# Keeps a value that lies on a bin's lower edge in that bin despite floating-point error.
EDGE_TOLERANCE = 1e-9


def compute_fixed_range_histograms(
    values_df: DataFrame, keys_df: DataFrame, lo: float, hi: float, bins: int
) -> DataFrame:
    """Compute a histogram of the values between ``lo`` and ``hi`` for each row of ``keys_df``.

    The result has the keys, ``bin``, ``bin_start``, ``row_count`` and ``density``. A key with no
    values in range gets empty bins and a null density.
    """
    if bins < 1 or hi <= lo:
        raise ValueError(
            "a histogram needs at least one bin and a range of positive width"
        )
    keys = keys_df.columns
    bin_width = (hi - lo) / bins
    in_range_df = values_df.filter(col("value").between(lo, hi))
    counts_df = _counts_by_bin(in_range_df, keys, (col("value") - lo) / bin_width, bins)
    histograms_df = _expand_bins(
        keys_df.join(counts_df, keys, "left"), keys, lit(bin_width), bins
    )
    bin_start = (col("bin") * bin_width + lo).alias("bin_start")
    return histograms_df.select(*keys, "bin", bin_start, "row_count", "density")


def compute_auto_range_histograms(
    values_df: DataFrame, variable_cols: Sequence[str], cohort_col: str, bins: int
) -> DataFrame:
    """Bin each variable from its minimum to its maximum, with one histogram per cohort.

    A variable's cohorts share bin edges, and each histogram integrates to 1. A constant variable
    uses the range of its value plus or minus 0.5. The result has ``variable_cols``, ``cohort_col``,
    ``bin``, ``lo``, ``hi``, ``row_count`` and ``density``. ``values_df`` is scanned twice.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    valid_df = known_values(values_df)
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = per_variable(
        valid_df,
        variable_cols,
        lo=F.min("value") - padding,
        hi=F.max("value") + padding,
    )
    span = col("hi") - col("lo")
    bin_position = try_divide(bins * (col("value") - col("lo")), span) + EDGE_TOLERANCE
    keys = [*variable_cols, cohort_col, "lo", "hi"]
    counts_df = _counts_by_bin(
        valid_df.join(broadcast(ranges_df), list(variable_cols)),
        keys,
        bin_position,
        bins,
    )
    histograms_df = _expand_bins(counts_df, keys, span / bins, bins)
    return histograms_df.select(
        *variable_cols, cohort_col, "bin", "lo", "hi", "row_count", "density"
    )


def _counts_by_bin(
    values_df: DataFrame, keys: Sequence[str], bin_position: Column, bins: int
) -> DataFrame:
    """Aggregate each histogram into one row with a map of non-empty bin counts and their total."""
    bin_index = least(floor(bin_position), lit(bins - 1)).cast("int")
    bin_counts_df = values_df.groupBy(*keys, bin_index.alias("bin")).count()
    return bin_counts_df.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("_filled"),
        F.sum("count").alias("_total"),
    )


def _expand_bins(
    counts_df: DataFrame, keys: Sequence[str], bin_width: Column, bins: int
) -> DataFrame:
    row_count = coalesce(try_element_at("_filled", col("bin")), lit(0))
    density = try_divide(row_count / col("_total"), bin_width)
    all_bins_df = counts_df.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins_df.select(
        *keys, "bin", row_count.alias("row_count"), density.alias("density")
    )

"""Retail spend aggregations at five grouping levels, and the chart datasets derived from them.

Chart datasets are built from the summaries, so a job that needs all of them scans the lines once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    percentile,
    row_number,
    stddev_samp,
    when,
)

from tallyfold.catalog import job
from tallyfold.functions.months import month_index
from tallyfold.operators.grouping import aggregate_grouping_sets
from tallyfold.operators.histograms import compute_fixed_range_histograms
from tallyfold.operators.sketches import approximate_distinct
from tallyfold.operators.statistics import QUARTILES, quartile_columns
from tallyfold.plans.retail.lines import read_clean_lines
from tallyfold.small_tables import create_literal_table
from tallyfold.sources.output import JobOutput
from tallyfold.sources.tables import Inputs

LEVELS = {
    "invoice": ("invoice",),
    "customer": ("customer_id",),
    "country": ("country",),
    "month": ("month",),
    "country_month": ("country", "month"),
}
SPEND_METRICS = ("mean_price", "sum_price", "mean_value", "sum_value")

HISTOGRAM_LEVELS = ("invoice", "customer")
HISTOGRAM_BINS = 50
HISTOGRAM_END = 150.0
# Round before binning so that floating-point error in a sum cannot move it across a bin edge.
HISTOGRAM_DECIMALS = 6

# Bubble area per unit of each metric.
BUBBLE_SCALES = {"line_count": 0.04, "sum_value": 0.0011, "mean_value": 0.0011}


def spend_by_country_month(lines_df: DataFrame) -> DataFrame:
    """Aggregate clean lines into line count, total value and mean value by country and month."""
    return lines_df.groupBy("country", "month").agg(
        count("*").alias("line_count"),
        F.sum("value_m").alias("sum_value"),
        avg("value_m").alias("mean_value"),
    )


def summarise_spend(lines_df: DataFrame, *levels: str) -> DataFrame:
    """Aggregate price and value of clean lines at the given grouping levels (all by default).

    ``key_1`` is the group's invoice, customer, country or month; ``key_2`` is the month at the
    ``country_month`` level, and empty otherwise. Means are per line, not weighted by quantity.
    """
    summary_df = aggregate_grouping_sets(
        lines_df,
        {level: LEVELS[level] for level in levels or LEVELS},
        line_count=count("*"),
        sum_price=F.sum("price"),
        sum_value=F.sum("value_m"),
    )
    keys = [
        k
        for k in ("invoice", "customer_id", "country", "month")
        if k in summary_df.columns
    ]
    month = col("month") if "month" in keys else lit("")
    return summary_df.select(
        "level",
        coalesce(*[col(key).cast("string") for key in keys]).alias("key_1"),
        when(col("level") == "country_month", month).otherwise("").alias("key_2"),
        "line_count",
        "sum_price",
        (col("sum_price") / col("line_count")).alias("mean_price"),
        "sum_value",
        (col("sum_value") / col("line_count")).alias("mean_value"),
    )


def summarise_customer_activity(summary_df: DataFrame) -> DataFrame:
    """Compute summary statistics of lines per customer from ``summarise_spend`` output.

    The exact percentile is memory-safe here: n lines yield at most sqrt(2n) distinct counts.
    """
    return summary_df.filter(col("level") == "customer").agg(
        count("*").alias("customers"),
        avg("line_count").alias("mean_lines"),
        stddev_samp("line_count").alias("std_lines"),
        F.min("line_count").alias("min_lines"),
        *quartile_columns(percentile("line_count", list(QUARTILES.values()))),
        F.max("line_count").alias("max_lines"),
    )


def compute_spend_histograms(
    summary_df: DataFrame, bins: int = HISTOGRAM_BINS, end: float = HISTOGRAM_END
) -> DataFrame:
    """Bin each invoice and customer spend metric from ``summarise_spend`` over 0 to ``end``."""
    groups_df = create_literal_table(
        summary_df.sparkSession,
        [(level, metric) for level in HISTOGRAM_LEVELS for metric in SPEND_METRICS],
        "level string, metric string",
    )
    values_df = (
        summary_df.filter(col("level").isin(*HISTOGRAM_LEVELS))
        .unpivot("level", list(SPEND_METRICS), "metric", "value")
        .withColumn("value", F.round("value", HISTOGRAM_DECIMALS))
    )
    histograms_df = compute_fixed_range_histograms(values_df, groups_df, 0.0, end, bins)
    return histograms_df.withColumnRenamed("row_count", "group_count")


def build_bar_series(summary_df: DataFrame) -> DataFrame:
    """Build one bar series per metric from the country and month rows of ``summarise_spend``.

    Countries sort by name. Months sort chronologically, with unparseable values last. The window
    processes only one row per bar, regardless of the number of input lines.
    """
    is_month = col("level") == "month"
    month_sort_key = when(is_month, month_index(col("key_1")))
    window = Window.partitionBy("level").orderBy(
        month_sort_key.asc_nulls_last(), "key_1"
    )
    bars_df = (
        summary_df.filter(col("level").isin("country", "month"))
        .withColumn("bar_no", row_number().over(window))
        .unpivot(
            ["level", "key_1", "bar_no"],
            [*SPEND_METRICS, "line_count"],
            "metric",
            "height",
        )
    )
    return bars_df.filter(~is_month | (col("metric") == "line_count")).select(
        col("level").alias("axis"),
        "metric",
        col("key_1").alias("category"),
        "bar_no",
        "height",
    )


def build_bubble_grid(summary_df: DataFrame) -> DataFrame:
    """Build one bubble chart row per country, month and metric from ``summarise_spend`` output."""
    scale_map = map_from_arrays(
        lit(list(BUBBLE_SCALES)), lit(list(BUBBLE_SCALES.values()))
    )
    cells_df = summary_df.filter(col("level") == "country_month").unpivot(
        ["key_1", "key_2"], list(BUBBLE_SCALES), "metric", "cell_value"
    )
    return cells_df.select(
        "metric",
        col("key_1").alias("country"),
        col("key_2").alias("month"),
        "cell_value",
        (col("cell_value") * scale_map[col("metric")]).alias("bubble_size"),
    )


@job
def country_month_spend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute total and mean gross spend by country and month. Refunds count as positive spend."""
    return spend_by_country_month(read_clean_lines(spark, inputs))


@job
def retail_report(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Summarise spend by invoice, customer, country, month, and country and month.

    The output is partitioned by level, so that each level can be read independently.
    """
    summary_df = summarise_spend(read_clean_lines(spark, inputs))
    return JobOutput(spark, output, "retail_report").table(
        "retail_report", summary_df, ["level"]
    )


@job
def customer_activity_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise lines per customer: mean, standard deviation, min, max and exact quartiles."""
    return summarise_customer_activity(
        summarise_spend(read_clean_lines(spark, inputs), "customer")
    )


@job
def retail_spend_histograms(
    spark: SparkSession,
    inputs: Inputs,
    *,
    bins: int = HISTOGRAM_BINS,
    end: float = HISTOGRAM_END
) -> DataFrame:
    """Compute the density histograms of mean and total price and value per invoice and customer."""
    summary_df = summarise_spend(read_clean_lines(spark, inputs), *HISTOGRAM_LEVELS)
    return compute_spend_histograms(summary_df, bins, end)


@job
def retail_bar_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute ordered bar chart series for spend per country and line count per month."""
    return build_bar_series(
        summarise_spend(read_clean_lines(spark, inputs), "country", "month")
    )


@job
def retail_bubble_grid(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute bubble chart data for line count, total and mean value by country and month."""
    return build_bubble_grid(
        summarise_spend(read_clean_lines(spark, inputs), "country_month")
    )


@job
def country_distinct_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the line count and exact distinct invoice and customer counts per country.

    Spark deduplicates on (country, value) first, so a skewed country is spread across all tasks.
    """
    return (
        read_clean_lines(spark, inputs)
        .groupBy("country")
        .agg(
            count("*").alias("line_count"),
            count_distinct("invoice").alias("invoices"),
            count_distinct("customer_id").alias("customers"),
        )
    )


@job
def approx_distinct_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct customers and invoices by country and month, by either, and overall."""
    levels = {name: LEVELS[name] for name in ("country_month", "country", "month")} | {
        "all": ()
    }
    estimates_df = approximate_distinct(
        read_clean_lines(spark, inputs),
        levels,
        customers="customer_id",
        invoices="invoice",
    )
    return estimates_df.select(
        "level",
        _null_to_empty("country"),
        _null_to_empty("month"),
        col("row_count").alias("line_count"),
        "customers",
        "invoices",
    )


def _null_to_empty(col_name: str) -> Column:
    return coalesce(col_name, lit("")).alias(col_name)

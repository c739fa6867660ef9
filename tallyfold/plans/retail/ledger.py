"""Update stored lines and summaries when later exports correct, add or duplicate lines.

Lines are keyed by ``line_no``. The version with the highest ``export_no`` replaces the entire row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfold.catalog import job
from tallyfold.operators.versions import (
    latest_per_key,
    filter_newer_than_stored,
    upsert_rows,
)
from tallyfold.plans.retail.lines import clean_lines
from tallyfold.plans.retail.spend import spend_by_country_month
from tallyfold.sources.keyed_table import KeyedTable
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import RETAIL_LINES, RETAIL_RESENDS
from tallyfold.sources.tables import Inputs, read_table

LINE_KEY = ["line_no"]
SUMMARY_KEY = ["country", "month"]
SUMMARY_SCHEMA = "country string, month string, line_count bigint, sum_value double"

# Relative tolerance for floating-point differences caused by summation order.
SUM_TOLERANCE = 1e-12


def open_lines_table(spark: SparkSession, output: str | None) -> KeyedTable:
    """Open the lines table in the ``retail_lines_upsert`` output directory."""
    table_path = JobOutput(spark, output, "retail_lines_upsert").path("lines")
    return KeyedTable(spark, table_path, RETAIL_RESENDS.ddl, LINE_KEY)


def open_summary_table(spark: SparkSession, output: str | None) -> KeyedTable:
    """Open the summary table in the ``country_month_refresh`` output directory."""
    table_path = JobOutput(spark, output, "country_month_refresh").path(
        "country_month_summary"
    )
    return KeyedTable(
        spark, table_path, SUMMARY_SCHEMA, SUMMARY_KEY, removed_when="line_count = 0"
    )


@job
def retail_lines_upsert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert later exports into the stored lines and return the merged table.

    The first run initialises the table from ``retail_lines``. Each upsert writes only versions
    newer than the stored ones, so exports may arrive out of order or more than once, and an
    interrupted run is safe to retry.
    """
    table = open_lines_table(spark, output)
    if not table.versions():
        lines = read_table(spark, inputs, RETAIL_LINES)
        initial_lines = lines.withColumn("export_no", lit(None).cast("int"))
        table.upsert(initial_lines.select(*RETAIL_RESENDS.columns))
    latest_updates = latest_per_key(
        read_table(spark, inputs, RETAIL_RESENDS), LINE_KEY, "export_no"
    )
    table.upsert(
        filter_newer_than_stored(latest_updates, table.read(), LINE_KEY, "export_no")
    )
    return table.read()


def compute_summary_changes(
    summary: DataFrame, lines: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the summary rows that the updates change, insert or reduce to a line count of 0.

    Aggregates are recomputed from the current lines. Finding the replaced lines needs that scan
    anyway, and subtracting them would leave floating-point error whenever a very large price is
    corrected.
    """
    latest_updates = latest_per_key(updates, LINE_KEY, "export_no").drop("export_no")
    new_summary = _aggregate_summary(upsert_rows(lines, latest_updates, LINE_KEY))
    abs_diff = F.abs(col("sum_value") - col("old_sum_value"))
    has_changed = (col("line_count") != col("old_line_count")) | (
        abs_diff > SUM_TOLERANCE * col("sum_value")
    )
    return (
        _join_old_and_new(summary, new_summary)
        .filter(has_changed)
        .select(*summary.columns)
    )


@job
def country_month_refresh(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Refresh the stored spend summary by country and month, and return the old and new values.

    The first run initialises the summary from ``retail_lines``; ``retail_resends`` contains all
    later exports. A refresh writes only changed rows and is idempotent. If a group has no lines
    before or after the refresh, the corresponding values are 0.
    """
    table = open_summary_table(spark, output)
    lines = read_table(spark, inputs, RETAIL_LINES)
    if not table.versions():
        table.upsert(_aggregate_summary(lines))
    table.upsert(
        compute_summary_changes(
            table.read(), lines, read_table(spark, inputs, RETAIL_RESENDS)
        )
    )
    return _join_old_and_new(table.read(before=1), table.read())


def _aggregate_summary(lines: DataFrame) -> DataFrame:
    return spend_by_country_month(clean_lines(lines)).drop("mean_value")


def _join_old_and_new(old_summary: DataFrame, new_summary: DataFrame) -> DataFrame:
    old_renamed = old_summary.withColumnsRenamed(
        {"line_count": "old_line_count", "sum_value": "old_sum_value"}
    )
    return old_renamed.join(new_summary, SUMMARY_KEY, "full").fillna(0)

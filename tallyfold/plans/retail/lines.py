"""Invoice line profiling and the cleaning step shared by all retail analyses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfold.catalog import job
from tallyfold.functions.months import month_text
from tallyfold.functions.values import gross_value
from tallyfold.operators.cleaning import complete_rows, summarise_missing_values
from tallyfold.operators.grouping import first_non_null
from tallyfold.operators.ordering import take_first_rows
from tallyfold.sources.csv_files import CsvFormat, read_csv
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import LINE_COLUMNS, LINE_HEADERS, RETAIL_LINES
from tallyfold.sources.tables import Inputs, read_table


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with missing values, then add a ``month`` string and gross value ``value_m``."""
    return complete_rows(lines.select(*RETAIL_LINES.columns)).withColumns(
        {
            "month": month_text(col("invoice_date")),
            "value_m": gross_value(col("price"), col("quantity")),
        }
    )


def read_clean_lines(
    spark: SparkSession, inputs: Inputs, *, spread: bool = False
) -> DataFrame:
    """Read and clean ``retail_lines``."""
    return clean_lines(read_table(spark, inputs, RETAIL_LINES, spread=spread))


@job
def first_lines_preview(
    spark: SparkSession, inputs: Inputs, *, count: int = 5
) -> DataFrame:
    """Preview the first raw lines by ``line_no`` with their month, regardless of file layout."""
    first_lines = take_first_rows(
        read_table(spark, inputs, RETAIL_LINES), "line_no", count
    )
    return first_lines.withColumn("month", month_text(col("invoice_date")))


@job
def missing_value_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each source column's type and how many lines are dropped for its missing values."""
    return summarise_missing_values(
        read_table(spark, inputs, RETAIL_LINES).select(*LINE_COLUMNS)
    )


@job
def invoice_headers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate raw lines to one row per invoice, with its first non-null date and customer.

    Incomplete lines are included, so the date and customer may come from different lines.
    """
    lines = read_table(spark, inputs, RETAIL_LINES).filter(col("invoice").isNotNull())
    return lines.groupBy("invoice").agg(
        first_non_null("invoice_date", "line_no").alias("invoice_date"),
        first_non_null("customer_id", "line_no").alias("customer_id"),
        F.count("*").alias("line_count"),
    )


@job
def clean_lines_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the clean lines as CSV with the source header names, and return the data read back.

    Strings round-trip exactly, including leading and trailing spaces, quotes and line breaks.
    """
    lines = read_clean_lines(spark, inputs, spread=True)
    csv_path = JobOutput(spark, output, "clean_lines_export").csv(
        "clean_lines", lines, LINE_HEADERS
    )
    table_spec = replace(RETAIL_LINES, columns=dict(lines.dtypes))
    return read_csv(
        spark, csv_path, table_spec, CsvFormat(multi_line=True, line_end="\n")
    )

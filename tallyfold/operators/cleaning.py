"""Detect and count missing values, and drop incomplete rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from tallyfold.functions.values import is_missing, has_no_missing_values, total
from tallyfold.small_tables import create_literal_table


def complete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no null or NaN. Unlike ``dropna``, this allows null predicate pushdown."""
    return df.filter(has_no_missing_values(dict(df.dtypes)))


def column_types(df: DataFrame) -> DataFrame:
    """Return the schema as rows of ``column_name`` and ``data_type``."""
    return create_literal_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )


def summarise_missing_values(df: DataFrame) -> DataFrame:
    """Report, in one scan, how many rows ``complete_rows`` drops and which columns cause it.

    The result has one row per column. ``missing_rows`` counts rows where that column is missing.
    ``sole_missing_rows`` counts rows where no other column is, so fixing it would retain them.
    """
    missing_flags = [is_missing(name, data_type) for name, data_type in df.dtypes]
    missing_count = total([flag.cast("int") for flag in missing_flags])
    flagged_df = df.select(
        array(*missing_flags).alias("missing"), missing_count.alias("gaps")
    )
    column_stats = [
        struct(
            lit(index + 1).alias("column_no"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count_if(col("missing")[index]).alias("missing_rows"),
            count_if(col("missing")[index] & (col("gaps") == 1)).alias(
                "sole_missing_rows"
            ),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    return flagged_df.agg(
        array(*column_stats).alias("columns"),
        count("*").alias("total_rows"),
        count_if(col("gaps") == 0).alias("complete_rows"),
    ).select(inline("columns"), "total_rows", "complete_rows")


def count_rows_by_usability(
    df: DataFrame, has_label: Column, has_features: Column
) -> DataFrame:
    """Count rows a model can use, and the rest by their first failed check: label or features."""
    is_labelled = coalesce(has_label, lit(False))
    return df.agg(
        count("*").alias("total_rows"),
        count_if(is_labelled & has_features).alias("usable_rows"),
        count_if(~is_labelled).alias("bad_label_rows"),
        count_if(is_labelled & ~has_features).alias("missing_feature_rows"),
    )

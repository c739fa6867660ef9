"""Ingest raw passenger CSV files by column position and compute column histograms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tallyfold.catalog import job
from tallyfold.functions.text import DECIMAL_PATTERN
from tallyfold.functions.values import category_index
from tallyfold.operators.encoding import UNKNOWN_CODE
from tallyfold.operators.histograms import compute_auto_range_histograms
from tallyfold.operators.records import (
    ACCEPTED,
    OK,
    RecordLayout,
    validate_records,
    with_outcome,
)
from tallyfold.plans.passengers.table import NUMBER_COLUMNS
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import PASSENGER_COLUMNS, PASSENGER_CSV
from tallyfold.sources.tables import Inputs, get_csv_format, read_table

NUMBER_FIELDS = ("survived", *NUMBER_COLUMNS)

# These columns are encoded by index in a fixed list, so chart axes are consistent across files.
FIXED_CATEGORIES = {
    "sex": ("male", "female"),
    "ticket_class": ("First", "Second", "Third"),
}

PASSENGER_LAYOUT = RecordLayout(
    PASSENGER_COLUMNS | dict.fromkeys(NUMBER_FIELDS, "double"),
    dict.fromkeys(NUMBER_FIELDS, DECIMAL_PATTERN),
    empty_is_null=False,
    allow_more_fields=True,
)


def ingest_passenger_csv(
    spark: SparkSession, inputs: Inputs, out: JobOutput
) -> DataFrame:
    """Write accepted and quarantined records in a single pass, and return the written table."""
    raw_df = read_table(spark, inputs, PASSENGER_CSV, spread=True)
    validated_df = validate_records(
        raw_df, PASSENGER_LAYOUT, get_csv_format(inputs).encoding
    )
    encoded_cols = {
        name: when(col("status") == OK, category_index(col(name), categories))
        for name, categories in FIXED_CATEGORIES.items()
    }
    return out.table(
        "records", with_outcome(validated_df.withColumns(encoded_cols)), ["outcome"]
    )


def compute_passenger_histograms(passengers_df: DataFrame, bins: int) -> DataFrame:
    """Compute overall histograms of all numeric columns, and per-outcome ones of encoded columns.

    Both outcomes use the same bin edges. Unknown categories are excluded from their column's
    histograms.
    """
    outcome = when(col("label") == 1, "survived").when(
        col("label") == 0, "not_survived"
    )
    is_categorical = col("feature").isin(*FIXED_CATEGORIES)
    values_df = (
        passengers_df.withColumn("label", col("survived"))
        .unpivot("label", [*FIXED_CATEGORIES, *NUMBER_FIELDS], "feature", "value")
        .filter(~is_categorical | (col("value") != UNKNOWN_CODE))
        .withColumn("cohort", explode(array(lit("all"), when(is_categorical, outcome))))
        .dropna(subset="cohort")
        .withColumn("by_outcome", col("cohort") != "all")
    )
    histograms_df = compute_auto_range_histograms(
        values_df, ["feature", "by_outcome"], "cohort", bins
    )
    return histograms_df.select(
        "cohort", "feature", "bin", "lo", "hi", "row_count", "density"
    )


@job
def passenger_csv_positional(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Parse passenger records by column position, ignoring header names, and encode sex and class.

    The ``records/outcome=accepted`` partition holds the typed rows, and
    ``records/outcome=quarantined`` holds the raw text and rejection reason of invalid records.
    The result has every record's status and fields.
    """
    records_df = ingest_passenger_csv(
        spark, inputs, JobOutput(spark, output, "passenger_csv_positional")
    )
    return records_df.select("record_id", "status", *PASSENGER_COLUMNS)


@job
def passenger_distribution_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None, *, bins: int = 10
) -> DataFrame:
    """Ingest raw passenger CSV files and write density histograms of the accepted records."""
    out = JobOutput(spark, output, "passenger_distribution_job")
    accepted_df = ingest_passenger_csv(spark, inputs, out).filter(
        col("outcome") == ACCEPTED
    )
    return out.table("histograms", compute_passenger_histograms(accepted_df, bins))

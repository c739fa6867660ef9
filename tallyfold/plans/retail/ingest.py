"""Ingest raw CSV exports of invoice lines and detect schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.catalog import job
from tallyfold.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    INTEGER_AS_FLOAT_PATTERN,
)
from tallyfold.operators.records import (
    ACCEPTED,
    RecordLayout,
    infer_columns,
    validate_records,
    with_outcome,
)
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import LINE_COLUMNS, RETAIL_CSV
from tallyfold.sources.tables import Inputs, get_csv_format, read_table

EXPORT_LAYOUT = RecordLayout(
    LINE_COLUMNS,
    {
        "quantity": INTEGER_PATTERN,
        "price": DECIMAL_PATTERN,
        "customer_id": INTEGER_AS_FLOAT_PATTERN,
    },
)


def validate_exports(records: DataFrame, encoding: str) -> DataFrame:
    """Validate export records and set each record's ``outcome`` to accepted or quarantined."""
    return with_outcome(validate_records(records, EXPORT_LAYOUT, encoding))


def store_exports(records: DataFrame, out: JobOutput, encoding: str) -> DataFrame:
    """Write accepted and quarantined records in a single pass and return the stored table."""
    return out.table("records", validate_exports(records, encoding), ["outcome"])


def ingest_exports(spark: SparkSession, inputs: Inputs, out: JobOutput) -> DataFrame:
    """Read the CSV exports in their configured encoding, then validate and store them."""
    records = read_table(spark, inputs, RETAIL_CSV, spread=True)
    return store_exports(records, out, get_csv_format(inputs).encoding)


def accepted_lines(records: DataFrame) -> DataFrame:
    """Project accepted records to the ``retail_lines`` schema, with ``line_no`` in read order."""
    accepted = records.filter(col("outcome") == ACCEPTED)
    return accepted.select(col("record_id").alias("line_no"), *LINE_COLUMNS)


@job
def retail_csv_ingest(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Load raw exports into a typed table and quarantine the records that cannot be parsed.

    ``records/outcome=accepted`` is the typed table. ``records/outcome=quarantined`` stores the
    file, position, raw text and reason for each rejected record. A rerun overwrites both
    partitions. Returns the status of every record and the parsed fields of the accepted ones.
    """
    records = ingest_exports(
        spark, inputs, JobOutput(spark, output, "retail_csv_ingest")
    )
    return records.select("record_id", "status", *LINE_COLUMNS)


@job
def csv_schema_inference(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Infer each export's column names and types from all its records to detect schema drift."""
    return infer_columns(
        read_table(spark, inputs, RETAIL_CSV, spread=True), len(LINE_COLUMNS)
    )

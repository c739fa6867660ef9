"""Ingest CSV files that have no declared schema."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from tallyfold.catalog import job
from tallyfold.operators.inference import (
    infer_file_layouts,
    parse_records,
    sanitise_column_names,
    cast_field,
)
from tallyfold.operators.records import ACCEPTED, INFERRED_TYPES, with_outcome
from tallyfold.plans.retail.sql import CSV_FIELDS
from tallyfold.session import run_concurrently
from tallyfold.small_tables import collect_at_most
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import (
    PASSENGER_CSV,
    RECORD_COLUMNS,
    RETAIL_CSV,
    TableSpec,
)
from tallyfold.sources.tables import Inputs, get_csv_format, read_table

FILE_KEY = ["source", "file_name"]
LINEAGE_COLUMNS = [*FILE_KEY, "record_id"]

TYPED_FIELDS_SQL = f"""
WITH lines AS (
    SELECT source, file_name, record_id, record_no,
        if(record_no = 0, regexp_replace(raw_line, '^' || chr(65279), ''), raw_line) AS raw_line
    FROM (SELECT 'passenger_csv' AS source, * FROM passenger_csv
        UNION ALL SELECT 'retail_csv', * FROM retail_csv)
), {CSV_FIELDS.format(table="lines")},
cells AS (
    SELECT source, file_name, line.record_id, generate_subscripts(line.fields, 1) AS column_no,
        nullif(unnest(header.fields), '') AS column_name, nullif(unnest(line.fields), '') AS field
    FROM fielded line JOIN fielded header USING (source, file_name)
    WHERE header.record_no = 0 AND line.record_no > 0 AND len(line.fields) = len(header.fields)
)
SELECT source, file_name, record_id, column_no, column_name, CASE
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}')) OVER own THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}([.][0-9]+)?')) OVER own
            THEN 'double'
        ELSE 'string' END AS inferred_type,
    if(inferred_type = 'bigint', field, NULL)::BIGINT AS bigint_value,
    if(inferred_type = 'double', field, NULL)::DOUBLE AS double_value,
    if(inferred_type = 'string', field, NULL) AS string_value
FROM cells WINDOW own AS (PARTITION BY source, file_name, column_no)"""


def ingest_with_inferred_schema(
    records_df: DataFrame, out: JobOutput, encoding: str, max_layouts: int
) -> DataFrame:
    """Write one typed table per inferred layout; return the accepted rows with their schemas."""
    parsed_df = with_outcome(parse_records(records_df, FILE_KEY, encoding))
    accepted_df = out.table("records", parsed_df, ["outcome"]).filter(
        col("outcome") == ACCEPTED
    )
    layouts_df = out.table("layouts", infer_file_layouts(accepted_df, FILE_KEY))
    distinct_layouts_df = layouts_df.select("layout", "columns").distinct()
    tables = collect_at_most(distinct_layouts_df, max_layouts, "different layouts")

    rows = (
        accepted_df.filter("record_no > 0")
        .select(*LINEAGE_COLUMNS, "fields")
        .join(layouts_df, FILE_KEY)
    )
    # Partition by layout so that each table's write scans only its own partition.
    partitioned_df = JobOutput(out.spark, None, "by_layout").table(
        "rows", rows.drop("columns"), ["layout"]
    )
    run_concurrently(
        out.spark,
        *[partial(_write_table, partitioned_df, table, out) for table in tables],
    )
    return rows


@job
def csv_inferred_load(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    sources: Sequence[str] = (PASSENGER_CSV.name, RETAIL_CSV.name),
    max_layouts: int = 10_000,
) -> DataFrame:
    """Load CSV files, taking column names from each header and inferring types from all records.

    ``layouts`` lists each file's column names and types, and its output table under ``tables``;
    files with the same schema share a table. ``records/outcome=quarantined`` stores rejected lines
    with their file, position, raw text and reason. Returns one row per field of each accepted line.
    """
    source_dfs = [
        read_table(spark, inputs, TableSpec(name, RECORD_COLUMNS)).withColumn(
            "source", lit(name)
        )
        for name in sources
    ]
    out = JobOutput(spark, output, "csv_inferred_load")
    encoding = get_csv_format(inputs).encoding
    rows = ingest_with_inferred_schema(
        reduce(DataFrame.union, source_dfs), out, encoding, max_layouts
    )
    field = col("fields")[col("position")]
    data_type = col("inferred_type")
    return rows.select(*LINEAGE_COLUMNS, "fields", inline("columns")).select(
        *LINEAGE_COLUMNS,
        (col("position") + 1).alias("column_no"),
        "column_name",
        "inferred_type",
        *[
            when(data_type == type_name, cast_field(field, type_name)).alias(
                f"{type_name}_value"
            )
            for type_name in INFERRED_TYPES
        ],
    )


def _write_table(rows: DataFrame, table: Row, out: JobOutput) -> None:
    lineage_cols = {f"_{name}": col(name) for name in LINEAGE_COLUMNS}
    column_names = sanitise_column_names(
        [column.column_name for column in table.columns], list(lineage_cols)
    )
    data_cols = {
        name: cast_field(col("fields")[column.position], column.inferred_type)
        for name, column in zip(column_names, table.columns, strict=True)
    }
    partition_df = rows.filter(col("layout") == table.layout)
    typed_df = partition_df.select(
        *[expr.alias(name) for name, expr in (data_cols | lineage_cols).items()]
    )
    out.table(f"tables/{table.layout}", typed_df)

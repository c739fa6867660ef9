"""CSV reading and writing with lossless round trips, plus a reader for raw text records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader

from tallyfold.functions.values import quoted
from tallyfold.session import checkpoint_dataframe
from tallyfold.sources.schemas import TableSpec, ddl

INTEGER_TYPES = ("int", "bigint")
MAX_BROADCAST_SPLITS = 1_000_000
# Multiline CSV files are not splittable, so the file size determines the size of a read task.
MAX_FILE_ROWS = 200_000

# Quotes inside a field are escaped by doubling; there is no other escape character.
DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

WRITE_OPTIONS = DIALECT | {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = DIALECT | {
    "enforceSchema": False,
    "mode": "FAILFAST",
    # An unquoted empty field is always read as null. Using Unicode noncharacters as the null
    # sentinel stops Spark from also converting quoted empty strings to null.
    "nullValue": "\uffff\ufdd0\uffff",
}


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options that the files themselves do not declare.

    With ``multi_line``, quoted fields may contain newlines, and each file is read by a single task.
    Spark auto-detects the line separator; set ``line_end`` to preserve carriage returns in fields.
    """

    encoding: str = "UTF-8"
    multi_line: bool = False
    line_end: str | None = None


PLAIN_CSV = CsvFormat()


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write a DataFrame as CSV files with headers, capping the number of rows per file.

    ``headers`` maps column names to output header names.
    """
    renamed_df = df.withColumnsRenamed(dict(headers or {}))
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    max_rows = min(session_limit, MAX_FILE_ROWS) if session_limit > 0 else MAX_FILE_ROWS
    renamed_df.write.mode("overwrite").options(
        **WRITE_OPTIONS, maxRecordsPerFile=max_rows
    ).csv(path)


def write_wide_csv(
    df: DataFrame, path: str, packed_headers: Mapping[str, Sequence[str]]
) -> None:
    """Write numeric data as CSV, where some columns are already packed as comma-separated values.

    ``packed_headers`` maps each packed column to its headers. Numbers never need quoting, so each
    line is built by one expression, which avoids expanding hundreds of features into plan columns.
    """
    header = ",".join(
        header for name in df.columns for header in packed_headers.get(name, [name])
    )
    fields = [coalesce(col(name).cast("string"), lit("")) for name in df.columns]
    lines_df = df.select(concat_ws(",", *fields).alias(header))
    lines_df.write.mode("overwrite").options(**WRITE_OPTIONS, sep="\t").csv(path)


def read_header(
    spark: SparkSession, path: str, csv_format: CsvFormat = PLAIN_CSV
) -> list[str]:
    """Return the column names of the CSV files at a path."""
    return spark.read.options(**DIALECT).csv(path, encoding=csv_format.encoding).columns


def read_csv(
    spark: SparkSession,
    path: str,
    table: TableSpec,
    csv_format: CsvFormat = PLAIN_CSV,
    *,
    stream: DataStreamReader | None = None,
) -> DataFrame:
    """Read CSV files with the table's schema, matching columns to headers case-insensitively.

    The read fails on a missing column, a header mismatch between files or a value of the wrong
    type. Pass a ``stream`` reader to read the files as a streaming source.
    """
    header = read_header(spark, path, csv_format)
    col_map = _match_header(header, table)
    optional_col = None if stream else table.position
    missing_cols = [
        name for name in table.columns if name not in col_map and name != optional_col
    ]
    if missing_cols:
        raise ValueError(f"the header of {path} lacks the columns {missing_cols}")

    double_cols = {col_map[name] for name in col_map if table.columns[name] == "double"}
    schema = ddl(
        {name: "double" if name in double_cols else "string" for name in header}
    )
    reader = (stream or spark.read).options(
        **READ_OPTIONS, multiLine=csv_format.multi_line
    )
    df = reader.schema(schema).csv(
        path, lineSep=csv_format.line_end, encoding=csv_format.encoding
    )

    exprs = {
        name: _build_cast_sql(quoted(source), table.columns[name])
        for name, source in col_map.items()
    }
    if table.position and table.position not in col_map:
        df = _with_record_numbers(with_file_metadata(df))
        exprs[table.position] = "_overall_no"
    return df.selectExpr(
        *[f"{exprs[name]} AS {quoted(name)}" for name in table.columns]
    )


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to a DataFrame read directly from files."""
    return df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_split": col("_metadata.file_block_start"),
        }
    )


def read_records(
    spark: SparkSession, path: str, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Read text files line by line as ``record_id``, ``file_name``, ``record_no``, ``raw_line``.

    ``raw_line`` preserves the original bytes, which are decoded during validation.
    """
    return number_records(
        with_file_metadata(spark.read.text(path, lineSep=csv_format.line_end))
    )


def number_records(lines_df: DataFrame) -> DataFrame:
    """Convert text lines from ``with_file_metadata`` into numbered records.

    ``record_no`` is 0-based within each file; ``record_id`` is 1-based across files in path order.
    """
    return _with_record_numbers(lines_df).select(
        col("_overall_no").alias("record_id"),
        col("_file").alias("file_name"),
        col("_no_in_file").alias("record_no"),
        col("value").alias("raw_line"),
    )


def _match_header(header: Sequence[str], table: TableSpec) -> dict[str, str]:
    """Map declared columns to CSV headers by alias or column name, omitting unmatched columns."""
    header_lookup = {name.lower(): name for name in header}
    candidates = {
        name: header_lookup.get(table.headers.get(name, name).lower())
        or header_lookup.get(name.lower())
        for name in table.columns
    }
    return {name: source for name, source in candidates.items() if source}


def _build_cast_sql(source_col: str, data_type: str) -> str:
    """Build a SQL cast, accepting integers that were exported as floats, such as ``17850.0``."""
    if data_type in INTEGER_TYPES:
        return f"CAST(nullif(regexp_replace({source_col}, '[.]0+$', ''), '') AS {data_type})"
    return f"CAST({source_col} AS {data_type})"


def _with_record_numbers(df: DataFrame) -> DataFrame:
    """Add 0-based ``_no_in_file`` and 1-based ``_overall_no`` to ``with_file_metadata`` output.

    A task reads each file split in order, so only a cumulative sum of the split sizes is needed.
    The input is checkpointed because a second scan might split the files differently.
    """
    indexed_df = checkpoint_dataframe(
        df.withColumn("_seen", monotonically_increasing_id())
    )
    split_aggs = [count("*").alias("_size"), F.max("_seen").alias("_last_seen")]
    splits_df = checkpoint_dataframe(
        indexed_df.groupBy("_file", "_split").agg(*split_aggs)
    )
    offsets_df = splits_df.withColumns(
        {
            "_end_in_file": F.sum("_size").over(
                Window.partitionBy("_file").orderBy("_split")
            ),
            "_end_overall": F.sum("_size").over(Window.orderBy("_file", "_split")),
        }
    )
    if splits_df.count() <= MAX_BROADCAST_SPLITS:
        offsets_df = broadcast(offsets_df)
    remaining_in_split = col("_last_seen") - col("_seen")
    return indexed_df.join(offsets_df, ["_file", "_split"]).withColumns(
        {
            "_no_in_file": col("_end_in_file") - remaining_in_split - 1,
            "_overall_no": col("_end_overall") - remaining_in_split,
        }
    )

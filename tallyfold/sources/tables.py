"""Locate a job's input tables and read them from Parquet or CSV with their declared schema."""

import re
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyfold.functions.values import quoted
from tallyfold.sources.csv_files import (
    PLAIN_CSV,
    CsvFormat,
    read_csv,
    read_header,
    read_records,
)
from tallyfold.sources.folders import child, iter_data_files, exists
from tallyfold.sources.schemas import RECORD_COLUMNS, TableSpec

# A directory containing each table as NAME.parquet, NAME.csv or NAME, or a name-to-path mapping.
Paths = str | Mapping[str, str]


class CsvInputs(NamedTuple):
    """Input paths whose CSV files differ from the default format (UTF-8, one record per line)."""

    paths: Paths
    format: CsvFormat


Inputs = Paths | CsvInputs

# Below the minimum, a single task is faster than a shuffle. Above the per-core maximum, a file's
# row groups already provide enough parallelism.
MIN_REPARTITION_BYTES = 512 * 1024
MAX_REPARTITION_BYTES_PER_CORE = 16 * 1024 * 1024

FEATURE_COLUMN_PATTERN = re.compile(r"f?([0-9]+)")


def get_csv_format(inputs: Inputs) -> CsvFormat:
    """Return the CSV format of the inputs, defaulting to ``PLAIN_CSV``."""
    return inputs.format if isinstance(inputs, CsvInputs) else PLAIN_CSV


def resolve_table_path(spark: SparkSession, inputs: Inputs, table: TableSpec) -> str:
    """Return the path of a table's file or directory."""
    if isinstance(inputs, CsvInputs):
        inputs = inputs.paths
    if isinstance(inputs, Mapping):
        if table.name not in inputs:
            raise FileNotFoundError(f"no path was given for the table {table.name}")
        return str(inputs[table.name])
    for suffix in (".parquet", ".csv", ""):
        if exists(spark, path := child(inputs, table.name + suffix)):
            return path
    raise FileNotFoundError(f"{inputs} holds no table {table.name}")


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file (or the path, if there is none) has a CSV extension."""
    file_name, _ = next(iter_data_files(spark, path), (path.rpartition("/")[2], 0))
    return "csv" in file_name.lower().split(".")[1:]


def read_table(
    spark: SparkSession, inputs: Inputs, table: TableSpec, *, spread: bool = False
) -> DataFrame:
    """Read a table with exactly its declared columns, raising if any are missing.

    Set ``spread`` for jobs with expensive per-row work: a small input with fewer files than cores
    is then repartitioned across all cores. Large inputs are never repartitioned.
    """
    path = resolve_table_path(spark, inputs, table)
    if not is_csv(spark, path):
        df = read_parquet(spark, path, table)
    elif table.columns == RECORD_COLUMNS:
        df = read_records(spark, path, get_csv_format(inputs))
    else:
        df = read_csv(spark, path, table, get_csv_format(inputs))
    return repartition_if_small(df, path) if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition by the first column if the input is small and has fewer files than cores."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    sizes = [size for _, size in islice(iter_data_files(spark, path), cores)]
    if (
        len(sizes) < cores
        and MIN_REPARTITION_BYTES
        <= sum(sizes)
        <= cores * MAX_REPARTITION_BYTES_PER_CORE
    ):
        return df.repartition(cores, df.columns[0])
    return df


def count_features(spark: SparkSession, inputs: Inputs, table: TableSpec) -> int:
    """Infer a wide table's expected feature count from its highest feature index."""
    path = resolve_table_path(spark, inputs, table)
    if is_csv(spark, path):
        columns = read_header(spark, path, get_csv_format(inputs))
    else:
        columns = spark.read.parquet(path).columns
    indices = [
        int(match[1])
        for name in columns
        if (match := FEATURE_COLUMN_PATTERN.fullmatch(name))
    ]
    if not indices:
        raise ValueError(f"{path} has no feature columns")
    return max(indices) + 1


def read_parquet(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read Parquet files and cast them to the declared schema, raising if a column is missing."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    if list(actual_types.items()) == list(table.columns.items()):
        return df
    missing = [name for name in table.columns if name not in actual_types]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return df.selectExpr(
        *[
            f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in table.columns.items()
        ]
    )

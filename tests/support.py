"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.learning.blocks import BlockDataset
from tallyfold.sources.schemas import WIDE_TRAIN, TableSpec, with_features

NAN = float("nan")


def write_rows(path: Path, table: TableSpec, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_input_table(folder: Path, table: TableSpec, rows: Iterable[Sequence]) -> str:
    """Write a table to the input directory and return the directory path."""
    write_rows(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query, registering the Parquet tables it references in ``folder`` as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                scan = f"read_parquet('{file_pattern}', can_have_nan = true)"
                connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM {scan}")
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the result's rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, folder: str | Path
) -> None:
    """Assert that the result's columns and rows match a DuckDB query over the same tables."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def read_csv_lines(folder: Path) -> tuple[str, list[str]]:
    """Return the shared header and the data lines of all CSV files in ``folder``."""
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(folder.glob("*.csv"))
    ]
    (header,) = {lines[0] for lines in lines_per_file}
    return header, [line for lines in lines_per_file for line in lines[1:]]


@contextmanager
def settings(spark: SparkSession, changed: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_labelled_points(
    n_rows: int, n_features: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return shifted, unevenly scaled features (one constant, two identical) and noisy labels."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n_rows, n_features))
    signal = (
        base[:, 0] - base[:, 1] + base[:, 0] * base[:, 2] + rng.normal(size=n_rows) / 2
    )
    features = (base + 0.5 * base[:, :1]) * np.linspace(
        0.5, 3, n_features
    ) + np.linspace(-2, 4, n_features)
    features[:, -1], features[:, -2] = 0.1, features[:, 0]
    return features, (signal > 0.3).astype(float)


def write_wide_train(folder: Path, features: np.ndarray, labels: np.ndarray) -> str:
    """Write features and labels to ``folder`` as the ``wide_train`` table, with ids starting at 0."""
    rows = [
        (n, label, *row)
        for n, (label, row) in enumerate(zip(labels, features, strict=True))
    ]
    return write_input_table(folder, with_features(WIDE_TRAIN, features.shape[1]), rows)


def make_examples_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Return a DataFrame with ``id``, ``label`` and ``features`` columns."""
    columns = {
        "id": np.arange(len(labels)),
        "label": labels,
        "features": features.tolist(),
    }
    return spark.createDataFrame(pa.table(columns))


def make_blocks(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> BlockDataset:
    """Pack rows into blocks across multiple partitions. Each row's role is ``id % 3 + 1``."""
    examples_df = make_examples_df(spark, features, labels)
    roles = [col("id") % 3 + 1]
    blocks = BlockDataset.pack(
        examples_df, features.shape[1], len(labels), roles, features.size // 2
    )
    return blocks.with_roles(lambda keys, _: keys)


def compute_accuracy_lift(labels: Sequence, predictions: Sequence) -> float:
    """Return the accuracy minus the majority-class baseline."""
    labels = np.asarray(labels)
    return np.mean(labels == np.asarray(predictions)) - max(
        labels.mean(), 1 - labels.mean()
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right

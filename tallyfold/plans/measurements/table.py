"""Read wide tables, assemble their features into an array column, and export them as CSV."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.catalog import job
from tallyfold.functions.values import nan_to_null
from tallyfold.functions.vectors import (
    assemble_features,
    format_array_as_csv,
    is_whole,
    count_null_entries,
)
from tallyfold.learning.blocks import BlockDataset
from tallyfold.learning.folds import fold_shuffle_keys
from tallyfold.sources.csv_files import write_wide_csv
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import (
    WIDE_TRAIN,
    TableSpec,
    feature_names,
    with_features,
)
from tallyfold.sources.tables import Inputs, count_features, read_table

FOLDS = 3


class WideTable(NamedTuple):
    """A DataFrame of ``id``, ``features`` and, if labelled, ``target``, with its feature count."""

    rows: DataFrame
    width: int

    def usable(self) -> DataFrame:
        """Return rows with no missing features and a binary target, renamed to ``label``."""
        valid_df = self.rows.filter(has_target() & is_whole("features"))
        return valid_df.withColumn("label", col("target").try_cast("int")).drop(
            "target"
        )

    def blocks(self) -> BlockDataset:
        """Pack the valid rows into a ``BlockDataset`` for training."""
        return BlockDataset.pack(
            self.usable(), self.width, self.rows.count(), fold_shuffle_keys()
        )


def has_target() -> Column:
    """Return a boolean column that is true where ``target`` is 0 or 1."""
    return col("target").isin(0.0, 1.0)


def read_wide_columns(
    spark: SparkSession,
    inputs: Inputs,
    table: TableSpec = WIDE_TRAIN,
    *,
    spread: bool = False
) -> tuple[DataFrame, list[str]]:
    """Read a wide table and return it with its feature column names.

    The number of features is inferred from the input. A gap in their numbering fails the read.
    """
    num_features = count_features(spark, inputs, table)
    df = read_table(spark, inputs, with_features(table, num_features), spread=spread)
    return df, feature_names(num_features)


def pack_features(df: DataFrame, feature_cols: list[str]) -> WideTable:
    """Replace the feature columns of a batch or streaming DataFrame with a ``features`` array.

    Perform inner joins before calling this. Spark estimates the size of an array as that of one
    element, so it would broadcast a packed table that is hundreds of times too large to broadcast.
    """
    other_cols = [name for name in df.columns if name not in feature_cols]
    return WideTable(
        df.select(*other_cols, assemble_features(feature_cols).alias("features")),
        len(feature_cols),
    )


def read_wide_table(
    spark: SparkSession,
    inputs: Inputs,
    table: TableSpec = WIDE_TRAIN,
    *,
    spread: bool = False
) -> WideTable:
    """Read a wide table and assemble its features into an array column."""
    return pack_features(*read_wide_columns(spark, inputs, table, spread=spread))


def with_feature_text(df: DataFrame) -> DataFrame:
    """Serialise ``features`` as CSV fields. This dominates the cost of writing a wide file."""
    return df.withColumn("features", format_array_as_csv(col("features")))


def write_feature_csv(
    out: JobOutput, name: str, df: DataFrame, num_features: int
) -> str:
    """Write the result of ``with_feature_text`` as CSV and return the output path.

    The feature columns get the headers 0, 1, and so on.
    """
    headers = [str(index) for index in range(num_features)]
    df = df.withColumn("target", nan_to_null("target"))
    write_wide_csv(df, out.path(name), {"features": headers})
    return out.path(name)


@job
def wide_csv_assemble(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Export the wide table as CSV, and read the files back as id, label and one feature array.

    A missing value is an empty field in the files and a null entry in the array.
    """
    df, num_features = read_wide_table(spark, inputs, spread=True)
    out = JobOutput(spark, output, "wide_csv_assemble")
    csv_path = write_feature_csv(
        out, "wide_train.csv", with_feature_text(df), num_features
    )
    exported_df = read_table(
        spark, {WIDE_TRAIN.name: csv_path}, with_features(WIDE_TRAIN, num_features)
    )
    return pack_features(exported_df, feature_names(num_features)).rows.select(
        "id",
        col("target").alias("label"),
        "features",
        count_null_entries("features").alias("missing_features"),
    )

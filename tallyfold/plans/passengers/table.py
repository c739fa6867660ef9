"""Feature column groups, loading and row validation for the passenger datasets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyfold.functions.values import has_no_missing_values
from tallyfold.operators.cleaning import column_types, count_rows_by_usability
from tallyfold.session import run_concurrently
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import (
    PASSENGER_COLUMNS,
    PASSENGERS_EVAL,
    PASSENGERS_TRAIN,
)
from tallyfold.sources.tables import Inputs, read_table

SEED = 123

# All columns except the ID and the label, in schema order.
INPUT_COLUMNS = tuple(name for name in PASSENGER_COLUMNS if name != "survived")
TEXT_COLUMNS = tuple(
    name for name in INPUT_COLUMNS if PASSENGER_COLUMNS[name] == "string"
)
NUMBER_COLUMNS = tuple(name for name in INPUT_COLUMNS if name not in TEXT_COLUMNS)
# One-hot encoding treats the counts of relatives as categorical; only these stay continuous.
CONTINUOUS_COLUMNS = ("age", "fare")
ONE_HOT_COLUMNS = tuple(
    name for name in INPUT_COLUMNS if name not in CONTINUOUS_COLUMNS
)


class PassengerDatasets(NamedTuple):
    """The passenger training and evaluation datasets."""

    train: DataFrame
    evaluation: DataFrame

    def stacked(self) -> DataFrame:
        """Union both datasets, adding a ``dataset`` column that identifies each row's source."""
        train = self.train.withColumn("dataset", lit("train"))
        return train.unionByName(self.evaluation.withColumn("dataset", lit("eval")))


def read_passengers(spark: SparkSession, inputs: Inputs) -> PassengerDatasets:
    """Read ``passengers_train`` and ``passengers_eval``."""
    return PassengerDatasets(
        *(
            read_table(spark, inputs, table)
            for table in (PASSENGERS_TRAIN, PASSENGERS_EVAL)
        )
    )


def usable(passengers: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and no missing numeric features. String features may be null."""
    return passengers.filter(_has_label() & _has_numeric_features())


def actual_outcome() -> Column:
    """Map the label to ``SURVIVED`` or ``DIED``, or to null if it is neither 0 nor 1."""
    return when(col("survived") == 1, "SURVIVED").when(col("survived") == 0, "DIED")


def report_inputs(passengers: PassengerDatasets, out: JobOutput) -> None:
    """Report the column types and each dataset's unusable row counts by reason."""
    counts = PassengerDatasets(
        *(
            count_rows_by_usability(df, _has_label(), _has_numeric_features())
            for df in passengers
        )
    )
    run_concurrently(
        out.spark,
        lambda: out.report("column_types", column_types(passengers.train)),
        lambda: out.report("usable_rows", counts.stacked()),
    )


def _has_label() -> Column:
    return col("survived").isin(0, 1)


def _has_numeric_features() -> Column:
    return has_no_missing_values(
        {name: PASSENGER_COLUMNS[name] for name in NUMBER_COLUMNS}
    )

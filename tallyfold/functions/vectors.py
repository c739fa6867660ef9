"""Feature vectors, held as ``array<double>`` columns.

Spark generates fused code only for rows of up to a hundred columns, and plans slowly beyond that.
Wide tables are therefore packed into one array right after the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    expr,
    size,
    transform,
    when,
)

from tallyfold.functions.values import nan_to_null, quoted


def assemble_features(
    feature_cols: Sequence[str], *, label: str | None = None
) -> Column:
    """Assemble numeric columns into one array. Raise if ``label`` is among the feature columns."""
    if label is not None and label.lower() in (name.lower() for name in feature_cols):
        raise ValueError(f"the label {label!r} cannot be one of the features")
    return expr(f"array({', '.join(map(quoted, feature_cols))})").cast("array<double>")


def is_whole(features: Column | str) -> Column:
    """Check that an array contains no null or NaN elements.

    ``array_contains`` returns true if it finds NaN, null if it finds nulls but no NaN, and false
    otherwise.
    """
    return array_contains(features, float("nan")).eqNullSafe(False)


def replace_nan_with_null(features: Column) -> Column:
    """Replace NaN elements with null. Arrays with no missing values skip the slow ``transform``."""
    cleaned = transform(features, nan_to_null)
    return when(is_whole(features), features).otherwise(cleaned)


def count_null_entries(features: Column | str) -> Column:
    """Count the null elements of an array."""
    null_count = size(features) - size(array_compact(features))
    return when(is_whole(features), 0).otherwise(null_count)


def format_array_as_csv(features: Column) -> Column:
    """Format an array as CSV fields, with an empty field for each null or NaN."""
    return array_join(replace_nan_with_null(features).cast("array<string>"), ",", "")

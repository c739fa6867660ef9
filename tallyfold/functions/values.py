"""Scalar column expressions: missing values, amounts, category encoding, voting and percentages."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    format_string,
    isnan,
    lit,
    nanvl,
    when,
)

FLOATING_TYPES = ("float", "double")


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may contain spaces or dots or consist of digits."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(name: str, data_type: str) -> Column:
    """Check whether a column is null or NaN. Empty and blank strings do not count as missing."""
    column = col(quoted(name))
    return (
        column.isNull() | isnan(column)
        if data_type in FLOATING_TYPES
        else column.isNull()
    )


def has_no_missing_values(dtypes: Mapping[str, str]) -> Column:
    """Check that none of the columns in a name-to-type mapping is null or NaN."""
    checks = [f"{quoted(name)} IS NOT NULL" for name in dtypes]
    checks += [
        f"NOT isnan({quoted(name)})"
        for name in dtypes
        if dtypes[name] in FLOATING_TYPES
    ]
    return expr(" AND ".join(checks))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, so that missing values have a single representation."""
    return nanvl(number, lit(None))


def total(columns: Sequence[Column]) -> Column:
    """Sum columns row-wise. The result is null if any input is null."""
    return reduce(operator.add, columns)


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return coalesce(F.sum(number), lit(0))


def gross_value(price: Column, quantity: Column) -> Column:
    """Return the absolute value of price times quantity, so refunds add to the gross value."""
    return F.abs(price * quantity.cast("double"))


def category_index(value: Column, categories: Sequence[str]) -> Column:
    """Return the zero-based index of a value in ``categories``, or -1 if it is null or unknown."""
    category_array = lit(list(categories)).cast("array<string>")
    return coalesce(array_position(category_array, value) - 1, lit(-1)).cast("int")


def majority_vote(votes: Sequence[Column]) -> Column:
    """Return 1 if more than half of the binary votes are 1 and none is null, otherwise 0."""
    return when(total(votes) > len(votes) // 2, 1).otherwise(0)


def percentage(probability: Column) -> Column:
    """Format a probability as a percentage with two decimals, e.g. ``7.50%``, preserving nulls."""
    return when(probability.isNotNull(), format_string("%.2f%%", probability * 100))

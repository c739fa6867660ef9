"""Month expressions for invoice dates, and the comparison periods for churn analysis.

Dates arrive as ``dd/MM/yyyy HH:mm`` strings, and some are malformed. A month therefore has two
representations: a string, which exists even for malformed dates and is the grouping key for spend,
and an integer index, which exists only for valid months and is the sort key.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    format_string,
    greatest,
    lit,
    make_date,
    substring,
    when,
)

DAY_PREFIX_LENGTH = len("dd/")
TIME_SUFFIX_LENGTH = len(" HH:mm")
CALENDAR_MONTH_PATTERN = r"\A(?:0[1-9]|1[0-2])/[0-9]{4}\z"


def month_text(date: Column) -> Column:
    """Extract ``MM/yyyy`` from a date string, or an empty string if the input is too short."""
    length = greatest(F.length(date) - (DAY_PREFIX_LENGTH + TIME_SUFFIX_LENGTH), lit(0))
    return substring(date, DAY_PREFIX_LENGTH + 1, length)


def month_index(month: Column) -> Column:
    """Convert an ``MM/yyyy`` string to months since January of year 0, or null if malformed."""
    year = substring(month, 4, 4).cast("int")
    month_num = substring(month, 1, 2).cast("int")
    return when(month.rlike(CALENDAR_MONTH_PATTERN), year * 12 + month_num - 1)


def month_number(index: Column) -> Column:
    """Return the month of the year (1 to 12) for a month index."""
    return index % 12 + 1


def year_number(index: Column) -> Column:
    """Return the year of a month index."""
    return floor(index / 12).cast("int")


def format_month(index: Column) -> Column:
    """Format a month index as ``MM/yyyy``."""
    return format_string("%02d/%04d", month_number(index), year_number(index))


def month_start(index: Column) -> Column:
    """Return the first day of a month index as a date."""
    return make_date(year_number(index), month_number(index), lit(1))


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months, defined by its start and end month indexes."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError("a period cannot end before it starts")

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a period such as ``2010-01:2011-05``. Both bounds are inclusive."""
        start, end = (datetime.strptime(month, "%Y-%m") for month in text.split(":"))
        return cls(start.year * 12 + start.month - 1, end.year * 12 + end.month - 1)

    def __str__(self) -> str:
        return ":".join(
            f"{i // 12:04d}-{i % 12 + 1:02d}" for i in (self.start, self.end)
        )

    def holds(self, index: Column) -> Column:
        """Check whether a month index falls within the period. Null evaluates to false."""
        return coalesce(index.between(self.start, self.end), lit(False))


@dataclass(frozen=True)
class ChurnPeriods:
    """The two periods compared in churn analysis. The second must start after the first ends."""

    first: Period
    second: Period

    def __post_init__(self) -> None:
        if self.second.start <= self.first.end:
            raise ValueError("the second period must start after the first has ended")

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse two comma-separated periods such as ``2010-01:2011-05,2011-06:2011-12``."""
        first, second = text.split(",")
        return cls(Period.parse(first), Period.parse(second))

    def __str__(self) -> str:
        return f"{self.first},{self.second}"


DEFAULT_PERIODS = ChurnPeriods.parse("2010-01:2011-05,2011-06:2011-12")

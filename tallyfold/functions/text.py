"""Column expressions for tokenizing text and parsing CSV records."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Consecutive non-whitespace characters. Unicode whitespace includes no-break and wide spaces.
WORD_PATTERN = r"(?U)\S+"

# One CSV field: either quoted with inner quotes doubled, or containing no quotes or commas. The
# possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Numeric formats in CSV exports. Eighteen digits always fit in a 64-bit integer.
INTEGER_PATTERN = r"-?[0-9]{1,18}"
INTEGER_AS_FLOAT_PATTERN = INTEGER_PATTERN + r"(?:\.0)?"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def words(text: Column) -> Column:
    """Tokenize text on whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def is_in_ignore_case(word: Column, values: Sequence[str]) -> Column:
    """Check whether a word is in ``values``, ignoring ASCII case."""
    return (
        matches_pattern(word, "(?i)" + "|".join(map(re.escape, values)))
        if values
        else lit(False)
    )


def split_csv_fields(
    line: Column, num_fields: int, *, allow_more: bool = False
) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null if the record is malformed.

    A record is malformed if it has a stray quote or the wrong number of fields. Spark's built-in
    CSV parser silently repairs both, so it cannot be used for validation.
    """
    quoted_fields = when(
        matches_pattern(
            line,
            f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{num_fields - 1}{',' if allow_more else ''}}}+",
        ),
        regexp_extract_all(concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),"), 1),
    )
    # Fast path: most records contain no quotes, so counting commas is enough to validate them.
    actual_count = octet_length(line) - octet_length(replace(line, lit(","))) + 1
    has_valid_count = (
        actual_count >= num_fields if allow_more else actual_count == num_fields
    )
    return when(line.contains('"'), quoted_fields).when(
        has_valid_count, split(line, ",")
    )


def unquote(field: Column) -> Column:
    """Strip any enclosing quotes from a well-formed CSV field and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)

"""Unit tests for column expressions on hand-picked values."""

import csv
import itertools
import re

import pytest
from pyspark.sql.functions import col, transform

from tallyfold.functions import months, text, values, vectors
from tallyfold.small_tables import collect_at_most, create_literal_table
from tests.support import NAN


def apply(spark, expression, inputs, data_type="string"):
    df = create_literal_table(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def test_month_text_strips_day_and_time(spark):
    dates = ["01/12/2010 08:26", "abc", "", "2011-07-05", None]
    assert apply(spark, months.month_text, dates) == ["12/2010", "", "", "1", None]


def test_month_index_is_null_for_invalid_months(spark):
    texts = [
        "01/0000",
        "12/2010",
        "13/2010",
        "00/2010",
        "1/2010",
        "12/2010\n",
        "",
        None,
    ]
    assert apply(spark, months.month_index, texts) == [0, 24131, *[None] * 6]


def test_period_bounds_are_inclusive(spark):
    def is_in_first_period(month):
        return months.DEFAULT_PERIODS.first.holds(months.month_index(month))

    texts = ["12/2009", "01/2010", "05/2011", "06/2011", "tbc"]
    assert apply(spark, is_in_first_period, texts) == [False, True, True, False, False]
    assert (
        months.ChurnPeriods.parse(str(months.DEFAULT_PERIODS)) == months.DEFAULT_PERIODS
    )


@pytest.mark.parametrize(
    "given", ["2010-05:2010-01,2011-01:2011-02", "2010-01:2010-06,2010-06:2010-09"]
)
def test_rejects_reversed_or_overlapping_periods(given):
    with pytest.raises(ValueError):
        months.ChurnPeriods.parse(given)


def test_words_split_on_unicode_whitespace(spark):
    texts = [" a\u00a0b\u3000C,\td\n\u2028e\x85f ", "\u00a0", "zero\u200bwidth"]
    expected = [["a", "b", "C,", "d", "e", "f"], [], ["zero\u200bwidth"]]
    assert apply(spark, text.words, texts) == expected


def test_stop_words_ignore_ascii_case_only(spark):
    candidates = ["oK", "o\u212a", "oks", "axb"]
    actual = apply(
        spark, lambda word: text.is_in_ignore_case(word, ["ok", "a.b"]), candidates
    )
    assert actual == [True, False, False, False]


def test_csv_splitting_matches_strict_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars) for n in range(8) for chars in itertools.product('a",', repeat=n)
    ]

    def parse_strict(line):
        if re.fullmatch(r'("([^"]|"")*"|[^",]*),("([^"]|"")*"|[^",]*)', line):
            return next(csv.reader([line], strict=True))
        return None

    parsed = apply(
        spark,
        lambda line: transform(text.split_csv_fields(line, 2), text.unquote),
        lines,
    )
    assert parsed == [parse_strict(line) for line in lines]


def test_majority_vote_requires_strict_majority_and_no_nulls(spark):
    votes = [[1] * 4 + [0] * 5, [1] * 5 + [0] * 4, [1] * 8 + [None]]
    actual = apply(
        spark,
        lambda x: values.majority_vote([x[i] for i in range(9)]),
        votes,
        "array<int>",
    )
    assert actual == [0, 1, 0]


def test_percentages_have_two_decimals(spark):
    actual = apply(spark, values.percentage, [0.075, 0.00041, 1.0, 0.0, None], "double")
    assert actual == ["7.50%", "0.04%", "100.00%", "0.00%", None]


def test_unknown_and_null_categories_map_to_minus_one(spark):
    actual = apply(
        spark, lambda x: values.category_index(x, ["m", "f"]), ["m", "f", "M", "", None]
    )
    assert actual == [0, 1, -1, -1, -1]


def test_vectors_with_null_or_nan_are_incomplete(spark):
    arrays = [[1.0, 2.0], [1.0, None], [NAN, 2.0], [None, NAN], None]
    assert apply(spark, vectors.is_whole, arrays, "array<double>") == [
        True,
        *[False] * 4,
    ]


def test_rejects_label_column_as_feature():
    with pytest.raises(ValueError, match="label"):
        vectors.assemble_features(["value_m", "Churn"], label="churn")


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")

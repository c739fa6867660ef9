"""Tests that compare histograms and sketches with NumPy results and exact counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyfold.operators.histograms import (
    compute_fixed_range_histograms,
    compute_auto_range_histograms,
)
from tallyfold.operators.sketches import approximate_distinct, approximate_top_values
from tallyfold.plans.retail import sql
from tallyfold.plans.retail.personas import approx_top_words
from tallyfold.plans.retail.spend import approx_distinct_customers
from tallyfold.small_tables import create_literal_table
from tests.support import NAN, to_sorted_rows, run_sql

RNG = np.random.default_rng(0)
SAMPLES = {
    "continuous": RNG.lognormal(size=40_001),
    "sorted": np.arange(30_000.0),
    "mostly_one_value": np.where(
        RNG.random(20_000) < 0.6, 1.5, RNG.normal(size=20_000)
    ),
    "gap_at_the_median": np.repeat([0.0, 1000.0], 5000),
    "far_outliers": np.r_[RNG.normal(size=400), 1e9, 1e30, -1e60],
    "short": np.array([1.0, 2.0, 3.0, 10.0]),
    "constant": np.full(1000, 0.1),
}


def make_long_format_df(spark, samples):
    names = np.repeat(list(samples), [len(sample) for sample in samples.values()])
    return spark.createDataFrame(
        pa.table({"name": names, "value": np.hstack([*samples.values()])})
    )


def test_fixed_range_histogram_includes_both_bounds(spark):
    values_df = make_long_format_df(spark, {"filled": [-1, 0, 3, 150, 151, NAN]})
    groups_df = create_literal_table(spark, [("filled",), ("empty",)], "name string")
    bins = compute_fixed_range_histograms(
        values_df, groups_df, 0.0, 150.0, 50
    ).collect()
    assert {b.bin: b.density for b in bins if b.row_count} == pytest.approx(
        dict.fromkeys([0, 1, 49], 1 / 9)
    )
    assert [b.density for b in bins if b.name == "empty"] == [None] * 50


def test_auto_range_histograms_match_numpy(spark):
    values_df = make_long_format_df(spark, SAMPLES).withColumn("cohort", lit(0))
    actual = (
        compute_auto_range_histograms(values_df, ["name"], "cohort", 10)
        .toPandas()
        .sort_values("bin")
    )
    for name in ("continuous", "sorted", "short"):
        density, _ = np.histogram(SAMPLES[name], density=True)
        assert actual[actual.name == name].density.tolist() == pytest.approx(density)
    constant_bins = actual[actual.name == "constant"]
    assert (constant_bins.lo.iloc[0], constant_bins.hi.iloc[0]) == pytest.approx(
        (-0.4, 0.6)
    )
    assert constant_bins.row_count.tolist() == [0] * 5 + [1000] + [0] * 4


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 100, 'small', 'large') kind", "id % 200000 x"
    )
    levels = {"kind": ["kind"], "all": []}

    def estimate_distinct_counts(input_df):
        return {
            row.kind: row.n
            for row in approximate_distinct(input_df, levels, n="x").collect()
        }

    estimates = estimate_distinct_counts(df)
    assert estimates == pytest.approx(
        {"small": 100, "large": 200_000, None: 200_000}, rel=0.04
    )
    assert (
        estimate_distinct_counts(df.union(df.where("x % 3 = 0")).repartition(5))
        == estimates
    )


def test_small_distinct_counts_are_exact(spark, awkward_data):
    country_df = approx_distinct_customers(spark, awkward_data).where(
        "level = 'country'"
    )
    estimates = to_sorted_rows(
        country_df.select("country", "line_count", "invoices", "customers")
    )
    assert estimates == to_sorted_rows(
        run_sql(sql.COUNTRY_DISTINCT_COUNTS, awkward_data)
    )


def test_top_value_counts_are_within_error_bound(spark):
    items = RNG.zipf(1.15, 200_000).astype(str)
    exact_counts = Counter(items.tolist())
    top_df = approximate_top_values(
        spark.createDataFrame(pa.table({"x": items})), "x", 15, 0.001
    )
    rows = sorted(top_df.collect())
    assert [row.rank for row in rows] == list(range(1, 16))
    assert all(
        abs(row.occurrences - exact_counts[row.x]) <= 200 and row.total == 200_000
        for row in rows
    )
    assert (
        min(exact_counts[row.x] for row in rows)
        >= exact_counts.most_common(15)[-1][1] - 400
    )


def test_top_values_fall_back_to_exact_counts_without_heavy_hitters(spark):
    unique_df = spark.range(50_000).selectExpr("string(id) AS x")
    assert to_sorted_rows(approximate_top_values(unique_df, "x", 2, 0.001)) == [
        (1, "0", 1, 50_000),
        (2, "1", 1, 50_000),
    ]


def test_top_words_count_all_words_in_descriptions(spark, awkward_data, empty_data):
    words = run_sql(
        f"WITH {sql.CLEAN_LINES}, {sql.WORDS} SELECT word FROM words", awkward_data
    )
    counts = Counter(words["word"].to_pylist())
    top_df = approx_top_words(spark, awkward_data, count=3)
    assert sorted(top_df.collect()) == [
        (1, "JUG", 40, counts.total()),
        (2, "LAST", 9, counts.total()),
        (3, sorted(top_df.collect())[2].word, 8, counts.total()),
    ]
    assert approx_top_words(spark, empty_data).count() == 0

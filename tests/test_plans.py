"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyfold.catalog import all_jobs
from tallyfold.operators.encoding import build_sorted_vocabulary, with_category_codes
from tallyfold.operators.grouping import with_group_flags
from tallyfold.operators.ordering import with_row_index
from tallyfold.plans.measurements import saved
from tests.support import settings

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(job_name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            all_jobs()[job_name](spark, small_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("first_lines_preview", 0),
        ("score_with_fold_models", 0),
        ("one_hot_features", 0),
        ("country_month_spend", 1),
        ("retail_bubble_grid", 1),
        ("period_invoices", 1),
        ("missing_value_report", 1),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


@pytest.mark.parametrize("changed", [{}, LARGE_TABLE_SETTINGS])
@pytest.mark.parametrize(
    "report",
    [saved.first_fold_scores, saved.held_out_confusion, saved.fold_model_accuracy],
)
def test_held_out_reports_do_not_shuffle_feature_columns(
    spark, small_data, capsys, report, changed
):
    with settings(spark, changed):
        report(spark, small_data, folds=3).explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not re.search(
        r"features#|\bf\d+#", " ".join(exchange_inputs)
    )


def test_top_words_limit_is_applied_before_customer_shuffle(plan_of):
    plan = plan_of("customer_top_words")
    assert (
        re.search(r"WindowGroupLimit .*Partial", plan) and "SortAggregate" not in plan
    )


def test_encoding_uses_shuffle_join_only_for_high_cardinality_columns(spark, capsys):
    df = spark.range(5000).selectExpr(
        "id",
        "format_string('t%04d', id) ticket",
        "if(id % 2 = 0, 'female', 'male') sex",
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        vocabulary_df = build_sorted_vocabulary(df, ["ticket", "sex"])
        partition_ids = (
            vocabulary_df.withColumn("task", spark_partition_id()).toPandas().task
        )
        encoded_df = with_category_codes(
            df, vocabulary_df, ["ticket", "sex"], max_broadcast_bytes=1000
        )
        encoded_df.explain()
        codes = sorted(encoded_df.select("id", "ticket_code", "sex_code").collect())
    plan = capsys.readouterr().out
    assert "SortMergeJoin [ticket" in plan and "BroadcastHashJoin [sex" in plan
    assert partition_ids.value_counts().max() < 1250
    assert codes == [(i, i, i % 2) for i in range(5000)]


def test_skewed_key_is_distributed_across_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, -1, id) key", "id div 100 part"
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        results = [
            with_group_flags(df, "key", "id", has_zero=col("id") == 0),
            with_row_index(df, "position", ["id"], ranges=["part"], groups=["key"]),
        ]
        pdfs = [
            result.withColumn("task", spark_partition_id()).toPandas()
            for result in results
        ]
    assert all(pdf.task.value_counts().max() < 2500 for pdf in pdfs)
    assert (pdfs[0].has_zero == (pdfs[0].key == -1)).all()
    assert (pdfs[1].position == pdfs[1].id // 2 * (pdfs[1].key == -1)).all()

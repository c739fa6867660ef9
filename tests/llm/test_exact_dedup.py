"""Test radix-partitioned exact deduplication against a brute-force grouping of normalised texts."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from tallyfold.llm import jobs, sql
from tallyfold.llm.exact_dedup import (
    drop_exact_duplicates,
    group_identical_texts,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, settings


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def test_job_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        jobs.exact_copies(spark, small_data), sql.EXACT_DUPLICATES_SQL, small_data
    )


@pytest.mark.parametrize("max_group_bytes", [1, 1 << 20])
def test_edge_cases_match_brute_force_regardless_of_group_size_limit(
    spark, max_group_bytes
):
    prefix = "é" + generate_text(1, 100)
    texts = [
        prefix.encode()[:length].decode() for length in (31, 32, 33, 287, 288, 289)
    ] * 2
    texts += [
        prefix + "a",
        prefix + "b",
        prefix.replace(" ", " \n\t") + "a",
        " " * 99 + "a",
        "\na",
        "a",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, start=100))
    docs = add_conflicting_columns(
        documents(spark, rows), "kept group digit id bytes serial column_0"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        marked = mark_exact_duplicates(docs, max_group_bytes=max_group_bytes)
        actual = marked.select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows))
    assert marked.columns == [
        *docs.drop("kept").columns,
        "keep_id",
        "group_size",
        "kept",
    ]


def test_drop_duplicates_preserves_input_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [(2, "a b"), (1, "a  b"), (1, "a  b")]), "kept keep_id"
    )
    assert drop_exact_duplicates(docs).collect() == docs.collect()[1:2]


def test_large_duplicate_group_does_not_skew_partitions(spark):
    text = when(col("id") % 2 == 0, generate_text(0, 20)).otherwise(
        concat(lit("x" * 40), "id")
    )
    docs = spark.range(4000, numPartitions=8).select("id", text).toDF("doc_id", "text")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        marked = (
            mark_exact_duplicates(docs)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert marked.kept.sum() == 2001 and marked.task.value_counts().max() < 700


def test_text_is_not_grouped_with_its_prefix():
    texts = [b"a" * 32, b"a" * 32 + b"\0", b"", b"a" * 32, b""]
    assert sorted(group_identical_texts(texts)) == [[0, 3], [1], [2, 4]]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0

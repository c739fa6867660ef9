"""Test that word counting scales by adding partitions while keeping their size bounded."""

from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from tallyfold.operators import words
from tests.support import to_sorted_rows


def test_large_input_is_counted_in_bounded_partitions_with_same_result(
    spark, monkeypatch
):
    df = spark.range(6000, numPartitions=1).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 > 1 THEN id % 400 END key",
        "if(id % 400 = 7, null, format_string('w%d of w%d', id % 17, id % 29)) text",
    )
    expected = to_sorted_rows(words.count_words_by_key(df, "key", "text", "id", ["of"]))
    original_count_words = words._count_words
    partition_bytes = []

    def count_words_spy(input_df, *args):
        sizes_df = input_df.groupBy(spark_partition_id()).agg(
            F.sum(octet_length("text"))
        )
        partition_bytes.extend(size or 0 for _, size in sizes_df.collect())
        return original_count_words(input_df, *args)

    monkeypatch.setattr(words, "_count_words", count_words_spy)
    monkeypatch.setattr(words, "MAX_UNDEALT_BYTES", 16_000)
    monkeypatch.setattr(words, "TASK_TEXT_BYTES", 4000)
    assert (
        to_sorted_rows(words.count_words_by_key(df, "key", "text", "id", ["of"]))
        == expected
    )
    assert max(partition_bytes) < 8000 < sum(partition_bytes) / 5

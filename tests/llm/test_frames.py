"""Test the skew-aware left join that attaches per-key aggregates to the rows of large groups."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyfold.llm.frames import left_join_with_skew_handling
from tests.llm.corpora import sort_rows
from tests.support import settings

NO_OPTIMIZER_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.mark.parametrize("key", ["id div 3", "if(id % 2 = 0, -1, id)"])
def test_matches_plain_left_join_without_partition_skew(spark, key):
    df = spark.range(16_000, numPartitions=16).selectExpr(f"nullif({key}, 7) key", "id")
    key_counts = df.where("key % 5 != 0").groupBy("key").count()
    with settings(spark, NO_OPTIMIZER_SETTINGS):
        joined = left_join_with_skew_handling(df, key_counts, "key", "count")
        assert sort_rows(joined.collect()) == sort_rows(
            df.join(key_counts, "key", "left").collect()
        )
        partition_ids = joined.withColumn("task", spark_partition_id()).toPandas().task
    assert partition_ids.value_counts().max() < 1500


def test_keeps_left_rows_when_right_side_is_empty(spark):
    key_counts = spark.range(0).groupBy("id").count()
    joined = left_join_with_skew_handling(spark.range(2), key_counts, "id", "count")
    assert sort_rows(joined.collect()) == [(0, None), (1, None)]

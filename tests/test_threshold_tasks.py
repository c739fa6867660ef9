"""Tests that computing boosted tree thresholds scales by adding tasks, keeping task size bounded."""

from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tallyfold.learning.bin_edges import bin_edges
from tallyfold.plans.passengers import classifiers

NUM_ROWS = 6_400_000


def test_split_thresholds_use_all_rows_with_bounded_partition_size(spark, monkeypatch):
    partition_sizes = []

    def bin_edges_spy(blocks, splits, bins):
        by_partition = blocks.payloads.groupBy(spark_partition_id())
        partition_sizes.extend(
            size for _, size in by_partition.agg(F.sum(length("bytes"))).collect()
        )
        return bin_edges(blocks, splits, bins)

    monkeypatch.setattr(classifiers, "bin_edges", bin_edges_spy)
    # Synthetic data: 32 equally frequent ages and fares, one per bin.
    passengers_df = spark.range(NUM_ROWS).selectExpr(
        "id passenger_id",
        "id % 2 survived",
        "id % 32 age",
        f"id div {NUM_ROWS // 32} * 5 fare",
    )
    thresholds = classifiers._compute_split_thresholds(passengers_df)
    assert thresholds == {"age": list(range(31)), "fare": list(range(0, 155, 5))}
    assert sum(partition_sizes) >= 32 * NUM_ROWS and max(partition_sizes) < 34e6

"""MLlib training input scales by partition count rather than partition size."""

from pyspark.sql.functions import array, col, spark_partition_id

from tallyfold.learning import mllib


def test_distinct_training_rows_are_split_into_bounded_partitions(spark, monkeypatch):
    original_fit, partition_sizes = mllib._fit, []

    def fit_spy(estimator, examples, width):
        partition_sizes.extend(
            n for _, n in examples.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, examples, width)

    def with_features(df):
        return df.withColumn("features", array((col("id") % 2).cast("double")))

    monkeypatch.setattr(mllib, "_fit", fit_spy)
    monkeypatch.setattr(mllib, "MAX_TASK_VALUES", 300)
    df = spark.range(3000).selectExpr("id", "id % 2 label")
    scored_df = mllib.fit_predict_probability(
        mllib.boosted_trees(1, 1, 0.3, 0), with_features, df, df
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 400
    assert scored_df.filter("(probability > 0.5) = (label = 1)").count() == 3000

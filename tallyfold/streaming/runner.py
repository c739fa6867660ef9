"""Read input files as a stream and run streaming queries against a job's output directory."""

import heapq
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyfold.session import is_local, get_shuffle_partitions
from tallyfold.sources.csv_files import number_records, read_csv, with_file_metadata
from tallyfold.sources.folders import iter_data_files, is_file
from tallyfold.sources.keyed_table import KeyedTable
from tallyfold.sources.output import JobOutput
from tallyfold.sources.schemas import RECORD_COLUMNS, TableSpec
from tallyfold.sources.tables import (
    Inputs,
    get_csv_format,
    is_csv,
    read_parquet,
    repartition_if_small,
    resolve_table_path,
)

# Cap the files per micro-batch so that little work is lost if a job stops during a backlog.
FILES_PER_BATCH = 10_000
IDS_PER_BATCH = 10**12
# By default, Spark ignores files more than a week older than the newest file it has seen.
UNBOUNDED_MAX_FILE_AGE = "36500d"
# Approximate ratio of the data's size as text to its size in Parquet.
PARQUET_EXPANSION_FACTOR = 8

# State grows with the number of keys, so on a cluster keep it on executor disks, not on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    inputs: Inputs,
    table: TableSpec,
    files_per_batch: int,
    *,
    spread: bool = False,
) -> DataFrame:
    """Stream a table's Parquet or CSV files with its declared schema, like ``read_table``.

    Raw CSV records are returned as text lines; ``to_raw_records`` numbers them in each batch.
    """
    pattern = path = resolve_table_path(spark, inputs, table)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        folder, separator, name = path.rpartition("/")
        pattern = f"{folder}{separator}{{{name}}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNBOUNDED_MAX_FILE_AGE
    )
    if not is_csv(spark, path):
        if any(iter_data_files(spark, path)):
            # Fail fast on missing columns, which the stream would silently read as nulls.
            read_parquet(spark, path, table)
        df = reader.schema(table.ddl).parquet(pattern)
    elif table.columns == RECORD_COLUMNS:
        return with_file_metadata(reader.text(pattern))
    else:
        df = read_csv(spark, pattern, table, get_csv_format(inputs), stream=reader)
    return repartition_if_small(df, path) if spread else df


def estimate_max_batch_bytes(
    spark: SparkSession, inputs: Inputs, table: TableSpec, files_per_batch: int
) -> int:
    """Estimate the largest possible batch of a table's existing files, in bytes of text."""
    path = resolve_table_path(spark, inputs, table)
    sizes = heapq.nlargest(
        files_per_batch, (size for _, size in iter_data_files(spark, path))
    )
    return sum(sizes) * (1 if is_csv(spark, path) else PARQUET_EXPANSION_FACTOR)


def to_raw_records(batch: DataFrame, number: int) -> DataFrame:
    """Convert a batch to raw records, assigning text lines IDs that increase across batches."""
    if "record_id" in batch.columns:
        return batch
    record_id = col("record_id") + number * IDS_PER_BATCH
    return number_records(batch).withColumn("record_id", record_id)


def run_stream(
    writer: DataStreamWriter, out: JobOutput, every: str | None, min_partitions: int = 1
) -> None:
    """Process all available files or, if ``every`` is set, poll at that interval until stopped.

    A new query gets at least ``min_partitions`` state partitions; restarts keep the same count.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _with_rocksdb_state_store(out.spark), _with_min_shuffle_partitions(
        out.spark, min_partitions
    ):
        query = writer.trigger(**trigger).start(
            checkpointLocation=out.path("checkpoint")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def open_result_table(
    out: JobOutput, name: str, template: DataFrame, *keys: str
) -> KeyedTable:
    """Open a job's keyed result table with the schema of ``template``."""
    schema = ", ".join(f"{column} {data_type}" for column, data_type in template.dtypes)
    return KeyedTable(out.spark, out.path(name), schema, keys)


def upsert_streaming_aggregate(
    aggregate: DataFrame, table: KeyedTable, out: JobOutput, every: str | None
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows in each batch and return the stored table."""
    run_stream(
        aggregate.writeStream.outputMode("update").foreachBatch(table.upsert),
        out,
        every,
    )
    return table.read()


@contextmanager
def _with_min_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    original_count = get_shuffle_partitions(spark)
    if original_count >= count:
        yield
        return
    try:
        spark.conf.set("spark.sql.shuffle.partitions", count)
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_count)


@contextmanager
def _with_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset RocksDB settings on a cluster; started queries retain them."""
    defaults = {} if is_local(spark) else ROCKSDB_STATE_SETTINGS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

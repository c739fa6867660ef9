"""Single-pass aggregation: tasks reduce Arrow batches to NumPy values, and Spark merges them."""

import math
import pickle
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import BinaryType, LongType, StructType

# Maximum number of partial results merged by one task or by the driver.
FAN_IN = 16

PAYLOAD_SCHEMA = StructType().add("key", LongType()).add("payload", BinaryType())

Batches = Iterable[pa.RecordBatch]
KeyedValues = Iterable[tuple[int, Any]]


def arrow_to_matrix(arrays: pa.Array, num_cols: int) -> np.ndarray:
    """View a column of equal-length arrays as a matrix; null entries become NaN."""
    return (
        arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), num_cols)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """View the rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def encode(values: KeyedValues) -> Batches:
    """Serialize keyed NumPy values into record batches matching ``PAYLOAD_SCHEMA``."""
    for key, value in values:
        yield pa.record_batch(
            {"key": [key], "payload": [pickle.dumps(value, protocol=5)]}
        )


def decode(batches: Batches) -> KeyedValues:
    """Deserialize record batches matching ``PAYLOAD_SCHEMA`` into keyed values."""
    for batch in batches:
        for key, payload in zip(
            batch["key"].to_pylist(), batch["payload"], strict=True
        ):
            yield key, pickle.loads(payload.as_buffer())


def reduce_batches(
    rows: DataFrame,
    tasks: int,
    measure: Callable[[Batches], Iterable[Any]],
    merge: Callable[[Any, Any], Any],
) -> Any | None:
    """Run ``measure`` in at most ``tasks`` tasks and merge its output; return None if it is empty.

    Uses tree aggregation, so no task or driver receives more than ``FAN_IN`` results on average.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        return encode(_merge_by_key(((0, value) for value in measure(batches)), merge))

    def merge_partials(batches: Batches) -> Batches:
        return encode(_merge_by_key(decode(batches), merge))

    partials_df = rows.coalesce(tasks).mapInArrow(aggregate_partition, PAYLOAD_SCHEMA)
    while tasks > FAN_IN:
        tasks = math.ceil(tasks / FAN_IN)
        partials_df = partials_df.repartition(tasks).mapInArrow(
            merge_partials, PAYLOAD_SCHEMA
        )
    values = [value for _, value in decode(partials_df.toArrow().to_batches())]
    return reduce(merge, values) if values else None


def reduce_by_key(
    rows: DataFrame,
    tasks: int,
    measure: Callable[[Batches], KeyedValues],
    merge: Callable[[Any, Any], Any],
    finish: Callable[[int, Any], Any] | None = None,
) -> dict[int, Any]:
    """Merge the output of ``measure`` by key, applying ``finish`` to each total if provided.

    Merging runs on the executors, so the driver receives one value per key regardless of the task
    count. Partial results are merged in task order to keep floating-point rounding deterministic.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        return encode(_merge_by_key(measure(batches), merge))

    def merge_and_finalize(batches: Batches) -> Batches:
        totals = _merge_by_key(decode(batches), merge)
        return encode(
            (key, finish(key, total) if finish else total) for key, total in totals
        )

    partials_df = rows.coalesce(tasks).mapInArrow(aggregate_partition, PAYLOAD_SCHEMA)
    shuffled_df = partials_df.withColumn("task", spark_partition_id()).repartition(
        tasks, "key"
    )
    results_df = shuffled_df.sortWithinPartitions("task").mapInArrow(
        merge_and_finalize, PAYLOAD_SCHEMA
    )
    totals = dict(decode(results_df.toArrow().to_batches()))
    # Delete shuffle files now; otherwise every pass leaves them on disk until garbage collection.
    results_df.rdd.cleanShuffleDependencies()
    return totals


def add_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add counts using the smallest dtype that holds the sum, to reduce shuffle size."""
    min_dtype = np.min_scalar_type(int(left.max()) + int(right.max()))
    return np.add(left, right, dtype=min_dtype, casting="unsafe")


def _merge_by_key(values: KeyedValues, merge: Callable[[Any, Any], Any]) -> KeyedValues:
    merged: dict[int, Any] = {}
    for key, value in values:
        merged[key] = merge(merged[key], value) if key in merged else value
    return merged.items()

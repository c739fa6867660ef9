"""DataFrame utilities shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyfold.functions.values import quoted
from tallyfold.llm.texts import Texts
from tallyfold.session import get_shuffle_partitions
from tallyfold.sources.folders import new_scratch_path
from tallyfold.sources.output import write_table

# Slices of this size keep a task's working arrays in the CPU cache.
SLICE_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 16 << 20

Value = TypeVar("Value")


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    Unlike a checkpoint, this supports column pruning and gives Spark size statistics for joins.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "corpus"))


def broadcast_if_small(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint if ``row_bytes`` sums to at most ``MAX_BROADCAST_BYTES``.

    Larger DataFrames are returned unchanged and are shuffled when joined.
    """
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def left_join_with_skew_handling(
    rows: DataFrame, lookup: DataFrame, key: str, count: str
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key and that key's row count in ``count``.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys
    than partitions. Hot keys use a broadcast join, and only the remaining rows are shuffled. Both
    inputs may be scanned more than once.
    """
    total_rows, max_key_rows = (
        stat or 0 for stat in lookup.agg(F.sum(count), F.max(count)).first()
    )
    skew_threshold = total_rows // get_shuffle_partitions(rows.sparkSession)
    if max_key_rows <= skew_threshold:
        return rows.join(lookup, key, "left")
    hot_keys = broadcast(lookup.where(col(count) > skew_threshold))
    non_skewed = rows.join(hot_keys, key, "left_anti").join(lookup, key, "left")
    return non_skewed.unionByName(rows.join(hot_keys, key))


def broadcast_model(spark: SparkSession, model: Value) -> Callable[[], Value]:
    """Broadcast a fixed-size model and return a getter for it.

    Each worker deserialises the model once and caches it across tasks.
    """
    broadcast_var = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> Value:
        cache = broadcast_var.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["packed"])
        return cache["model"]

    return get_model


def with_struct_fields(
    rows: DataFrame, fields: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    # The explode makes Spark evaluate the struct once, however many filters and columns use it.
    with_struct = rows.select("*", explode(array(fields)).alias(temp_col))
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def map_text_batches(
    rows: DataFrame,
    text_col: str,
    batch_fn: Callable[[Texts], Sequence[Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of texts and add its results as columns.

    Only the text column is sent to the Python workers.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))
    get_batch_fn = broadcast_model(rows.sparkSession, batch_fn)

    @arrow_udf(result_schema)
    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in Texts.of(batch).slices(slice_bytes):
                results = zip(get_batch_fn()(texts), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(
        rows, measure_texts(text_or_empty(text_col).cast("binary")), result_schema.names
    )


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a row key from the id and a content hash, since ids may be null or duplicated."""
    return concat_ws(":", column(id_col), xxhash64(*map(column, content_cols)))


def deduplicate_by_row_key(
    rows: DataFrame, id_col: str, *content_cols: str
) -> DataFrame:
    """Return one row per ``row_key``, with all input columns nested in a ``row`` struct.

    Callers compute on narrow DataFrames and join back to this one, so texts are shuffled only once.
    """
    tiebreak_cols = [
        column(name).cast("string") for name in rows.drop(*content_cols).columns
    ]
    keyed = rows.select(
        row_key(id_col, *content_cols).alias("row_key"),
        xxhash64(*tiebreak_cols).alias("tie"),
        struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("tie"))
    return (
        keyed.withColumn("place", row_number)
        .where("place = 1")
        .select("row_key", "row")
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    value: str,
    order_cols: Sequence[str],
    bucket_col: str,
    group_col: str,
) -> DataFrame:
    """Add the exclusive running total of ``value`` within each group.

    ``bucket_col`` numbers consecutive ranges of a group's sort order. Sums are computed per bucket
    and offset by the totals of the preceding buckets, so a group need not fit in one partition.
    """
    bucket_totals = rows.groupBy(group_col, bucket_col).agg(F.sum(value).alias("total"))
    cumulative_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    offsets = bucket_totals.select(
        group_col, bucket_col, (cumulative_total - col("total")).alias("shift")
    )
    bucket_window = Window.partitionBy(group_col, bucket_col).orderBy(*order_cols)
    running_sum = F.sum(value).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = rows.join(offsets, [group_col, bucket_col])
    return with_offsets.withColumn(name, col("shift") + running_sum - col(value)).drop(
        "shift"
    )

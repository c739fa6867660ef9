"""Exact deduplication by most-significant-digit radix partitioning, comparing bytes, not hashes.

Texts are partitioned by their leading chunk of bytes (the radix digit), and each group recursively
by the next chunk, until it holds a single text or its texts are exhausted. Chunks grow eightfold
per level, so long duplicates need few levels. Oversized groups are split by Spark jobs that only
count. Once a group is small enough it is shuffled to a task, which continues the same recursion in
memory. An oversized group whose texts are exhausted is resolved by aggregation and never collected
into a single task.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyfold.llm.frames import (
    broadcast_if_small,
    materialise,
    text_or_empty,
    left_join_with_skew_handling,
)
from tallyfold.session import cached, checkpoint_dataframe, get_shuffle_partitions

RESULT_SCHEMA = "keep_id long, group_size long, kept boolean"
INITIAL_CHUNK_BYTES = 32
CHUNK_GROWTH_FACTOR = 8
MAX_CHUNK_BYTES = 8 << 20
# Estimated per-row overhead in a task, excluding the text itself.
ROW_BYTES = 100
BUCKET_KEYS = ["group", "digit"]


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, r"\s+", " ")


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    max_group_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group rows by normalised text and add ``keep_id``, ``group_size`` and ``kept`` to each row.

    Exactly one row per group is kept, even among fully identical rows: one with the smallest id,
    nulls last. Null text is treated as an empty string. Input columns named like the result columns
    are overwritten, and empty input produces empty output.

    A group is oversized if it exceeds ``max_group_bytes`` or the average shuffle partition size.
    This only determines whether it is split by Spark or in memory, and never affects the result.
    """
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    input_cols = docs.drop(*result_schema.names).columns
    internal_cols = [f"column_{index}" for index in range(len(input_cols))]
    col_mapping = dict(zip(map(str.lower, input_cols), internal_cols, strict=True))
    df = docs.drop(*result_schema.names).toDF(*internal_cols)
    doc_id = col(col_mapping[id_col.lower()]).cast("long")
    text = text_or_empty(col_mapping[text_col.lower()])
    sort_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(*[col(name).cast("string") for name in internal_cols]).alias("tie"),
    )

    small_groups, exhausted_groups = _partition_by_prefix(df, text, max_group_bytes)
    marked_small = (
        small_groups.repartition(*BUCKET_KEYS)
        .sortWithinPartitions("digit", "group", sort_key)
        .select(
            "*",
            doc_id.alias("id"),
            normalise_whitespace(text).cast("binary").alias("bytes"),
        )
        .mapInArrow(
            _deduplicate_small_groups,
            StructType(df.schema.fields + result_schema.fields),
        )
    )
    marked_oversized = [
        _mark_duplicate_groups(level_df, sort_key).select(
            *internal_cols, *result_schema.names
        )
        for level_df in exhausted_groups
    ]
    return reduce(DataFrame.union, marked_oversized, marked_small).toDF(
        *input_cols, *result_schema.names
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all input columns unchanged."""
    prefixed = docs.toDF(*[f"input_{name}" for name in docs.columns])
    marked = mark_exact_duplicates(
        prefixed, id_col=f"input_{id_col}", text_col=f"input_{text_col}"
    )
    return (
        marked.filter("kept")
        .drop(*StructType.fromDDL(RESULT_SCHEMA).names)
        .toDF(*docs.columns)
    )


def group_identical_texts(texts: Sequence[bytes]) -> Iterator[list[int]]:
    """Yield the indices of each group of identical texts, in ascending order within a group."""
    pending = [(range(len(texts)), 0, INITIAL_CHUNK_BYTES)]
    while pending:
        indices, start, width = pending.pop()
        buckets = defaultdict(list)
        for index in indices:
            buckets[texts[index][start : start + width]].append(index)
        for chunk, bucket in buckets.items():
            if len(bucket) == 1 or len(chunk) < width:
                yield bucket
            else:
                pending.append((bucket, *_next_chunk_range(start, width)))


def _next_chunk_range(start: int, width: int) -> tuple[int, int]:
    return start + width, min(width * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)


def _extract_text_chunk(text: Column, start: int, width: int) -> Column:
    if start == 0:
        # The first chunk is computed for every row, so normalise only the prefix it needs.
        text = regexp_extract(text, rf"(?s)^(?:\s+|.){{0,{width}}}", 0)
    return substring(normalise_whitespace(text).cast("binary"), start + 1, width)


def _partition_by_prefix(
    df: DataFrame, text: Column, max_group_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows of small groups and, per level, of oversized groups with no text left."""
    pending = df.withColumn("group", lit(0).cast("long"))
    start = 0
    width = INITIAL_CHUNK_BYTES
    is_oversized = None
    small_groups, exhausted_groups = [], []
    while True:
        chunked = pending.withColumn("digit", _extract_text_chunk(text, start, width))
        group_bytes = F.sum(octet_length(text) + lit(ROW_BYTES).cast("long")).alias(
            "bytes"
        )
        with cached(
            chunked.groupBy(BUCKET_KEYS).agg(count("*").alias("rows"), group_bytes)
        ) as group_sizes:
            if is_oversized is None:
                is_oversized = _is_oversized_group(group_sizes, max_group_bytes)
            child_id = monotonically_increasing_id().alias("child")
            oversized_keys = materialise(
                group_sizes.filter(is_oversized).select(*BUCKET_KEYS, child_id)
            )
        if oversized_keys.isEmpty():
            return (
                reduce(DataFrame.unionByName, small_groups, chunked),
                exhausted_groups,
            )
        oversized_keys = broadcast_if_small(oversized_keys, length("digit") + ROW_BYTES)
        small_groups.append(chunked.join(oversized_keys, BUCKET_KEYS, "left_anti"))
        regrouped = checkpoint_dataframe(
            chunked.join(oversized_keys, BUCKET_KEYS).select(
                *df.columns,
                col("child").alias("group"),
                (length("digit") < width).alias("ended"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        exhausted_groups.append(regrouped.filter("ended"))
        pending = regrouped.filter("NOT ended").drop("ended", "serial")
        start, width = _next_chunk_range(start, width)


def _is_oversized_group(group_sizes: DataFrame, max_group_bytes: int) -> Column:
    num_partitions = get_shuffle_partitions(group_sizes.sparkSession)
    total_rows, total_bytes = (
        total or 0 for total in group_sizes.agg(F.sum("rows"), F.sum("bytes")).first()
    )
    exceeds_byte_limit = col("bytes") > min(
        total_bytes / num_partitions, max_group_bytes
    )
    return (col("rows") > 1) & (
        exceeds_byte_limit | (col("rows") > total_rows / num_partitions)
    )


def _mark_duplicate_groups(duplicates: DataFrame, sort_key: Column) -> DataFrame:
    """Mark groups known to hold identical texts, without requiring their rows to be co-located."""
    representatives = duplicates.groupBy("group").agg(
        F.min(sort_key.withField("serial", col("serial"))).alias("head"),
        count("*").alias("group_size"),
    )
    return left_join_with_skew_handling(
        duplicates, materialise(representatives), "group", "group_size"
    ).withColumns(
        {"keep_id": col("head.id"), "kept": col("serial") == col("head.serial")}
    )


def _deduplicate_small_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in filter(len, _rebatch_by_group(batches)):
        keep_indices, group_sizes = np.zeros((2, len(table)), np.int64)
        for indices in group_identical_texts(table["bytes"].to_pylist()):
            keep_indices[indices], group_sizes[indices] = indices[0], len(indices)
        yield from (
            table.drop_columns([*BUCKET_KEYS, "id", "bytes"])
            .append_column("keep_id", table["id"].take(keep_indices))
            .append_column("group_size", pa.array(group_sizes))
            .append_column("kept", pa.array(keep_indices == np.arange(len(table))))
            .to_batches()
        )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group spans more than one output table."""
    buffer, buffered_key = [], None
    for batch in filter(len, batches):
        last_key = [batch[name][-1] for name in BUCKET_KEYS]
        in_last_group = pc.and_(
            *map(pc.equal, batch.select(BUCKET_KEYS).columns, last_key)
        )
        if last_key != buffered_key:
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, in_last_group.false_count)]
            )
            buffer, buffered_key = [], last_key
        buffer.append(batch.filter(in_last_group))
    if buffer:
        yield pa.Table.from_batches(buffer)

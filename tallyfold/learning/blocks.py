"""Training data cached on the executors as dense blocks for repeated passes.

The source is scanned once and repartitioned evenly across tasks. Each later pass runs matrix
operations on a few megabytes at a time. A lost block is recomputed like any other cached partition.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tallyfold.learning import byte_rows, passes
from tallyfold.session import cached

BLOCK_ROWS = 4096
# Tasks should be large enough to amortize startup overhead, but small enough (256 MB) to be cheap
# to retry and to keep stragglers from leaving executors idle.
MIN_TASK_VALUES = 400_000
MAX_TASK_VALUES = 32_000_000


class Block(NamedTuple):
    """A batch of rows: features, labels, ids, shuffle keys, and a role per fold layout.

    Within a layout, role 0 marks the holdout set. Other roles are the fold numbers of the
    remaining rows.
    """

    features: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    keys: np.ndarray
    roles: np.ndarray


# Maps row keys and labels to roles (fold assignments).
RoleRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Split(NamedTuple):
    """A train/test split that tests on one role of a layout and trains on its other folds."""

    layout: int = 0
    role: int = 0

    def trains(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the block's training rows."""
        roles = block.roles[:, self.layout]
        return (roles != 0) & (roles != self.role)

    def tests(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the block's test rows."""
        return block.roles[:, self.layout] == self.role


class _BlockSource(NamedTuple):
    """An input DataFrame and the function that converts its Arrow batches to block arrays."""

    rows: DataFrame
    arrays: Callable[[passes.Batches], Iterator[tuple]]


@dataclass(frozen=True)
class BlockDataset:
    """A distributed dataset of blocks. Use it as a context manager to cache it across passes."""

    payloads: DataFrame
    empty: tuple[np.ndarray, ...]
    tasks: int
    role_rule: RoleRule
    unpacked: _BlockSource | None = None
    held: ExitStack = field(default_factory=ExitStack)

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        num_features: int,
        expected_rows: int,
        keys: Sequence[Column] = (),
        min_task_values: int = MIN_TASK_VALUES,
        max_task_values: int = MAX_TASK_VALUES,
    ) -> Self:
        """Pack ``id``, ``label``, ``features`` (no missing values) and integer ``keys`` as blocks.

        Every row is a training row of the default split unless reassigned with ``with_roles``.
        ``expected_rows`` is only used to size the tasks and may be an estimate.
        """
        num_keys = len(keys)
        num_values = expected_rows * num_features
        num_tasks = task_count(df, num_values, min_task_values, max_task_values)
        input_df = df.select(
            "id",
            "features",
            col("label").cast("double"),
            array(*keys).cast("array<bigint>").alias("keys"),
        )
        input_df = input_df.repartition(num_tasks, "id").sortWithinPartitions("id")

        def to_blocks(batches: passes.Batches) -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ROWS):
                    chunk = batch.slice(start, BLOCK_ROWS)
                    features = passes.arrow_to_matrix(chunk["features"], num_features)
                    chunk_keys = passes.arrow_to_matrix(chunk["keys"], num_keys)
                    yield features, chunk["label"].to_numpy(), chunk[
                        "id"
                    ].to_numpy(), chunk_keys

        payloads = input_df.mapInArrow(
            lambda b: byte_rows.encode(to_blocks(b)), byte_rows.SCHEMA
        )
        empty = (
            np.zeros((0, num_features)),
            np.zeros(0),
            np.zeros(0, int),
            np.zeros((0, num_keys), int),
        )
        return cls(
            payloads,
            empty,
            num_tasks,
            _assign_all_to_train,
            _BlockSource(input_df, to_blocks),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that owns this dataset."""
        return self.payloads.sparkSession

    @property
    def width(self) -> int:
        """The number of features."""
        return self.empty_block().features.shape[1]

    @property
    def layouts(self) -> int:
        """The number of fold layouts."""
        return self.empty_block().roles.shape[1]

    def empty_block(self) -> Block:
        """Return a zero-row block with the same column dimensions as this dataset's blocks."""
        return _build_block(self.role_rule, *self.empty)

    def with_roles(self, role_rule: RoleRule) -> Self:
        """Return a view of the same cached rows with different fold assignments."""
        return replace(self, role_rule=role_rule)

    def with_features(self, transform_fn: Callable[[np.ndarray], np.ndarray]) -> Self:
        """Return a copy with transformed features, cached until this dataset is unpersisted."""

        def transform_block(arrays: tuple) -> tuple:
            return transform_fn(arrays[0]), *arrays[1:]

        def transform_partition(batches: passes.Batches) -> passes.Batches:
            return byte_rows.encode(map(transform_block, byte_rows.decode(batches)))

        payloads = self.payloads.mapInArrow(transform_partition, byte_rows.SCHEMA)
        self.held.enter_context(cached(payloads))
        return replace(
            self, payloads=payloads, empty=transform_block(self.empty), unpacked=None
        )

    def rows(self, *, features: bool = True) -> DataFrame:
        """Unpack blocks to ``id``, ``label`` and ``features`` without rescanning the source."""

        def unpack(batches: passes.Batches) -> passes.Batches:
            for matrix, labels, ids, _ in byte_rows.decode(batches):
                columns = {"id": ids, "label": labels.astype(np.int32)}
                if features:
                    columns["features"] = passes.matrix_to_arrow(matrix)
                yield pa.record_batch(columns)

        schema = "id bigint, label int" + (
            ", features array<double>" if features else ""
        )
        return self.payloads.mapInArrow(unpack, schema)

    def total(
        self,
        map_fn: Callable[[Block], Any],
        merge_fn: Callable[[Any, Any], Any] = np.add,
    ) -> Any:
        """Map each block and reduce the results in one pass. Only suitable for small results."""
        source_df, to_arrays = self._source()
        read = partial(_read_blocks, self.role_rule, to_arrays)
        result = passes.reduce_batches(
            source_df, self.tasks, lambda batches: map(map_fn, read(batches)), merge_fn
        )
        return map_fn(self.empty_block()) if result is None else result

    def total_by_key(
        self,
        map_fn: Callable[[Block], passes.KeyedValues],
        merge_fn: Callable[[Any, Any], Any],
        finalize_fn: Callable[[int, Any], Any] | None = None,
    ) -> dict[int, Any]:
        """Map each block and reduce by key on the executors, applying ``finalize_fn`` if given."""
        source_df, to_arrays = self._source()
        read = partial(_read_blocks, self.role_rule, to_arrays)

        def map_partition(batches: passes.Batches) -> passes.KeyedValues:
            for block in read(batches):
                yield from map_fn(block)

        return passes.reduce_by_key(
            source_df, self.tasks, map_partition, merge_fn, finalize_fn
        )

    def class_counts(self, splits: Sequence[Split]) -> np.ndarray:
        """Count each split's training rows per class (labels 0 and 1)."""

        def count_labels(block: Block) -> np.ndarray:
            labels = block.labels.astype(int)
            return np.array(
                [np.bincount(labels[s.trains(block)], minlength=2) for s in splits]
            )

        return self.total(count_labels)

    def _source(self) -> _BlockSource:
        """Use the serialized blocks if cached; otherwise build blocks in the pass's own worker.

        Serializing them for a single pass would hold every block in a second Python worker per
        task.
        """
        if self.unpacked and not self.payloads.is_cached:
            return self.unpacked
        return _BlockSource(self.payloads, byte_rows.decode)

    def __enter__(self) -> Self:
        self.held.enter_context(cached(self.payloads))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.held.close()


def task_count(
    df: DataFrame,
    num_values: int,
    min_task_values: int = MIN_TASK_VALUES,
    max_task_values: int = MAX_TASK_VALUES,
) -> int:
    """Return the task count: one per core, fewer for small inputs (minimum 2), more for large."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_tasks = max(num_cores, math.ceil(num_values / max_task_values))
    return max(2, min(max_tasks, math.ceil(num_values / min_task_values)))


def _assign_all_to_train(keys: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.ones((len(labels), 1), int)


def _build_block(
    role_rule: RoleRule,
    features: np.ndarray,
    labels: np.ndarray,
    ids: np.ndarray,
    keys: np.ndarray,
) -> Block:
    return Block(features, labels, ids, keys, role_rule(keys, labels))


def _read_blocks(
    role_rule: RoleRule, read: Callable, batches: passes.Batches
) -> Iterator[Block]:
    return (_build_block(role_rule, *arrays) for arrays in read(batches))

"""Data-parallel Adam (Kingma and Ba, 2015) that trains several networks in each pass over the data.

Executors sum the gradients of their rows, which gives the same update as single-machine training.
"""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence, shiftright

from tallyfold.learning import passes
from tallyfold.learning.blocks import BlockDataset, task_count
from tallyfold.learning.network import Layers, LossCalculator, Regulariser
from tallyfold.operators.sampling import shuffle_key
from tallyfold.sources.folders import child, exists, temporary_folder

FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-7


class BatchMetrics(NamedTuple):
    """A network's metrics on a batch before the update. The loss excludes regularisation."""

    rows: int
    loss: float
    accuracy: float


@dataclass(frozen=True)
class AdamState:
    """A network's training state: layers, first and second moments, and per-step metrics."""

    regulariser: Regulariser
    layers: Layers
    first: Layers
    second: Layers
    history: list[BatchMetrics]

    @classmethod
    def start(cls, layers: Layers, regulariser: Regulariser) -> Self:
        """Create the initial training state for the given layers."""
        zeros = [np.zeros_like(layer) for layer in layers]
        return cls(regulariser, layers, zeros, zeros, [])

    @property
    def width(self) -> int:
        """The number of input features."""
        return self.layers[0].shape[1] - 1

    def stepped(self, loss_sums: np.ndarray, learning_rate: float) -> Self:
        """Return the state after one bias-corrected update from ``compute_loss_sums`` output."""
        row_count = max(loss_sums[0], 1)
        step = len(self.history) + 1
        gradients = np.split(
            loss_sums[3:] / row_count,
            np.cumsum([layer.size for layer in self.layers[:-1]]),
        )
        layers, first_moments, second_moments = [], [], []
        for i, layer in enumerate(self.layers):
            gradient = gradients[i].reshape(layer.shape)
            is_hidden = i < len(self.layers) - 1
            if is_hidden:
                gradient[:, 1:] += self.regulariser.slope(layer[:, 1:])
            first_moments.append(
                FIRST_DECAY * self.first[i] + (1 - FIRST_DECAY) * gradient
            )
            second_moments.append(
                SECOND_DECAY * self.second[i] + (1 - SECOND_DECAY) * gradient**2
            )
            denominator = (
                np.sqrt(second_moments[-1] / (1 - SECOND_DECAY**step)) + EPSILON
            )
            layers.append(
                layer
                - learning_rate
                * (first_moments[-1] / (1 - FIRST_DECAY**step))
                / denominator
            )
            if is_hidden:
                layers[-1][:, 1:] = self.regulariser.capped(layers[-1][:, 1:])
        history = [
            *self.history,
            BatchMetrics(int(loss_sums[0]), *(loss_sums[1:3] / row_count).tolist()),
        ]
        return replace(
            self,
            layers=layers,
            first=first_moments,
            second=second_moments,
            history=history,
        )


def evaluate_networks(
    blocks: BlockDataset, networks: Sequence[AdamState]
) -> np.ndarray:
    """Return each network's loss sums (see ``compute_loss_sums``) over all rows, in one pass."""
    loss_calculator = _build_loss_calculator(networks)
    return blocks.total(lambda block: loss_calculator(block.features, block.labels))


def train_on_all(
    blocks: BlockDataset,
    networks: Sequence[AdamState],
    steps: int,
    learning_rate: float,
) -> list[AdamState]:
    """Run ``steps`` full-batch training steps."""
    for _ in range(steps):
        networks = _apply_optimizer_step(
            networks, evaluate_networks(blocks, networks), learning_rate
        )
    return list(networks)


def train_on_batches(
    rows: DataFrame,
    row_count: int,
    networks: Sequence[AdamState],
    learning_rates: Sequence[float],
    batch_rows: int,
    seed: int,
) -> list[AdamState]:
    """Run one step per learning rate, on shuffled mini-batches that together cover every row.

    ``rows`` must have ``id``, ``label`` and ``features`` columns. Training uses the fewest whole
    epochs that give an average batch size of at least ``batch_rows``. A single shuffle writes the
    data partitioned by step, with one file per task, so each step runs in parallel and reads only
    its own batch.
    """
    if batch_rows < 1:
        raise ValueError("a batch needs at least one row")
    if not row_count or not learning_rates:
        return list(networks)
    spark = rows.sparkSession
    steps = len(learning_rates)
    num_features = networks[0].width
    epochs = math.ceil(steps * batch_rows / row_count)
    num_tasks = task_count(rows, math.ceil(row_count * epochs / steps) * num_features)
    shuffled_df = _assign_batches(rows, steps, epochs, num_tasks, seed)
    reader = spark.read.schema(shuffled_df.drop("step", "share").schema)
    reader = reader.option("recursiveFileLookup", True)

    def read_batch(path: str) -> DataFrame | None:
        return reader.parquet(path) if exists(spark, path) else None

    with temporary_folder(spark) as temp_dir, ThreadPoolExecutor(1) as prefetch_pool:
        shuffled_df.write.partitionBy("step", "share").parquet(
            child(temp_dir, "batches")
        )
        paths = [child(temp_dir, "batches", f"step={step}") for step in range(steps)]
        # Prefetch the file listings of later batches while earlier steps run.
        for batch, learning_rate in zip(
            prefetch_pool.map(read_batch, paths), learning_rates, strict=True
        ):
            networks = _apply_optimizer_step(
                networks, _evaluate_batch(batch, num_tasks, networks), learning_rate
            )
    return list(networks)


def _assign_batches(
    rows: DataFrame, steps: int, epochs: int, num_tasks: int, seed: int
) -> DataFrame:
    """Concatenate the shuffled epochs and split them into ``steps`` batches of similar size."""
    global_bucket = col("epoch") * steps + pmod("key", lit(steps))
    batched_df = (
        rows.withColumn(
            "epoch", explode(sequence(lit(0), lit(epochs - 1).cast("bigint")))
        )
        .withColumn("key", shuffle_key("id", seed, col("epoch")))
        .withColumn("step", floor(global_bucket / epochs).cast("int"))
        .withColumn("share", pmod(shiftright("key", 32), lit(num_tasks)))
    )
    sorted_df = batched_df.repartition("step", "share").sortWithinPartitions(
        "step", "share", "key"
    )
    return sorted_df.select("step", "share", "label", "features")


def _evaluate_batch(
    batch: DataFrame | None, num_tasks: int, networks: Sequence[AdamState]
) -> np.ndarray:
    loss_calculator = _build_loss_calculator(networks)
    num_features = networks[0].width
    if batch is None:
        return loss_calculator(np.zeros((0, num_features)), np.zeros(0))

    def compute_partial_sums(arrow_batches: passes.Batches) -> Iterator[np.ndarray]:
        for arrow_batch in arrow_batches:
            yield loss_calculator(
                passes.arrow_to_matrix(arrow_batch["features"], num_features),
                arrow_batch["label"].to_numpy(),
            )

    return passes.reduce_batches(batch, num_tasks, compute_partial_sums, np.add)


def _apply_optimizer_step(
    networks: Sequence[AdamState], loss_sums: np.ndarray, learning_rate: float
) -> list[AdamState]:
    return [
        network.stepped(sums, learning_rate)
        for network, sums in zip(networks, loss_sums, strict=True)
    ]


def _build_loss_calculator(networks: Sequence[AdamState]) -> LossCalculator:
    """Build a loss calculator that avoids serializing optimizer state to the executors."""
    return LossCalculator(
        [(network.layers, network.regulariser) for network in networks]
    )

"""Full-batch training with checkpoints, so an interrupted run resumes to the same result."""

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession

from tallyfold.learning.blocks import BlockDataset
from tallyfold.learning.network_training import AdamState, BatchMetrics, train_on_all
from tallyfold.operators.versions import content_fingerprint
from tallyfold.small_tables import collect_at_most, create_literal_table
from tallyfold.sources.folders import child, list_complete_versions
from tallyfold.sources.output import write_table

SAVE_EVERY = 50

_MATRICES_TYPE = "array<array<array<double>>>"
CHECKPOINT_SCHEMA = (
    f"position int, layers {_MATRICES_TYPE}, first {_MATRICES_TYPE}, second {_MATRICES_TYPE}, "
    "history array<struct<rows:bigint,loss:double,accuracy:double>>"
)


def train_with_checkpoints(
    spark: SparkSession,
    blocks: BlockDataset,
    networks: Sequence[AdamState],
    steps: int,
    rate: float,
    folder: str,
) -> list[AdamState]:
    """Train up to step ``steps``, resuming from the latest complete checkpoint in ``folder``.

    Checkpoints are keyed by a fingerprint of the data, initial networks and learning rate, so
    changing any of them restarts training from scratch.
    """
    folder = child(
        folder, _fingerprint(content_fingerprint(blocks.rows()), networks, rate)
    )
    completed_steps = max(
        (step for step in list_complete_versions(spark, folder) if step <= steps),
        default=0,
    )
    if completed_steps:
        networks = _load_checkpoint(
            spark, child(folder, str(completed_steps)), networks
        )
    while completed_steps < steps:
        steps_to_run = min(SAVE_EVERY, steps - completed_steps)
        networks = train_on_all(blocks, networks, steps_to_run, rate)
        completed_steps = completed_steps + steps_to_run
        _save_checkpoint(spark, child(folder, str(completed_steps)), networks)
    return list(networks)


def _fingerprint(rows: str, networks: Sequence[AdamState], rate: float) -> str:
    initial_state = [
        (n.regulariser, [layer.tolist() for layer in n.layers]) for n in networks
    ]
    return hashlib.sha256(repr((rows, rate, initial_state)).encode()).hexdigest()[:16]


def _save_checkpoint(
    spark: SparkSession, path: str, networks: Sequence[AdamState]
) -> None:
    rows = []
    for position, network in enumerate(networks):
        state = (network.layers, network.first, network.second)
        rows.append(
            (
                position,
                *[[m.tolist() for m in matrices] for matrices in state],
                network.history,
            )
        )
    write_table(create_literal_table(spark, rows, CHECKPOINT_SCHEMA).coalesce(1), path)


def _load_checkpoint(
    spark: SparkSession, path: str, networks: Sequence[AdamState]
) -> list[AdamState]:
    checkpoint_df = spark.read.schema(CHECKPOINT_SCHEMA).parquet(path)
    rows = sorted(collect_at_most(checkpoint_df, len(networks), "networks in training"))
    return [
        AdamState(
            network.regulariser,
            *[
                list(map(np.array, matrices))
                for matrices in (row.layers, row.first, row.second)
            ],
            [BatchMetrics(*entry) for entry in row.history],
        )
        for network, row in zip(networks, rows, strict=True)
    ]

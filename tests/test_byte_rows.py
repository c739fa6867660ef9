"""Cached blocks stream to Python in Arrow batches of a few megabytes, regardless of task size."""

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.learning import byte_rows
from tallyfold.learning.blocks import BlockDataset


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_encode_decode_round_trips_for_any_batch_size(batch_rows):
    values = [np.arange(float(size)) for size in (0, 20_000, 3, 700)]
    table = pa.Table.from_batches(byte_rows.encode(values)).combine_chunks()
    decoded = byte_rows.decode(table.to_batches(batch_rows))
    assert all(np.array_equal(*pair) for pair in zip(decoded, values, strict=True))
    assert not list(byte_rows.decode([]))


def test_large_partition_is_split_into_small_batches(spark, monkeypatch):
    def measure_batches(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    monkeypatch.setattr("tallyfold.learning.blocks.task_count", lambda *_: 1)
    df = spark.range(30_000).selectExpr(
        "id", "0 label", "array_repeat(id / 2, 100) features"
    )
    with BlockDataset.pack(df, 100, 30_000) as blocks:
        sizes = [
            row.size
            for row in blocks.payloads.mapInArrow(
                measure_batches, "size long"
            ).collect()
        ]
    assert sum(sizes) > 24e6 and max(sizes) < 6e6

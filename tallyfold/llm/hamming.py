"""Connect all 64-bit fingerprints within a Hamming radius by searching sharded BK-trees.

If the bits are split into r + 1 blocks, two fingerprints within radius r match on at least one
block. Fingerprints are bucketed by each block, and a query searches only the trees of its own
buckets. A large bucket is sharded into several trees, and a very large one is recursively bucketed
by its remaining bits. Buckets are never truncated, so no match is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallyfold.llm.bk_trees import Forest
from tallyfold.llm.components import DisjointSets
from tallyfold.llm.frames import broadcast_if_small, materialise
from tallyfold.llm.texts import lengths_to_offsets, offsets_to_segment_ids
from tallyfold.small_tables import collect_at_most

FINGERPRINT_BITS = 64
BUCKET_KEYS = ["mask", "key"]
SHARD_KEYS = [*BUCKET_KEYS, "shard"]
MAX_SHARDS_PER_BUCKET = 8
NODE_BYTES, TREE_BYTES = 16, 128


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tree_nodes: int
) -> DataFrame:
    """Return edges ``(one, other)`` with the same connectivity as all pairs within ``radius``.

    Values in the ``fingerprint`` column must be distinct. ``tree_nodes`` is the approximate maximum
    tree size. Trees are joined to the queries by shard, using a broadcast join if their measured
    size allows it and a shuffle join otherwise.
    """
    if not 0 <= radius < FINGERPRINT_BITS or tree_nodes < 1:
        raise ValueError(
            f"radius must lie in [0, {FINGERPRINT_BITS}) and tree_nodes be positive"
        )
    assignments = _assign_shards(fingerprints, radius, tree_nodes)
    shards = assignments.groupBy(SHARD_KEYS).agg(
        collect_set("fingerprint").alias("values"), F.max("shards").alias("shards")
    )
    shards = shards.filter("size(values) > 1 OR shards > 1")
    build_trees_udf = arrow_udf(_build_bk_trees, "array<long>")
    trees = materialise(
        shards.select(*SHARD_KEYS, "values", build_trees_udf("values").alias("edges"))
    )
    # Edges are undirected, so each shard only queries its own tree and those of earlier shards.
    target_shard = explode(sequence(lit(0), "shard")).alias("shard")
    queries = trees.select(*BUCKET_KEYS, target_shard, col("values").alias("probes"))
    trees = broadcast_if_small(trees, size("values") * NODE_BYTES + TREE_BYTES)
    search_inputs = queries.join(trees, SHARD_KEYS).select("probes", "values", "edges")
    return search_inputs.mapInArrow(
        partial(_search_bk_trees, radius=radius), "one long, other long"
    )


def refine_mask(mask: int, radius: int) -> list[int]:
    """Return ``radius + 1`` signed 64-bit masks, each adding a block of unset bits to ``mask``."""
    free_bits = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(FINGERPRINT_BITS)
    ]
    free_bits = [bit for bit in free_bits if not mask & bit]
    return [mask + sum(free_bits[block :: radius + 1]) for block in range(radius + 1)]


def _assign_shards(fingerprints: DataFrame, radius: int, tree_nodes: int) -> DataFrame:
    """Assign each fingerprint to one shard in each of its buckets."""
    # A bucket larger than 2 ** radius has more than radius free bits, so every refined mask
    # gains at least one bit.
    within_limit = col("count") <= max(tree_nodes * MAX_SHARDS_PER_BUCKET, 2.0**radius)
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("coarse"))
    masks, assignments = [0], []
    while masks:
        refined_masks = [
            lit(refine_mask(mask, radius)).cast("array<long>") for mask in masks
        ]
        refinement_map = map_from_arrays(
            lit(masks).cast("array<long>"), array(*refined_masks)
        )
        with_masks = pending.select(
            "fingerprint", explode(refinement_map[col("coarse")]).alias("mask")
        )
        bucketed = with_masks.withColumn("key", expr("fingerprint & mask"))
        large_buckets = materialise(
            bucketed.groupBy(BUCKET_KEYS).count().filter(col("count") > tree_nodes)
        )
        with_counts = bucketed.join(large_buckets, BUCKET_KEYS, "left").fillna(
            {"count": 1}
        )
        assignments.append(with_counts.filter(within_limit))
        masks_to_refine = large_buckets.filter(~within_limit).select("mask").distinct()
        masks = [
            row.mask
            for row in collect_at_most(
                masks_to_refine, len(masks) * (radius + 1), "masks"
            )
        ]
        if masks:
            oversized = with_counts.filter(~within_limit).select(
                "fingerprint", col("mask").alias("coarse")
            )
            pending = materialise(oversized.distinct())
    num_shards = ceil(col("count") / tree_nodes)
    return reduce(DataFrame.union, assignments).withColumns(
        {"shards": num_shards, "shard": pmod(xxhash64("fingerprint"), num_shards)}
    )


def _flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def _build_bk_trees(values: pa.Array) -> pa.Array:
    forest = Forest.grow(*_flatten_list_array(values))
    return pa.ListArray.from_arrays(forest.bounds, forest.edges)


def _search_bk_trees(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree and reduce each batch's matches to at most one edge per fingerprint."""
    for batch in batches:
        (values, offsets), (queries, query_offsets) = _flatten_list_array(
            batch["values"]
        ), _flatten_list_array(batch["probes"])
        forest = Forest(values, batch["edges"].flatten().to_numpy(), offsets)
        unique_values, codes = np.unique(
            np.concatenate([values, queries]), return_inverse=True
        )
        union_find = DisjointSets(len(unique_values))
        for query_indices, match_indices in forest.search(
            queries, offsets_to_segment_ids(query_offsets), radius
        ):
            union_find.link(codes[len(values) + query_indices], codes[match_indices])
        roots = unique_values[union_find.roots(np.arange(len(unique_values)))]
        is_non_root = roots != unique_values
        yield pa.record_batch(
            {"one": roots[is_non_root], "other": unique_values[is_non_root]}
        )

"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct
from xxhash import xxh64_intdigest

from tallyfold.llm.components import connected_components
from tallyfold.llm.frames import (
    column,
    row_key,
    deduplicate_by_row_key,
    materialise,
    left_join_with_skew_handling,
    map_text_batches,
)
from tallyfold.llm.hamming import FINGERPRINT_BITS, find_hamming_edges
from tallyfold.llm.texts import Texts

HASH_SEED = 42
# Hash shingles in chunks small enough that the per-bit counts cannot overflow uint16.
SHINGLE_CHUNK_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. Only ASCII letters are
    lower-cased. A text shorter than a shingle is one shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = len(words) - shingle_size + 1
    for _ in range(0, num_shingles, SHINGLE_CHUNK_SIZE):
        bits = np.unpackbits(
            np.fromiter(islice(hashes, SHINGLE_CHUNK_SIZE), np.uint64).view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_nodes: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` and ``component_size``.

    Clusters are the connected components of the graph that links fingerprints within a Hamming
    distance of ``max_distance``. A component's id is its smallest non-null row id, or null if there
    is none. Null texts and texts with no words have fingerprint 0 and are clustered like any other.
    Duplicate rows are counted separately, other columns are ignored, and empty input gives empty
    output. ``tree_nodes`` never affects the result.
    """
    clusters_df = _assign_clusters(
        docs, shingle_words, max_distance, tree_nodes, id_col, text_col
    )
    return clusters_df.select(
        col("id").alias(id_col),
        "fingerprint",
        col("head.id").alias("component_id"),
        col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_nodes: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``cluster_near_duplicates`` cluster.

    The row with the smallest id is kept, with nulls ordered last. If that row has duplicates, only
    one copy is kept.
    """
    clusters_df = _assign_clusters(
        docs, shingle_words, max_distance, tree_nodes, id_col, text_col
    )
    representatives_df = (
        clusters_df.filter("row_key = head.row_key").select("row_key").distinct()
    )
    return (
        deduplicate_by_row_key(docs, id_col, text_col)
        .join(representatives_df, "row_key", "left_semi")
        .select("row.*")
    )


def _compute_fingerprints(texts: Texts, shingle_words: int) -> list[list[int]]:
    return [[fingerprint(text, shingle_words) for text in texts]]


def _assign_clusters(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    tree_nodes: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Annotate each row with its cluster's representative (``head``) and ``size``.

    Rows with the same fingerprint share a single graph node.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    keyed_df = docs.select(
        column(id_col).alias("id"),
        row_key(id_col, text_col).alias("row_key"),
        column(text_col).alias("text"),
    )
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints_df = materialise(
        map_text_batches(keyed_df, "text", fingerprint_batch, "fingerprint long").drop(
            "text"
        )
    )
    row_sort_key = struct(col("id").isNull().alias("unnamed"), "id", "row_key")
    nodes_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(row_sort_key).alias("head"), count("*").alias("size")
        )
    )

    components_df = connected_components(
        find_hamming_edges(nodes_df, radius, tree_nodes)
    )
    duplicate_nodes_df = materialise(
        nodes_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("size > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    agg_exprs = [F.min("head").alias("head"), F.sum("size").alias("size")]
    representatives_df = materialise(
        duplicate_nodes_df.groupBy("component").agg(*agg_exprs)
    )
    members_df = duplicate_nodes_df.select(
        "fingerprint", "component", col("size").alias("rows")
    )
    clusters_df = materialise(
        left_join_with_skew_handling(
            members_df, representatives_df, "component", "size"
        )
    )
    return left_join_with_skew_handling(
        fingerprints_df, clusters_df, "fingerprint", "rows"
    ).withColumns(
        {"head": coalesce("head", row_sort_key), "size": coalesce("size", lit(1))}
    )

"""Tests for SimHash fingerprints, BK-tree search and connected components against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tallyfold.llm import bk_trees, frames, jobs
from tallyfold.llm.bk_trees import Forest
from tallyfold.llm.components import connected_components
from tallyfold.llm.hamming import find_hamming_edges
from tallyfold.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tallyfold.small_tables import create_literal_table
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_dedup(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = find_connected_components(values, find_pairs_within_radius(values, 2))
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value]
        ]
        yield doc_id, value, min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


def make_clustered_values(count, weak_bits):
    """Return distinct values around three centres, each with a few of its top ``weak_bits`` bits flipped."""
    rng = np.random.default_rng(0)
    values = rng.choice(rng.integers(-(2**63), 2**63 - 1, 3), count)
    for _ in range(4):
        values ^= np.int64(1) << 63 - rng.integers(weak_bits, size=count)
    return np.unique(values)


def test_job_matches_brute_force(spark, small_data):
    table = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    expected = brute_force_dedup(list(zip(table["doc_id"], table["text"], strict=True)))
    assert sort_rows(jobs.near_copies(spark, small_data).collect()) == sort_rows(
        (doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in expected
    )


def test_edge_case_rows_match_brute_force_and_dedup_keeps_one_per_cluster(spark):
    original = generate_text(5, 3000)
    rows = make_edge_case_rows() + [
        (50, original),
        (51, original.upper()),
        (49, original + " and more"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "id fingerprint row_key row head size place tie"
    )
    expected = list(brute_force_dedup(rows))
    actual = [
        (doc_id, value % 2**64, canonical_id, size)
        for doc_id, value, canonical_id, size in cluster_near_duplicates(
            docs_df
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected) and expected[-3][2:] == (49, 3)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [row.doc_id for row in deduplicated_df.collect()]
    assert len(ids) == round(sum(1 / size for *_, size in expected))
    assert set(ids) == {canonical_id for _, _, canonical_id, _ in expected}


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_returns_exactly_the_values_within_radius(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "MAX_FRONTIER", 100)
    values = make_clustered_values(300, weak_bits=12)
    tree_ids = (np.arange(len(values)) >= 90).astype(int)
    hits = Forest.grow(values, np.array([0, 90, len(values)])).search(
        values, tree_ids, radius
    )
    actual = [
        pair for queries, nodes in hits for pair in zip(values[queries], values[nodes])
    ]
    partitions = values[:90].tolist(), values[90:].tolist()
    assert sorted(actual) == sorted(
        pair
        for partition in partitions
        for pair in find_pairs_within_radius(partition, radius)
    )


@pytest.mark.parametrize(("tree_nodes", "broadcast_bytes"), [(40, 1 << 20), (6, 0)])
def test_sharding_skewed_buckets_preserves_components(
    spark, monkeypatch, tree_nodes, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    values = make_clustered_values(900, weak_bits=30).tolist()
    fingerprints_df = create_literal_table(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, 2, tree_nodes).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_radius(values, 2)
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(-1, -n) for n in range(2, 200)]
        + [(500, 501)]
    )
    result = connected_components(
        create_literal_table(spark, edges, "one long, other long")
    ).toPandas()
    assert (
        sorted(result.groupby("component").node.nunique()) == [2, 41, 199]
        and len(result) == 242
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0

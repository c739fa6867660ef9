"""Connected components: distributed over an edge DataFrame, or in memory within a single task."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tallyfold.llm.frames import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and an arbitrary but deterministic ``component`` for edges ``(one, other)``.

    Each iteration assigns new pseudo-random priorities to the nodes and contracts those whose
    neighbourhoods have the same minimum-priority node. This removes at least a quarter of the nodes
    in expectation, so the number of iterations is logarithmic even for path graphs (Lacki, Mirrokni
    and Wlodarczyk, 2018). Neighbours are aggregated rather than collected into lists, and join
    inputs are materialised so that Spark can split the skewed partition of a high-degree node.
    """
    mappings: list[DataFrame] = []
    edges = materialise(edges.select("one", "other"))
    for iteration in count():
        if mappings and edges.isEmpty():
            break
        priorities = [
            struct(
                xxhash64(endpoint, lit(iteration)).alias("draw"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("one", "other")
        ]
        endpoints = edges.select(
            explode(array("one", "other")).alias("node"),
            least(*priorities).alias("first"),
        )
        representative = min_by("first.node", "first.draw").alias("component")
        mappings.append(materialise(endpoints.groupBy("node").agg(representative)))
        contracted = _relabel_merged_nodes(
            _relabel_merged_nodes(edges, "one", mappings[-1]), "other", mappings[-1]
        )
        sorted_endpoints = [
            least("one", "other").alias("one"),
            greatest("one", "other").alias("other"),
        ]
        edges = materialise(
            contracted.filter("one != other").select(*sorted_endpoints).distinct()
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_merged_nodes(mapping, "component", components)
    return components.select("node", "component")


def _relabel_merged_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmapped nodes unchanged."""
    joined = df.join(
        mapping.select("node", "component").toDF(node_col, "merged"), node_col, "left"
    )
    return joined.withColumn(node_col, coalesce("merged", node_col)).drop("merged")


class DisjointSets:
    """Vectorised union-find over the integers in ``[0, size)``."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        """Return the root of each member, which is the smallest element of its set."""
        while True:
            parents = self._parents[members]
            grandparents = self._parents[parents]
            if np.array_equal(parents, grandparents):
                return parents
            self._parents[members] = grandparents

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair ``(left[i], right[i])``."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

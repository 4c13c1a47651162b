"""Connected components of a graph of any size.

Large-star and small-star steps alternate until every component is a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The small-star step here
merges all nodes connected within a partition, which saves most of the iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.relational import skew_safe_join
from creaseline.runtime import stage

EDGES_PER_TASK = 500_000


def connected_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest id in its component.

    Roots themselves are not listed. Self-loops, duplicate edges and edges to null have no effect.
    """
    endpoints = F.greatest(*pairs.columns).cast("bigint"), F.least(*pairs.columns).cast(
        "bigint"
    )
    edges = stage(pairs.select(*endpoints).toDF("node", "root").filter("node > root"))
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    # A round-robin repartition and merge leave a node of any degree at most one edge per partition.
    edges = _merge_within_partitions(edges.repartition(n_partitions))
    while not _is_star_forest(edges):
        edges = _merge_within_partitions(
            _large_star(edges).repartition(n_partitions, "node")
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = skew_safe_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("edges")
    )
    return degrees.filter("has_root = 1 AND edges > 1").count() == 0


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack(batch.columns) for batch in batches]
        if edge_arrays:
            nodes, endpoints = np.unique(
                np.concatenate(edge_arrays), return_inverse=True
            )
            roots = nodes[_find_component_roots(endpoints.reshape(-1, 2), len(nodes))]
            yield pa.record_batch(
                {"node": nodes[nodes > roots], "root": roots[nodes > roots]}
            )

    return stage(edges.mapInArrow(merge_partition, "node bigint, root bigint"))


def _find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Find each node's root by union-find with path compression, keeping the smaller root."""
    roots = np.arange(n_nodes)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots

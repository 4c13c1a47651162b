"""Exact k-nearest neighbours by cosine similarity for every row, without a cross join.

A k-d tree partitions the unit vectors (directions) into cells of similar size. The first pass
searches each direction's home cell to bound the distance to its neighbours. The second pass
searches only the other cells within that radius. In low dimensions, the home cell usually suffices.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.functions.basic import safe_divide
from creaseline.models.array_sums import as_matrix
from creaseline.operators.relational import skew_safe_join, top_per_group
from creaseline.runtime import SEED, materialize

POINTS_PER_CELL = 1024
MAX_TREE_DEPTH = 16
_SAMPLES_PER_CELL = 16
_MAX_SCORES_PER_BATCH = 4_000_000

# Similarities within this tolerance are ties. Excluding ties from the search radius avoids an
# all-pairs search within dense clusters.
_TIE_TOLERANCE = 1e-13


def unit_vector(columns: Sequence[str]) -> list[Column]:
    """Scale the columns to unit L2 norm, leaving zero vectors unchanged."""
    norm = F.sqrt(sum(F.col(name) * F.col(name) for name in columns))
    return [safe_divide(name, norm) for name in columns]


@dataclass(frozen=True)
class _Cells:
    """A complete k-d tree. Node `i` has children `2i` and `2i + 1`, and the root is node 1."""

    depth: int
    axis: np.ndarray
    threshold: np.ndarray

    @classmethod
    def balanced_for(cls, sample: np.ndarray, depth: int) -> "_Cells":
        """Build a tree from `depth` levels of median splits on the highest-variance axis."""
        axis = np.zeros(1 << depth, int)
        threshold = np.zeros(1 << depth)
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            if len(points):
                axis[node] = points.var(axis=0).argmax()
                threshold[node] = np.median(points[:, axis[node]])
            is_right = points[:, axis[node]] > threshold[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(depth, axis, threshold)

    def within(self, points: np.ndarray, radius: np.ndarray) -> pa.ListArray:
        """Return the cells that may be within each point's radius. Radius 0 gives its home cell."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), np.int32)
        for _ in range(self.depth):
            offset = points[point_idx, self.axis[node]] - self.threshold[node]
            child_mask = np.column_stack(
                [offset <= radius[point_idx], offset > -radius[point_idx]]
            )
            parent_idx, side = np.nonzero(child_mask)
            point_idx = point_idx[parent_idx]
            node = 2 * node[parent_idx] + side.astype(np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(point_idx, np.arange(len(points) + 1)), node
        )


def _plan_cells(candidates_df: DataFrame, n_dims: int, points_per_cell: int) -> _Cells:
    """Build the k-d tree from a sample of at most about a million candidate directions."""
    n_points = max(candidates_df.count(), 1)
    parallelism = candidates_df.sparkSession.sparkContext.defaultParallelism
    depth = min(
        MAX_TREE_DEPTH,
        math.ceil(math.log2(max(n_points / points_per_cell, parallelism))),
    )
    fraction = min(1.0, (_SAMPLES_PER_CELL << depth) / n_points)
    sample = (
        candidates_df.select("direction").sample(fraction=fraction, seed=SEED).collect()
    )
    return _Cells.balanced_for(np.array(sample, float).reshape(-1, n_dims), depth)


def _iter_top_k_matches(
    queries: np.ndarray, points: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and dot products of the `k` nearest points, one query batch at a time."""
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(points))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ points.T
        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        yield top_indices.ravel(), np.take_along_axis(
            scores, top_indices, axis=1
        ).ravel()


def _search_cells(queries_df: DataFrame, candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest members and their similarities for each (direction, cell) query."""

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        n_matches = min(k, len(candidates)) if len(queries) else 0
        top_indices = np.zeros(0, int)
        similarities = np.zeros(0)
        if n_matches:
            query_points, candidate_points = (
                as_matrix(table["direction"]) for table in (queries, candidates)
            )
            batches = _iter_top_k_matches(query_points, candidate_points, n_matches)
            top_indices, similarities = map(np.concatenate, zip(*batches))
        repeated_queries = queries.take(np.repeat(np.arange(len(queries)), n_matches))
        matches = repeated_queries.append_column(
            "member", candidates["member"].take(top_indices)
        )
        return matches.append_column("closeness", pa.array(similarities))

    schema = StructType([*queries_df.schema, candidates_df.schema["member"]]).add(
        "closeness", "double"
    )
    return (
        queries_df.groupBy("cell")
        .cogroup(candidates_df.groupBy("home"))
        .applyInArrow(search_cell, schema)
    )


def _find_neighbors_by_direction(
    points_df: DataFrame, n_dims: int, k: int, points_per_cell: int
) -> DataFrame:
    """Return the `k` nearest members of each distinct direction, by descending similarity."""
    # Members with the same direction are interchangeable, so keep at most `k` of them.
    ranked_df = materialize(top_per_group(points_df, ["direction"], ["member"], k))
    tree = _plan_cells(ranked_df, n_dims, points_per_cell)

    @F.arrow_udf("array<int>")
    def find_cells_within(direction: pa.Array, radius: pa.Array) -> pa.Array:
        return tree.within(as_matrix(direction), radius.to_numpy())

    indexed_df = materialize(
        ranked_df.withColumn("home", find_cells_within("direction", F.lit(0.0))[0])
    )
    candidates_df = indexed_df.select("home", "direction", "member")
    home_queries_df = indexed_df.filter("rank = 1").select(
        "direction", F.col("home").alias("cell")
    )
    match = F.struct("closeness", "member")
    home_matches_df = materialize(
        _search_cells(home_queries_df, candidates_df, k)
        .groupBy("direction", F.col("cell").alias("searched"))
        .agg(F.collect_list(match).alias("closest"))
    )
    min_similarity = F.when(
        F.size("closest") == k, F.array_min("closest.closeness")
    ).otherwise(-1.0)
    radius = F.sqrt(2 * F.greatest(1 - min_similarity - _TIE_TOLERANCE, F.lit(0.0)))
    nearby_cells_df = home_matches_df.withColumn(
        "cell", F.explode(find_cells_within("direction", radius))
    )
    nearby_queries_df = nearby_cells_df.filter("cell != searched").select(
        home_queries_df.columns
    )
    nearby_matches_df = _search_cells(nearby_queries_df, candidates_df, k)
    return (
        home_matches_df.select("direction", F.inline("closest"))
        .unionByName(nearby_matches_df.drop("cell"))
        .groupBy("direction")
        .agg(
            F.slice(F.sort_array(F.collect_list(match), asc=False), 1, k).alias(
                "closest"
            )
        )
    )


def nearest_neighbors(
    df: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each row's `k` most similar other rows as `rank`, `neighbor_<key>` and `similarity`.

    A zero vector has similarity 0 with every other row. Ties are ordered arbitrarily.
    """
    # Map zero vectors to an extra axis that is orthogonal to every non-zero vector.
    is_zero = sum(F.col(name) * F.col(name) for name in feature_cols) == 0
    direction = F.array(
        *(component + 0.0 for component in unit_vector(feature_cols)),
        is_zero.cast("double"),
    )
    points_df = df.select(
        direction.alias("direction"), F.struct(*key_cols).alias("member")
    )
    neighbors_df = _find_neighbors_by_direction(
        points_df, len(feature_cols) + 1, k + 1, points_per_cell
    )

    non_self_matches = F.filter(
        "closest", lambda match: match["member"] != F.col("member")
    )
    similarity = F.when(
        F.element_at("direction", -1) == 0, F.col("match.closeness")
    ).otherwise(0.0)
    return (
        skew_safe_join(points_df, neighbors_df, ["direction"])
        .select(
            "*", F.posexplode(F.slice(non_self_matches, 1, k)).alias("place", "match")
        )
        .select(
            "member.*",
            (F.col("place") + 1).alias("rank"),
            *(
                F.col("match.member")[name].alias(f"neighbor_{name}")
                for name in key_cols
            ),
            similarity.alias("similarity"),
        )
    )

"""Exact top-k inner-product search with block-max pruning.

The index splits the id range into small blocks. Each block stores a forward index of its documents
and the min and max weight of every term (vector dimension). A query computes an upper bound for
each block by summing the largest possible product per term, then scores blocks in descending bound
order until a bound falls below its k-th score (Mallia et al., "Faster Learned Sparse Retrieval with
Block-Max Pruning", 2024). Pruning is effective when vectors are sparse or similar for nearby ids.

Blocks and queries are hash-partitioned into a grid of bounded cells, so neither side is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import is_finite
from creaseline.llm.frames import Rows, map_rows
from creaseline.models.array_sums import as_matrix
from creaseline.operators.relational import top_per_group
from creaseline.runtime import stage

BLOCK_SIZE = 32
DOCUMENTS_PER_CELL = 32_768
QUERIES_PER_CELL = 8_192

_BLOCK_SCHEMA = """
    ids array<bigint>, forward array<array<bigint>>, maxima array<bigint>, minima array<bigint>
"""
_HIT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_MAX_SCORE = (1 << 63) - 1


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return `floor(scale * x)` per component, or null if any component is null or not finite."""
    weights = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, is_finite), weights)


@dataclass(frozen=True)
class BlockIndex:
    """Materialized `blocks` of at most `block_size` documents, each with `n_terms` weights."""

    blocks: DataFrame
    block_size: int
    n_terms: int

    @classmethod
    def build(cls, vectors: DataFrame, block_size: int = BLOCK_SIZE) -> "BlockIndex":
        """Build an index from rows of `vec_id` and integer `weights`.

        Rows with a null id, vector or weight are dropped. Rows are deduplicated by id, keeping the
        smallest vector. Short vectors are zero-padded. The same rules apply to queries.
        """
        valid_vectors = stage(_clean_vectors(vectors))
        n_terms = valid_vectors.agg(F.max(F.size("weights"))).first()[0] or 1

        def build_blocks(rows: Rows) -> Rows:
            for block in batched(rows, block_size):
                ids, weights = zip(*block)
                forward = np.array(weights, np.int64)
                yield ids, list(forward), forward.max(axis=0), forward.min(axis=0)

        sorted_df = valid_vectors.repartitionByRange("vec_id").sortWithinPartitions(
            "vec_id"
        )
        return cls(
            stage(
                map_rows(_pad_vectors(sorted_df, n_terms), build_blocks, _BLOCK_SCHEMA)
            ),
            block_size,
            n_terms,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        documents_per_cell: int = DOCUMENTS_PER_CELL,
        queries_per_cell: int = QUERIES_PER_CELL,
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` top hits per query.

        The document with the query's own id is excluded, and ties go to the smaller id. Scores are
        clamped to the signed 64-bit range.
        """
        queries = stage(_pad_vectors(_clean_vectors(queries), self.n_terms))
        n_query_batches = max(1, math.ceil(queries.count() / queries_per_cell))
        n_segments = max(
            math.ceil(self.blocks.count() * self.block_size / documents_per_cell),
            math.ceil(
                queries.sparkSession.sparkContext.defaultParallelism / n_query_batches
            ),
        )

        def group_by_cell(
            df: DataFrame,
            key: Column,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ):
            bucketed = df.withColumn(
                bucket_col, F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")
            )
            replicated = bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            return replicated.groupBy("segment", "lot")

        def search_cell(blocks: pa.Table, query_batch: pa.Table) -> pa.Table:
            hits = (
                _search_cell(blocks, query_batch, k)
                if len(blocks) and len(query_batch)
                else ()
            )
            return pa.table(
                list(np.array(list(hits), np.int64).reshape(-1, 3).T),
                schema=_HIT_SCHEMA,
            )

        hits = (
            group_by_cell(
                self.blocks,
                F.col("ids")[0],
                "segment",
                n_segments,
                "lot",
                n_query_batches,
            )
            .cogroup(
                group_by_cell(
                    queries,
                    F.col("vec_id"),
                    "lot",
                    n_query_batches,
                    "segment",
                    n_segments,
                )
            )
            .applyInArrow(search_cell, "query_id bigint, vec_id bigint, score bigint")
        )
        top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
        return top_hits.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("weights").cast("array<bigint>")
    )
    non_null = typed.filter(F.isnotnull("vec_id") & F.forall("weights", F.isnotnull))
    return non_null.groupBy("vec_id").agg(F.min("weights").alias("weights"))


def _pad_vectors(vectors: DataFrame, n_terms: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0).cast("bigint"), n_terms)
    return vectors.withColumn(
        "weights", F.slice(F.concat("weights", zeros), 1, n_terms)
    )


class Segment:
    """The blocks of one grid cell, stored in the fastest dtype that keeps query scores exact."""

    def __init__(self, blocks: pa.Table, max_query_weight: int):
        forward = as_matrix(blocks["forward"].combine_chunks().flatten())
        score_bound = _max_abs_weight(forward) * max_query_weight * forward.shape[1]
        self._number = (
            np.float32
            if score_bound < 2**24
            else np.float64 if score_bound < 2**53 else object
        )
        extrema = [as_matrix(blocks["maxima"]), as_matrix(blocks["minima"])]
        self._extremes = np.hstack(extrema).astype(self._number)

        ids = blocks["ids"].combine_chunks()
        block_sizes = ids.value_lengths().to_numpy()
        self._is_used = np.arange(block_sizes.max()) < block_sizes[:, None]
        row_indices = np.cumsum(self._is_used).reshape(self._is_used.shape) - 1
        self._ids = ids.flatten().to_numpy()[row_indices]
        self._forward = forward.astype(self._number)[row_indices]
        self.blocks_scored = 0

    def best(self, query_id: int, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Return (id, score) for the query's top `k` documents in this segment, best first."""
        weights = weights.astype(self._number)
        upper_bounds = self._extremes @ np.concatenate(
            [np.maximum(weights, 0), np.minimum(weights, 0)]
        )
        pending = np.argsort(-upper_bounds)
        # Score blocks in batches of doubling size to keep the number of NumPy calls small.
        top_k, threshold, batch_size = [], -math.inf, 1
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            ids = self._ids[batch].ravel()
            scores = self._forward[batch].reshape(len(ids), -1) @ weights
            is_candidate = (
                self._is_used[batch].ravel() & (scores >= threshold) & (ids != query_id)
            )
            top_k = sorted(
                [
                    *top_k,
                    *zip((-scores[is_candidate]).tolist(), ids[is_candidate].tolist()),
                ]
            )[:k]
            threshold = -top_k[-1][0] if top_k and len(top_k) == k else threshold
            self.blocks_scored += len(batch)
            batch_size *= 2
        return [(vec_id, -int(neg_score)) for neg_score, vec_id in top_k]


def _search_cell(
    blocks: pa.Table, queries: pa.Table, k: int
) -> Iterator[tuple[int, int, int]]:
    weights = as_matrix(queries["weights"])
    segment = Segment(blocks, _max_abs_weight(weights))
    for query_id, query in zip(queries["vec_id"].to_pylist(), weights):
        for vec_id, score in segment.best(query_id, query, k):
            yield query_id, vec_id, max(-_MAX_SCORE - 1, min(score, _MAX_SCORE))


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max()), -int(weights.min()))

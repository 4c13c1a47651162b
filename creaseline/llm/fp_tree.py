"""A frequent-pattern tree (FP-tree) of documents, searched by depth-first branch and bound.

A document's path lists its terms from most to least common, so documents with the same common
terms share a path prefix (Han, Pei and Yin, "Mining Frequent Patterns without Candidate
Generation", 2000). Non-branching paths are compressed into one node, and each document is a leaf.
Each node stores the maximum frequency of each term and the minimum length norm in its subtree.
BM25 increases with frequency and decreases with the norm, so these give an upper bound on every
score in the subtree.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class Bm25:
    """Okapi BM25 in integer arithmetic, so scores and ties are reproducible across machines."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency, scaled by 1000."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_norm(self, length: int, n_documents: int, total_length: int) -> int:
        """Return the length normalization factor, where 100 is an average-length document."""
        return (
            100 - self.b_percent + self.b_percent * length * n_documents // total_length
        )

    def scores(
        self, frequencies: np.ndarray, norms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Score each row of term frequencies. `norms` is a column vector with one entry per row."""
        scaled_tf = frequencies * np.int64(1000)
        return (scaled_tf * 1_000_000 // (scaled_tf + self.k1_tenths * norms)) @ weights


class Document(NamedTuple):
    """A document's ascending term ids (0 is the most common term) and their frequencies."""

    doc_id: int
    norm: int
    path: np.ndarray
    frequencies: np.ndarray


class Ranking:
    """Search state for one query: term weights, current top `k` and number of documents scored."""

    def __init__(self, weights: dict[int, int], k: int):
        self.terms = np.fromiter(weights, np.intp)
        self.weights = np.fromiter(weights.values(), np.int64)
        self.n_scored = 0
        # Min-heap of (score, -doc_id), prefilled with sentinels that any positive score beats.
        self.best = [(0, math.inf)] * k

    def hits(self) -> list[tuple[int, int]]:
        """Return the (doc_id, score) pairs in the current top `k`."""
        return [(-negated_id, score) for score, negated_id in self.best if score]


class FpTree:
    """An FP-tree over n >= 1 documents, with fewer than 2n nodes."""

    def __init__(self, documents: Sequence[Document], n_terms: int, bm25: Bm25):
        documents = sorted(documents, key=lambda doc: doc.path.astype(">u4").tobytes())
        prefix_lengths = np.array(
            [_common_prefix_length(a.path, b.path) for a, b in pairwise(documents)]
        )
        # Each node is a span of the sorted documents. Its children are contiguous in this list.
        spans = [(0, len(documents))]
        self._first_children = []
        for start, end in spans:
            self._first_children.append(len(spans))
            if (span_prefix_lengths := prefix_lengths[start : end - 1]).size:
                splits = (
                    start
                    + 1
                    + np.flatnonzero(span_prefix_lengths == span_prefix_lengths.min())
                )
                spans.extend(pairwise([start, *splits.tolist(), end]))
        self._first_children.append(len(spans))

        max_frequency = max(document.frequencies.max() for document in documents)
        self._bm25 = bm25
        self._negated_ids = [0] * len(spans)
        self._maxima = np.zeros(
            (len(spans), n_terms), np.min_scalar_type(max_frequency)
        )
        self._norms = np.zeros((len(spans), 1), np.int64)
        for node in reversed(range(len(spans))):
            start, end = self._first_children[node : node + 2]
            if start < end:
                self._maxima[node] = self._maxima[start:end].max(axis=0)
                self._norms[node] = self._norms[start:end].min()
                self._negated_ids[node] = max(self._negated_ids[start:end])
            else:
                leaf = documents[spans[node][0]]
                self._maxima[node, leaf.path] = leaf.frequencies
                self._norms[node], self._negated_ids[node] = leaf.norm, -leaf.doc_id

    def search(self, ranking: Ranking) -> None:
        """Update the ranking with this tree's documents, visiting the highest-bound child first.

        A subtree is pruned when its upper bound and smallest id cannot beat the current k-th hit.
        """
        first_children = self._first_children
        top_k = ranking.best
        stack = self._bounded(0, 1, ranking)
        while stack:
            bound, node = stack.pop()
            start = first_children[node]
            end = first_children[node + 1]
            ranking.n_scored += start == end
            if bound <= top_k[0]:
                continue
            if start == end:
                heapq.heapreplace(top_k, bound)
            else:
                stack += self._bounded(start, end, ranking)

    def _bounded(
        self, start: int, end: int, ranking: Ranking
    ) -> list[tuple[tuple, int]]:
        """Return sibling nodes sorted by ascending upper bound. A leaf's bound is its exact score."""
        max_frequencies = self._maxima[start:end].take(ranking.terms, axis=1)
        bounds = self._bm25.scores(
            max_frequencies, self._norms[start:end], ranking.weights
        )
        return sorted(
            zip(zip(bounds.tolist(), self._negated_ids[start:end]), range(start, end))
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if mismatches.size else length

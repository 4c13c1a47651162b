"""Derive categories from binary labels by clustering the positive examples."""

from collections.abc import Iterable

import numpy as np

from creaseline.llm.classifier_chain import Postings


def select_positive_terms(
    postings: Postings, terms: Iterable[bytes], truth: np.ndarray
) -> Postings:
    """Return the postings of terms that occur in more positive rows than negative ones.

    Other terms correlate with the label only through factors such as length or language, and would
    cluster rows by those instead.
    """
    return {
        term: postings[term]
        for term in terms
        if np.nansum(truth[postings[term]] - 0.5) > 0
    }


def cluster_positive_rows(
    postings: Postings, truth: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return one label column per cluster, largest first. Each positive row is in exactly one.

    The largest cluster is bisected along the principal direction of its term vectors until there
    are `n_clusters` (Boley, "Principal Direction Divisive Partitioning", 1998). Rows with identical
    terms are never separated, so the last clusters may be empty.
    """
    splittable = [np.flatnonzero(truth == 1)]
    unsplittable = []
    while splittable and len(splittable) + len(unsplittable) < n_clusters:
        splittable.sort(key=len)
        children = _bisect_cluster(postings, splittable.pop(), len(truth))
        (splittable if len(children) > 1 else unsplittable).extend(children)
    labels = np.outer(truth, np.zeros(n_clusters))
    for column, members in zip(
        labels.T, sorted(splittable + unsplittable, key=len, reverse=True)
    ):
        column[members] = 1
    return labels


def _bisect_cluster(
    postings: Postings, members: np.ndarray, n_rows: int
) -> list[np.ndarray]:
    local_index = np.full(n_rows, -1)
    local_index[members] = range(len(members))
    term_rows = [
        idx[idx >= 0]
        for idx in (local_index[postings[term]] for term in sorted(postings))
    ]
    features = [idx for idx in term_rows if 0 < len(idx) < len(members)]
    if not features:
        return [members]
    rows = np.concatenate(features)
    terms = np.repeat(range(len(features)), list(map(len, features)))
    values = np.bincount(rows)[rows] ** -0.5

    # Run power iteration on the centred unit vectors until the projection norm stops growing.
    scores = np.random.default_rng(0).normal(size=len(members))
    norm = 0.0
    prev_norm = -1.0
    scores -= scores.mean()
    while norm > prev_norm * 1.001:
        direction = np.bincount(terms, values * scores[rows] / np.linalg.norm(scores))
        scores = np.bincount(rows, values * direction[terms], len(members))
        scores -= scores.mean()
        prev_norm, norm = norm, np.linalg.norm(scores)
    return [members[scores > 0], members[scores <= 0]]

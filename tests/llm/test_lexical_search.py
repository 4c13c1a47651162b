import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from creaseline.llm.fp_tree import Bm25, Document, FpTree, Ranking
from creaseline.llm.lexical_search import rank_documents
from creaseline.runtime import create_small_df
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support.rows import read_rows

ITEM_COLUMNS = {"item_id": "bigint", "text": "string"}


def items(spark, *rows):
    return create_small_df(
        spark, (dict(zip(ITEM_COLUMNS, row)) for row in rows), ITEM_COLUMNS
    )


def term_counts(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased))


def brute_force_search(docs, query_rows, k):
    vectors = [
        (doc_id, counts) for doc_id, text, _ in docs if (counts := term_counts(text))
    ]
    n_docs = len(vectors)
    total_terms = sum(counts.total() for _, counts in vectors)
    doc_freqs = Counter(term for _, counts in vectors for term in counts)
    queries = defaultdict(Counter)
    for item_id, text in set(query_rows):
        queries[item_id] += term_counts(text)

    def score(query, counts):
        length_norm = 25 + 75 * counts.total() * n_docs // total_terms
        return sum(
            query[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in query.keys() & counts.keys()
        )

    for item_id, query in queries.items():
        scored = sorted(
            (-score(query, counts), doc_id)
            for doc_id, counts in vectors
            if doc_id is not None
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        )


@pytest.mark.parametrize("limits", [{}, {"lot_terms": 12_000, "tree_cells": 500}])
def test_ranking_matches_brute_force_for_edge_cases_and_ties(spark, limits):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]

    def make_text(n_words):
        return "All-" + ", ".join(
            rng.choices(words, [1 / rank for rank in range(1, 61)], k=n_words)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randrange(40)) for _ in range(400)),
        *[make_text(9)] * 30,
    ]
    texts.append("w7 " * 70_000)
    doc_ids = rng.sample(range(-500, 500), len(texts))
    docs = [(doc_id, text, None) for doc_id, text in zip(doc_ids, texts)]
    docs += [docs[50], (None, "w59 w58", None)]
    query_rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_text(n_words) for n_words in range(25)),
                texts[-2],
                "unseen",
            ]
        )
    )
    query_rows += [query_rows[20], (21, "W59"), (None, "w58_w59 w58")]
    input_dfs = (
        with_clashing_columns(df)
        for df in (documents(spark, *docs), items(spark, *query_rows))
    )
    actual = rank_documents(*input_dfs, k=7, **limits).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_search(docs, query_rows, 7)
    )


def test_empty_documents_or_items_return_no_rows(spark):
    assert rank_documents(documents(spark), items(spark, (1, "a"))).collect() == []
    assert rank_documents(documents(spark, "a"), items(spark)).collect() == []


def test_score_bounds_prune_most_documents(season):
    queries = [term_counts(row["text"]) for row in read_rows(season, "benchmark")]
    vectors = [term_counts(row["text"]) for row in read_rows(season, "documents")]
    all_query_terms = set().union(*queries)
    bm25 = Bm25()
    doc_freqs = Counter(
        term for counts in vectors for term in sorted(counts.keys() & all_query_terms)
    )
    terms = [term for term, _ in doc_freqs.most_common()]
    total_terms = sum(counts.total() for counts in vectors)
    indexed_docs = []
    for doc_id, counts in enumerate(vectors):
        term_freqs = np.array([counts[term] for term in terms])
        length_norm = bm25.length_norm(counts.total(), len(vectors), total_terms)
        path = term_freqs.nonzero()[0]
        indexed_docs += (
            [Document(doc_id, length_norm, path, term_freqs[path])] if path.size else []
        )

    tree = FpTree(indexed_docs, len(terms), bm25)
    n_scored = 0
    for query in queries:
        query_terms = {
            term_id: term for term_id, term in enumerate(terms) if term in query
        }
        ranking = Ranking(
            {
                term_id: bm25.weight(doc_freqs[query_terms[term_id]], len(vectors))
                for term_id in query_terms
            },
            k=10,
        )
        tree.search(ranking)
        assert len(ranking.hits()) == 10
        n_scored += ranking.n_scored
    assert n_scored < len(queries) * len(indexed_docs) / 3

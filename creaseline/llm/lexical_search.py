"""Exact BM25 ranking of all documents for a set of query items, using FP-trees.

Items are processed in batches of bounded size. For each batch, documents are vectorized map-side
over the batch's vocabulary, and Spark aggregates the corpus statistics. Each task then indexes its
documents in trees of bounded size, carrying each item's k-th score over from one tree to the next.
Texts and postings are never shuffled, only term counts and the top k hits per item and task.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creaseline.llm.fp_tree import Bm25, Document, FpTree, Ranking
from creaseline.llm.frames import Rows, doc_id, map_rows, utf8
from creaseline.operators.relational import top_per_group, union_all
from creaseline.runtime import stage

# Approximate total number of terms per batch of items. An item is never split across batches.
TERMS_PER_BATCH = 16_384

# Tree size limit, measured as documents per tree times distinct terms in the batch.
MAX_TREE_CELLS = 32 << 20

# Terms are runs of ASCII letters, digits and non-ASCII bytes. All other bytes map to spaces.
_TERM_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte in _TERM_BYTES else 0x20 for byte in range(0x100)
).lower()

_HIT_SCHEMA = pa.schema(dict.fromkeys(("item_id", "doc_id", "score"), pa.int64()))


def rank_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    lot_terms: int = TERMS_PER_BATCH,
    tree_cells: int = MAX_TREE_CELLS,
) -> DataFrame:
    """Return `rank`, `doc_id` and `score` of the top k documents for each `item_id` and its `text`.

    Only positive scores are returned, with ties broken by ascending id. Repeated query terms count
    once per occurrence. `lot_terms` (terms per batch) and `tree_cells` limit memory use and do not
    affect results.

    Null or empty text has no terms: such items return no rows, and such documents are excluded from
    the corpus statistics. Every row of `docs_df` is a document; rows with a null id count toward
    the statistics but are never returned. Item rows with the same id, including null, are merged
    into one item with the terms of their distinct texts.
    """
    texts_df = docs_df.select(doc_id(), utf8())
    queries_df = items_df.select(F.col("item_id").cast("bigint"), utf8()).distinct()
    terms_df = stage(
        map_rows(
            queries_df, _count_item_terms, "item_id bigint, term binary, repeats bigint"
        )
    )
    n_batches = max(1, math.ceil(terms_df.count() / lot_terms))
    batch_id = F.pmod(F.xxhash64("item_id"), F.lit(n_batches))
    hits_df = union_all(
        stage(
            _search_batch(
                texts_df, terms_df.filter(batch_id == i).collect(), k, bm25, tree_cells
            )
        )
        for i in range(n_batches)
    )
    ranked_df = top_per_group(hits_df, ["item_id"], [F.desc("score"), "doc_id"], k)
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def tokenize(text: bytes) -> list[bytes]:
    """Split text into terms, preserving order and lowercasing ASCII letters."""
    return text.translate(_TERM_TRANSLATION_TABLE).split()


def _count_item_terms(rows: Rows) -> Rows:
    for item_id, text in rows:
        yield from (
            (item_id, *term_count) for term_count in Counter(tokenize(text)).items()
        )


def _vectorize_documents(
    texts_df: DataFrame, vocabulary: dict[bytes, int]
) -> DataFrame:
    """Return `length`, vocabulary ids (`terms`) and `frequencies` for each document with tokens."""

    def vectorize(rows: Rows) -> Rows:
        for document_id, text in rows:
            if terms := tokenize(text):
                term_counts = Counter(map(vocabulary.get, terms))
                del term_counts[None]
                yield document_id, len(terms), list(term_counts), list(
                    term_counts.values()
                )

    schema = "doc_id bigint, length bigint, terms array<int>, frequencies array<int>"
    return map_rows(texts_df, vectorize, schema)


def _search_batch(
    texts_df: DataFrame, query_terms: list[Row], k: int, bm25: Bm25, tree_cells: int
) -> DataFrame:
    """Return each partition's top k documents for every item in the batch."""
    vocabulary = {
        term: term_id
        for term_id, term in enumerate(sorted({bytes(row.term) for row in query_terms}))
    }
    vectors_df = stage(_vectorize_documents(texts_df, vocabulary))
    n_documents, total_length = vectors_df.agg(F.count("*"), F.sum("length")).first()
    doc_freqs = dict(
        vectors_df.select(F.explode("terms")).groupBy("col").count().collect()
    )

    term_ranks = np.zeros(len(vocabulary), np.int32)
    term_ranks[
        sorted(doc_freqs, key=lambda term_id: (-doc_freqs[term_id], term_id))
    ] = range(len(doc_freqs))
    queries = defaultdict(Counter)
    for item_id, term, query_tf in query_terms:
        if (term_id := vocabulary[bytes(term)]) in doc_freqs:
            queries[item_id][term_ranks[term_id]] += query_tf * bm25.weight(
                doc_freqs[term_id], n_documents
            )

    def iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
        for batch in batches:
            for document_id, length, terms, frequencies in zip(*batch.columns):
                path = term_ranks[terms.values.to_numpy()]
                frequencies = frequencies.values.to_numpy()
                norm = bm25.length_norm(length.as_py(), n_documents, total_length)
                order = path.argsort()
                yield Document(
                    document_id.as_py(), norm, path[order], frequencies[order]
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = {
            item_id: Ranking(weights, k) for item_id, weights in queries.items()
        }
        for chunk in batched(
            iter_documents(batches), 1 + tree_cells // (1 + len(doc_freqs))
        ):
            tree = FpTree(chunk, len(doc_freqs), bm25)
            for ranking in rankings.values():
                tree.search(ranking)
            del tree
        if hits := [
            (item_id, *hit)
            for item_id, ranking in rankings.items()
            for hit in ranking.hits()
        ]:
            yield pa.record_batch(list(map(list, zip(*hits))), schema=_HIT_SCHEMA)

    candidates_df = vectors_df.filter(F.isnotnull("doc_id") & (F.size("terms") > 0))
    return candidates_df.mapInArrow(
        search_partition, "item_id bigint, doc_id bigint, score bigint"
    )

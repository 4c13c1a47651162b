"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate graphs.

Identical shingle sets are deduplicated first. The most central member of each bucket is its hub,
and only hub-to-member edges are verified: n - 1 pairs for n members.

Two members may be similar although neither is similar to the hub, so documents in buckets that
still span multiple groups are resolved exactly by prefix filtering (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). They are re-bucketed by their rarest
shingles, and star edges are added until no bucket spans multiple groups. Common passages do not
produce such buckets. Bucket sizes are not capped, and every edge is verified on the full shingle
sets, once per unordered pair.

Templated texts have no rare shingles, so these later candidates are also pruned by comparing parity
bitmaps (Sandes et al., "Bitmap Filter", 2017), which introduces no false negatives.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from creaseline.llm.components import connected_components
from creaseline.llm.frames import Rows, doc_id, map_rows, unique_column_name, utf8
from creaseline.llm.minhash import MinHash
from creaseline.operators.relational import (
    skew_safe_join,
    first_per_group,
    top_per_group,
)
from creaseline.runtime import stage

# Initial number of hubs per prefix bucket, and its growth factor per iteration.
_FIRST_HUBS, _HUB_GROWTH = 128, 8

# Parity bitmap size in 64-bit words. Sets over about 1,500 shingles saturate it and always pass.
_BITMAP_WORDS = 16

# Broadcast limit, about 100 MB as a hash table. Above it, the join shuffles all texts.
_MAX_BROADCAST_IDS = 2_000_000

# `room` is an upper bound on a member's overlap with members whose first shared bucket is this one.
_MEMBER_COLUMNS = ("bucket", "doc_id", "n_shingles", "room", "group")


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. A null, empty or blank text has no shingles and no edges. Rows that share
    an id form one document with the edges of all its texts. Rows with a null id match nothing, are
    kept, and have a null `component_id`.
    """
    texts = docs.select(doc_id(), utf8())
    sketches = stage(_sketch(texts, minhash))
    roots = _find_roots(texts, sketches, minhash)
    return sketches.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by id and then text.

    Preserves the input columns and keeps all rows with a null id.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    )
    rank_col = unique_column_name(docs, "place")
    deduplicated = (
        docs.filter(F.isnotnull("doc_id"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(F.col(rank_col) == 1)
    )
    return docs.filter(F.isnull("doc_id")).unionByName(deduplicated.drop(rank_col))


def _sketch(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_sketches(rows: Rows) -> Rows:
        for document_id, text in rows:
            hashes = minhash.shingle_hashes(text)
            buckets = minhash.buckets(hashes) if len(hashes) else None
            yield document_id, len(hashes), xxh3_128_digest(hashes.tobytes()), buckets

    schema = "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>"
    return map_rows(texts, compute_sketches, schema)


def _find_roots(texts: DataFrame, sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Map each non-root document (`node`) to the smallest id in its group (`root`)."""
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = eligible.groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    set_roots = distinct_sets.select("set_key", F.col("doc_id").alias("root"))
    roots = skew_safe_join(eligible, set_roots, ["set_key"]).select(
        F.col("doc_id").alias("node"), "root"
    )

    members = stage(_band_members(distinct_sets))
    texts = _fetch_member_texts(members, texts)

    def merge_hub_matches(
        roots: DataFrame,
        members: DataFrame,
        hubs: DataFrame,
        bitmaps: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Merge groups along verified hub edges; return the new roots and unresolved members."""
        edges = _verify_candidate_edges(
            _star_edges(members, hubs, bitmaps, minhash), texts, minhash
        )
        roots = connected_components(roots.union(edges))
        non_hubs = members.join(hubs, ["bucket", "doc_id", "n_shingles"], "left_anti")
        with_roots = non_hubs.join(roots, F.col("doc_id") == F.col("node"), "left")
        return [
            roots,
            _filter_multi_group_buckets(
                with_roots.withColumn("group", F.coalesce("root", "doc_id"))
            ),
        ]

    hubs = first_per_group(
        members, ["bucket"], F.desc("centrality"), "n_shingles", "doc_id"
    )
    roots, members = merge_hub_matches(roots, members, hubs)
    if not members.count():
        return roots
    shingle_sets = _hash_shingle_sets(members, texts, minhash)
    members = _filter_multi_group_buckets(_prefix_members(shingle_sets, minhash))
    members = _filter_multi_group_buckets(
        members.filter(_passes_positional_filter(F.col("room"), "smallest", minhash))
    )
    n_salts = 1
    while members.count():
        # Every cross-group pair has a member outside the largest group, so it needs no hubs.
        hub_candidates = members.filter(F.col("group") != F.col("largest_group"))
        hub_order = [F.col("n_shingles") - F.col("room"), "doc_id", "n_shingles"]
        salted = hub_candidates.withColumn(
            "lot", F.pmod(F.xxhash64("doc_id"), F.lit(n_salts))
        )
        hubs = top_per_group(salted, ["bucket", "lot"], hub_order, _FIRST_HUBS)
        roots, members = merge_hub_matches(
            roots, members, hubs, shingle_sets.select("doc_id", "bitmap")
        )
        n_salts *= _HUB_GROWTH
    return roots


def _fetch_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    ids = stage(members.select("doc_id").distinct())
    ids = F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids
    return stage(texts.join(ids, "doc_id", "left_semi"))


def _band_members(sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, each in a singleton group.

    `centrality` is the sum of a document's bucket sizes. Among near duplicates, the original
    scores highest.
    """
    members = sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    # Reading the ids here too lets both sides of the join reuse one shuffle of the sketches.
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    initial_cols = {
        "group": F.col("doc_id"),
        "room": F.col("n_shingles"),
        "centrality": centrality,
    }
    return (
        skew_safe_join(members, shared_buckets, ["bucket"])
        .withColumns(initial_cols)
        .drop("count")
    )


def _hash_shingle_sets(
    unresolved: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute shingle `hashes` and a parity `bitmap` (one flip per hash) for unresolved members."""

    def hash_sets(rows: Rows) -> Rows:
        for document_id, text, group in rows:
            hashes = minhash.shingle_hashes(text).view("int64")
            n_bits = 64 * _BITMAP_WORDS
            bitmap = np.packbits(
                np.bincount(hashes % n_bits, minlength=n_bits) % 2
            ).view("int64")
            yield document_id, xxh3_64_intdigest(text) >> 1, group, len(
                hashes
            ), hashes, bitmap

    with_groups = texts.join(unresolved.select("doc_id", "group").distinct(), "doc_id")
    schema = "doc_id bigint, text bigint, group bigint, n_shingles bigint, hashes array<bigint>"
    return stage(map_rows(with_groups, hash_sets, f"{schema}, bitmap array<bigint>"))


def _prefix_members(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket each document by its prefix: shingles that could be the rarest shared with a match.

    The overlap of two sets is limited to their rarest shared shingle and the more frequent
    shingles that follow it.
    """
    shingles = shingle_sets.select("*", F.explode("hashes").alias("bucket")).drop(
        "hashes", "bitmap"
    )
    shared_buckets = (
        shingles.groupBy("bucket")
        .agg(
            F.count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    frequency_window = Window.partitionBy("doc_id", "text").orderBy(
        F.desc("holders"), "bucket"
    )
    return (
        skew_safe_join(shingles, shared_buckets, ["bucket"])
        .withColumn("room", F.dense_rank().over(frequency_window).cast("bigint"))
        .filter(100 * F.col("room") >= minhash.min_percent * F.col("n_shingles"))
    )


def _passes_positional_filter(
    max_overlap: Column, other_size_col: str, minhash: MinHash
) -> Column:
    """Check `max_overlap` against the t (|x| + |y|) / (1 + t) needed for Jaccard similarity t."""
    total_size = F.col("n_shingles") + F.col(other_size_col)
    return (100 + minhash.min_percent) * max_overlap >= minhash.min_percent * total_size


def _passes_bitmap_filter(minhash: MinHash) -> Column:
    """Check a pair by bitmap Hamming distance, a lower bound on the sets' symmetric difference."""
    word_pairs = (
        (F.get("bitmap", i), F.get("hub_bitmap", i)) for i in range(_BITMAP_WORDS)
    )
    distance = sum(
        F.bit_count(word.bitwiseXOR(hub_word)) for word, hub_word in word_pairs
    )
    return _passes_positional_filter(
        (F.col("n_shingles") + F.col("hub_size") - distance) / 2, "hub_size", minhash
    )


def _star_edges(
    members: DataFrame, hubs: DataFrame, bitmaps: DataFrame | None, minhash: MinHash
) -> DataFrame:
    """Return distinct candidate pairs of each `hub` and its bucket's members from other groups."""
    hub_rows = hubs.select(*_MEMBER_COLUMNS).toDF(
        "bucket", "hub", "hub_size", "hub_room", "hub_group"
    )
    is_candidate = _passes_positional_filter(
        F.least("room", "hub_room"), "hub_size", minhash
    )
    if bitmaps is not None:
        members = members.join(bitmaps, "doc_id")
        is_candidate = is_candidate & _passes_bitmap_filter(minhash)
        hub_rows = hub_rows.join(bitmaps.toDF("hub", "hub_bitmap"), "hub")
    edges = skew_safe_join(members, hub_rows, ["bucket"]).filter(
        F.col("group") != F.col("hub_group")
    )
    pairs = edges.filter(is_candidate).groupBy(
        F.least("hub", "doc_id"), F.greatest("hub", "doc_id")
    )
    endpoints = F.min("hub").alias("hub"), F.max("doc_id").alias("doc_id")
    return pairs.agg(*endpoints).select("hub", "doc_id")


def _verify_candidate_edges(
    edges: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the edges whose full shingle sets meet the similarity threshold."""

    def filter_similar(rows: Rows) -> Rows:
        cached_text, hub_shingles = None, set()
        for hub_id, document_id, text, hub_text in rows:
            if hub_text != cached_text:
                cached_text = hub_text
                hub_shingles = minhash.shingles(hub_text)
            if minhash.are_similar(hub_shingles, minhash.shingles(text)):
                yield document_id, hub_id

    with_texts = edges.join(texts, "doc_id").select("hub", "doc_id", "text")
    pairs = skew_safe_join(with_texts, texts.toDF("hub", "hub_text"), ["hub"])
    return map_rows(pairs, filter_similar, "node bigint, root bigint")


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple groups, adding each bucket's `largest_group` and
    minimum set size (`smallest`)."""
    members = members.select(*_MEMBER_COLUMNS)
    multi_group_buckets = (
        members.groupBy("bucket", "group")
        .agg(F.count("*").alias("n_members"), F.min("n_shingles").alias("smallest"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_groups"),
            F.min("smallest").alias("smallest"),
            F.max(F.struct("n_members", "group"))["group"].alias("largest_group"),
        )
        .filter("n_groups > 1")
    )
    return stage(skew_safe_join(members, multi_group_buckets, ["bucket"]))

"""Exact unigram token counts per document, segmenting each distinct word of the corpus once.

Pre-tokens are range-partitioned and sorted so that those with a common prefix share a trie. Token
counts for the most common ones are broadcast for a map-side lookup. Only the remaining rare words
are shuffled, never the document text.
"""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.frames import Rows, doc_id, map_rows, broadcast_factory, utf8
from creaseline.llm.unigram import PreTokenTrie, UnigramModel
from creaseline.runtime import stage

MAX_COMMON_WORDS = 300_000

_MAX_COMMON_WORD_LENGTH = 64
_MAX_COUNTER_SIZE = 500_000
_MIN_WORD_COUNT = 3


def count_tokens(
    docs: DataFrame, model: UnigramModel, max_common: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_pre_tokens` and `n_tokens` per row, using the best segmentation.

    A pre-token is a word prefixed with the word-start marker. Ties between segmentations go to the
    one with the fewest tokens. At most `max_common` words of at most 64 bytes are broadcast; this
    affects where a word is looked up, never its count. Null and empty texts have 0 tokens. Rows
    with null or duplicate ids are counted like any other, with one output row each.
    """
    get_trie = broadcast_factory(docs.sparkSession, PreTokenTrie, model)
    texts = docs.select(doc_id(), utf8())
    common_counts = (
        _count_word_tokens(_find_common_words(texts, max_common), get_trie)
        .toArrow()
        .to_pydict()
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        dict(zip(*common_counts.values()))
    )

    def count_common_tokens(rows: Rows) -> Rows:
        lookup = broadcast_counts.value
        for document_id, text in rows:
            words = text.split()
            counts = list(map(lookup.get, words))
            unmatched_words = [
                word for word, count in zip(words, counts) if count is None
            ]
            yield document_id, len(words), sum(filter(None, counts)), unmatched_words

    schema = (
        "doc_id bigint, n_pre_tokens bigint, common_tokens bigint, rare array<binary>"
    )
    keyed = map_rows(texts, count_common_tokens, schema).withColumn(
        "key", F.monotonically_increasing_id()
    )
    partial_counts = stage(keyed)
    rare_words = partial_counts.select("key", F.explode("rare").alias("word"))
    rare_counts = (
        _count_word_tokens(rare_words, get_trie)
        .groupBy("key")
        .agg(F.sum("n_tokens").alias("extra"))
    )
    total_tokens = F.col("common_tokens") + F.coalesce("extra", F.lit(0))
    joined = partial_counts.join(rare_counts, "key", "left")
    return joined.select("doc_id", "n_pre_tokens", total_tokens.alias("n_tokens"))


def _count_word_tokens(
    words: DataFrame, get_trie: Callable[[], PreTokenTrie]
) -> DataFrame:
    """Return each row's `key` and the `n_tokens` of its `word`. Skewed words span several tasks."""

    def tokenize_partition(rows: Rows) -> Rows:
        insert = get_trie().insert
        last_word = None
        n_tokens = 0
        for key, word in rows:
            if word != last_word:
                last_word = word
                n_tokens = insert(word.decode(errors="replace"))
            yield key, n_tokens

    sorted_words = words.repartitionByRange("word", "key").sortWithinPartitions("word")
    key_type = words.schema["key"].dataType.simpleString()
    return map_rows(
        sorted_words.select("key", "word"),
        tokenize_partition,
        f"key {key_type}, n_tokens bigint",
    )


def _find_common_words(texts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` frequent words, using each word as its own `key`."""
    word_counts = map_rows(
        texts.select("text"), _count_partition_words, "word binary, uses bigint"
    )
    # Group frequencies into at most 512 log-scale buckets and keep the highest that fit the limit.
    frequency_bucket = F.floor(8 * F.log2(F.sum("uses"))).alias("frequency")
    bucketed = stage(word_counts.groupBy("word").agg(frequency_bucket))
    selected_buckets = []
    for bucket, count in sorted(
        bucketed.groupBy("frequency").count().collect(), reverse=True
    ):
        if (limit := limit - count) >= 0:
            selected_buckets.append(bucket)
    return bucketed.filter(F.col("frequency").isin(selected_buckets)).select(
        F.col("word").alias("key"), "word"
    )


def _count_partition_words(rows: Rows) -> Rows:
    def filter_candidates(counter: Counter) -> Rows:
        return (
            (word, count)
            for word, count in counter.items()
            if count >= _MIN_WORD_COUNT and len(word) <= _MAX_COMMON_WORD_LENGTH
        )

    counter = Counter()
    for (text,) in rows:
        counter.update(text.split())
        if len(counter) >= _MAX_COUNTER_SIZE:
            yield from filter_candidates(counter)
            counter = Counter()
    yield from filter_candidates(counter)

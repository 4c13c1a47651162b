"""Document scoring with a corpus-wide n-gram model, sharded so no machine has to hold all of it.

Documents are hash-partitioned into batches. Each batch sends its distinct n-grams and their counts
to the shards that own their hashes, and each shard responds with the counts across all training
documents (as in Brants et al., "Large Language Models in Machine Translation", 2007). The batch
then builds its part of the backoff automaton and scores its texts. Nothing is pruned or broadcast,
and each n-gram is shuffled once per batch regardless of its frequency.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from creaseline.llm.backoff import BackoffAutomaton, Smoothing, TokenBatch
from creaseline.llm.frames import Rows, doc_id, map_rows, utf8
from creaseline.llm.words import factorize_hashes

# Target bytes of text per batch. A task needs roughly 30 times this much memory.
BATCH_BYTES = 12 << 20

_ROW_OVERHEAD_BYTES = 32
_PACKED_SCHEMA = "batch int, doc_id bigint, held_out boolean, text binary"
_REQUEST_SCHEMA = "length int, shard int, batch int, gaps binary, counts binary"
_RESPONSE_SCHEMA = "length int, shard int, batch int, counts binary"
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_documents(
    docs_df: DataFrame,
    held_out: Column | None = None,
    smoothing: Smoothing = Smoothing(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute each row's log10 probability `score` under a model trained on rows not `held_out`.

    Tokens are the ASCII-lowercased words plus one end token. The result also contains `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training
    tokens), `base_score` (unigram score with add-one smoothing) and `perplexity`. N-grams are
    identified by 64-bit hashes.

    Null or empty text is a single end token. A null `held_out` is treated as false. Rows with null
    or duplicate ids are trained on and scored normally, each producing one output row. Without
    training data, the unknown token has probability 1 and all scores are 0. `batch_bytes` does not
    affect results; increase it with executor memory, since larger batches exchange fewer, larger
    messages.
    """
    is_held_out = F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out")
    texts_df = docs_df.select(doc_id(), is_held_out, utf8())
    total_bytes = (
        texts_df.agg(
            F.sum(F.octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(total_bytes / batch_bytes))

    keyed_df = texts_df.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_partitions)), "*"
    )
    batches = (
        map_rows(keyed_df, _compress, _PACKED_SCHEMA)
        .repartitionById(n_partitions, "batch")
        .groupBy("batch")
    )
    requests_df = batches.applyInArrow(
        lambda batch: _build_count_requests(batch, smoothing.order, n_partitions),
        _REQUEST_SCHEMA,
    )
    shards = requests_df.repartitionById(n_partitions, "shard").groupBy(
        "shard", "length"
    )

    # Compute the totals in a scalar subquery so they reuse the main plan's shuffles.
    vocab_sizes_df = shards.applyInArrow(
        _vocabulary_size, "n_tokens bigint, n_distinct bigint"
    )
    totals = vocab_sizes_df.agg(
        F.array(F.sum("n_tokens"), F.sum("n_distinct"))
    ).scalar()
    responses_df = shards.applyInArrow(
        _build_count_responses, _RESPONSE_SCHEMA
    ).withColumn("totals", totals)
    cogrouped = batches.cogroup(
        responses_df.repartitionById(n_partitions, "batch").groupBy("batch")
    )
    scored_df = cogrouped.applyInArrow(
        lambda batch, responses: _score_batch(batch, responses, smoothing),
        _SCORE_SCHEMA,
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _compress(rows: Rows) -> Rows:
    compress = ZstdCompressor(level=1).compress
    return ((*other_fields, compress(text)) for *other_fields, text in rows)


def _tokens(batch: pa.Table) -> TokenBatch:
    return TokenBatch(map(ZstdDecompressor().decompress, batch["text"].to_pylist()))


def _build_count_requests(batch: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Build one request per n-gram length and shard, with delta-encoded hashes and local counts."""
    tokens, requests = _tokens(batch), []
    train_mask = np.repeat(~batch["held_out"].to_numpy(), tokens.lengths)
    for length, (positions, hashes) in enumerate(tokens.ngrams(order), 1):
        hashes, ngram_ids = factorize_hashes(hashes)
        counts = np.bincount(ngram_ids[train_mask[positions]], minlength=len(hashes))
        shards, offsets = np.unique((hashes >> 32) * n_shards >> 32, return_index=True)
        deltas = np.diff(hashes, prepend=np.uint64(0))
        deltas[offsets] = hashes[offsets]
        routing_cols = {
            "length": length,
            "shard": shards,
            "batch": batch["batch"][0].as_py(),
        }
        routing_cols = {
            name: np.full(len(shards), value, np.int32)
            for name, value in routing_cols.items()
        }
        payload = {"gaps": _pack(deltas, offsets), "counts": _pack(counts, offsets)}
        requests.append(pa.table(routing_cols | payload))
    return pa.concat_tables(requests)


def _aggregate_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's count per distinct n-gram, each entry's n-gram id, and request offsets."""
    hashes = [deltas.cumsum() for deltas in _unpack(requests["gaps"])]
    offsets = np.cumsum([0, *map(len, hashes[:-1])])
    distinct_hashes, ngram_ids = factorize_hashes(np.concatenate(hashes))
    totals = np.zeros(len(distinct_hashes), np.uint64)
    np.add.at(totals, ngram_ids, np.concatenate(list(_unpack(requests["counts"]))))
    return totals, ngram_ids, offsets


def _build_count_responses(requests: pa.Table) -> pa.Table:
    totals, ngram_ids, offsets = _aggregate_counts(requests)
    counts = _pack(totals[ngram_ids], offsets)
    return requests.select(["length", "shard", "batch"]).append_column("counts", counts)


def _vocabulary_size(requests: pa.Table) -> pa.Table:
    totals = (
        _aggregate_counts(requests)[0]
        if requests["length"][0].as_py() == 1
        else np.zeros(0)
    )
    return pa.table(
        {"n_tokens": [int(totals.sum())], "n_distinct": [np.count_nonzero(totals)]}
    )


def _score_batch(
    batch: pa.Table, responses: pa.Table, smoothing: Smoothing
) -> pa.Table:
    n_tokens, n_distinct = responses["totals"][0].as_py()
    counts = []
    for length in range(1, smoothing.order + 1):
        ngram_responses = responses.filter(pc.field("length") == length).sort_by(
            "shard"
        )
        counts.append(
            np.concatenate(
                [np.zeros(0, np.uint64), *_unpack(ngram_responses["counts"])]
            )
        )
    tokens = _tokens(batch)
    automaton = BackoffAutomaton(tokens, counts, n_tokens + n_distinct + 1, smoothing)
    scores = {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_tokens": tokens.lengths,
        "n_known": tokens.per_text(counts[0][automaton.labels] > 0),
        "train_tokens": np.full(len(batch), n_tokens),
        "base_score": tokens.per_text(automaton.weights_without_history()),
        "score": tokens.per_text(automaton.read()),
    }
    return pa.table(scores)


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each chunk of 64-bit values into a message, byte-shuffled so that zeros compress well."""
    compress = ZstdCompressor(level=1).compress
    chunks = np.split(values.astype("<u8").view(np.uint8).reshape(-1, 8), offsets)[1:]
    return pa.array([compress(chunk.T.tobytes()) for chunk in chunks], pa.binary())


def _unpack(messages: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for byte_planes in map(ZstdDecompressor().decompress, messages.to_pylist()):
        yield np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.copy().view(
            "<u8"
        ).ravel()

"""BPE encoding and decoding, with passages repeated in the corpus encoded only once.

Texts are split into content-defined chunks. A repeated chunk is encoded from the first document
that contains it, and its token ids are joined to the others. Each document then encodes its
remaining text and re-encodes the chunk boundaries, which gives exactly the same ids as encoding it
whole. Texts are shuffled once, compressed; the other shuffles carry only fingerprints and the token
ids of shared chunks.
"""

from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from creaseline.llm.bpe_codec import Codec, has_word_end
from creaseline.llm.chunks import Chunking
from creaseline.llm.frames import Rows, doc_id, map_rows, broadcast_factory, utf8
from creaseline.operators.relational import skew_safe_join
from creaseline.runtime import stage

# The hash distinguishes rows that have the same id but different texts.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]

# Encoding batch size and fixed per-row overhead, both in characters.
_CHARS_PER_BATCH, _CHARS_PER_ROW = 4_000_000, 64

Bounds = list[tuple[int, int]]


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    chunking: Chunking = Chunking(),
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row into `doc_id`, token `ids` and `reused_chars` (length of shared chunks).

    `tokenizer_file` is a `tokenizers` JSON file on the submitting machine. No special tokens are
    added. With `decode`, the same pass also returns the `decoded` text. A null text is treated as
    empty and has no tokens. Rows with a null or duplicate id are encoded normally, one result each.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_file)
    texts = docs.select(doc_id(), F.xxhash64(utf8()).alias("text_hash"), utf8())
    chunks = _filter_repeated_chunks(stage(_cut(texts, chunking)))
    compressed = _compress(texts)
    shared_spans = (
        skew_safe_join(
            chunks, _encode_shared_chunks(chunks, compressed, get_codec), ["chunk"]
        )
        .groupBy(_DOCUMENT_KEYS)
        .agg(F.collect_set(F.struct("start", "end", "packed")).alias("spans"))
    )

    def assemble_documents(rows: Rows) -> Rows:
        codec = get_codec()
        for document_id, text, spans, gaps in _encode_spans(rows, codec, _gaps):
            reused = {(span["start"], span["end"], span["packed"]) for span in spans}
            ids = codec.join(text, [*reused, *gaps])
            encoded = document_id, ids, sum(end - start for start, end, _ in reused)
            yield (*encoded, codec.decode(ids)) if decode else encoded

    schema = (
        "doc_id bigint, ids array<int>, reused_chars bigint"
        + ", decoded string" * decode
    )
    return map_rows(
        _join_spans(compressed, shared_spans, "left"), assemble_documents, schema
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and the `decoded` text with special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, tokenizer_file)

    def decode_rows(rows: Rows) -> Rows:
        codec = get_codec()
        return ((key, codec.decode(np.array(ids or [], np.int64))) for key, ids in rows)

    compacted = encoded.select(doc_id(), F.array_compact("ids").alias("ids"))
    return map_rows(compacted, decode_rows, "doc_id bigint, decoded string")


def _broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Callable[[], Codec]:
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    Codec(vocabulary)  # Fail fast on an unsupported vocabulary, before any job starts.
    return broadcast_factory(spark, Codec, vocabulary)


def _cut(texts: DataFrame, chunking: Chunking) -> DataFrame:
    """Return each chunk's fingerprint and offsets.

    Chunks that lie within a single word are skipped, as they have no reusable tokens.
    """

    def fingerprint_chunks(rows: Rows) -> Rows:
        for *doc_key, raw in rows:
            text = raw.decode(errors="replace")
            for start, end in chunking.spans(text):
                if has_word_end(text, start, end):
                    yield *doc_key, xxh3_128_digest(
                        text[start:end].encode()
                    ), start, end

    schema = "doc_id bigint, text_hash bigint, chunk binary, start int, end int"
    return map_rows(texts, fingerprint_chunks, schema)


def _filter_repeated_chunks(chunks: DataFrame) -> DataFrame:
    """Return all occurrences of the chunks that appear more than once."""
    repeated = chunks.groupBy("chunk").count().filter("count > 1").select("chunk")
    return stage(skew_safe_join(chunks, repeated, ["chunk"]))


def _encode_shared_chunks(
    chunks: DataFrame, compressed: DataFrame, get_codec: Callable[[], Codec]
) -> DataFrame:
    """Encode each distinct `chunk` to `packed` ids, using the first document that contains it."""
    first_occurrences = (
        chunks.groupBy("chunk")
        .agg(F.min(F.struct(*_DOCUMENT_KEYS, "start", "end")).alias("first"))
        .select("chunk", "first.*")
        .groupBy(_DOCUMENT_KEYS)
        .agg(F.collect_list(F.struct("chunk", "start", "end")).alias("spans"))
    )

    def encode(rows: Rows) -> Rows:
        for _, _, spans, encoded in _encode_spans(
            rows, get_codec(), lambda s, _: _bounds(s)
        ):
            yield from (
                (span["chunk"], packed) for span, (*_, packed) in zip(spans, encoded)
            )

    return map_rows(
        _join_spans(compressed, first_occurrences, "inner"),
        encode,
        "chunk binary, packed binary",
    )


def _join_spans(compressed: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join spans to the compressed texts, forcing a sort-merge join so both calls share a shuffle.

    With a broadcast, each join would recompress the texts in a second Python worker per task, and
    the executor would keep those workers for the rest of the session.
    """
    return skew_safe_join(compressed, spans.hint("merge"), _DOCUMENT_KEYS, how)


def _compress(texts: DataFrame) -> DataFrame:
    """Compress texts with Zstandard.

    For prose, the result is a third smaller than with Spark's own shuffle compression.
    """

    def compress_rows(rows: Rows) -> Rows:
        compress = zstandard.ZstdCompressor(level=1).compress
        return ((*doc_key, compress(text)) for *doc_key, text in rows)

    return map_rows(
        texts, compress_rows, "doc_id bigint, text_hash bigint, text binary"
    )


def _encode_spans(
    rows: Rows, codec: Codec, get_bounds: Callable[[list[dict], int], Bounds]
) -> Rows:
    """Yield each compressed document's id, text, spans and encoded `get_bounds` ranges."""
    for batch in _decompress_batches(rows):
        selected = [(text, get_bounds(spans, len(text))) for _, text, spans in batch]
        packed = iter(
            codec.encode([text[a:b] for text, bounds in selected for a, b in bounds])
        )
        for row, (_, bounds) in zip(batch, selected):
            yield *row, [(start, end, next(packed)) for start, end in bounds]


def _decompress_batches(rows: Rows) -> Iterator[list[tuple]]:
    decompress = zstandard.ZstdDecompressor().decompress
    batch = []
    n_chars = 0
    for document_id, _, compressed, spans in rows:
        text = decompress(compressed).decode(errors="replace")
        batch.append((document_id, text, spans or []))
        n_chars += len(text) + _CHARS_PER_ROW
        if n_chars >= _CHARS_PER_BATCH:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _bounds(spans: list[dict]) -> Bounds:
    return [(span["start"], span["end"]) for span in spans]


def _gaps(spans: list[dict], length: int) -> Bounds:
    offsets = [0, *chain.from_iterable(sorted(set(_bounds(spans)))), length]
    return [(start, end) for start, end in batched(offsets, 2) if start < end]

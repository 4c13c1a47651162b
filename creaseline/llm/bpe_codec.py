"""Per-task BPE codec that caches encoded words and re-encodes chunk boundaries."""

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A word includes its leading whitespace. Python also treats the four separator control characters
# as whitespace, which Unicode and the tokenizers do not.
_SPACE = r"[^\S\x1c-\x1f]"
_OTHER = r"[\S\x1c-\x1f]"
split_words = re.compile(f"{_SPACE}*+{_OTHER}+|{_SPACE}+").findall
has_word_end = re.compile(f"{_OTHER}{_SPACE}").search

_WORD_CACHE_BYTES = 10 << 20
_WORDS_PER_CALL = 256
_INITIAL_WINDOW = 24
_PROBE_TEXT = "It's  1984,\tand\n\n all's well.\nÉtude\N{NO-BREAK SPACE} no. 5 \n"

# A chunk's start offset, end offset and the packed ids of its text encoded in isolation.
EncodedSpan = tuple[int, int, bytes]


class Codec:
    """Encodes text to packed ids: token ids as bytes, in the smallest unsigned type that fits.

    The vocabulary is the JSON content of a `tokenizers` file. It must never merge across word
    boundaries, which holds for byte-level BPE and for BPE with end-of-word markers. Truncation and
    padding are disabled.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(self._tokenizer.get_vocab().values())
        self._id_type = np.min_scalar_type(max_id)
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 1)), pa.string()
        )
        self._cache = pa.schema(
            {"word": pa.string(), "packed": pa.binary()}
        ).empty_table()
        if b"".join(
            map(self._encode_whole, split_words(_PROBE_TEXT))
        ) != self._encode_whole(_PROBE_TEXT):
            raise ValueError(
                "This vocabulary encodes a word differently alone and in a text."
            )

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's packed ids. Every call scans the cache, so batch several megabytes."""
        word_lists = _split_before_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        packed = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, packed), b""
        ).to_pylist()

    def join(self, text: str, spans: Iterable[EncodedSpan]) -> np.ndarray:
        """Merge independently encoded chunks that cover a text into that text's token ids."""
        packed = bytearray()
        for span in sorted(spans):
            self._append(packed, text, span)
        return np.frombuffer(packed, self._id_type).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens. Unknown ids are skipped."""
        ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        if self._tokenizer.decoder is not None:
            return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        tokens = self._tokens.take(ids).drop_null()
        return pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), " ")[
            0
        ].as_py()

    def _append(self, packed: bytearray, text: str, span: EncodedSpan) -> None:
        """Append a chunk's ids to `packed`, which holds the ids of the preceding text.

        A chunk boundary may split a word, so a window around it is re-encoded. The window grows
        until its outermost words encode exactly as they already do on each side.
        """
        (start, end, chunk), encode = span, self._encode_whole
        if start in (0, end):
            packed += chunk
            return
        radius = _INITIAL_WINDOW
        while True:
            at_start = start <= radius
            at_end = start + radius >= end
            before = split_words(text[max(0, start - radius) : start])[
                0 if at_start else 1 :
            ]
            after = split_words(text[start : min(end, start + radius)])[
                : None if at_end else -1
            ]
            radius *= 2
            if (len(before) < 2 and not at_start) or (len(after) < 2 and not at_end):
                continue
            window = encode("".join(before + after))
            prefix_matches = at_start or window.startswith(encode(before[0]))
            if prefix_matches and (at_end or window.endswith(encode(after[-1]))):
                break
        del packed[len(packed) - len(encode("".join(before))) :]
        packed += window + chunk[len(encode("".join(after))) :]

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the packed ids of distinct words, using and updating the LRU cache."""
        is_hit = pc.is_in(self._cache["word"], words)
        hits = self._cache.filter(is_hit)
        unused = self._cache.filter(pc.invert(is_hit))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = pa.chunked_array(
            map(self._encode_each, batches), pa.binary()
        ).combine_chunks()
        entries = pa.concat_tables(
            [hits, pa.table({"word": misses, "packed": encoded})]
        )

        by_recency = pa.concat_tables([entries, unused])
        cum_bytes = np.cumsum(pc.binary_length(by_recency["word"]).to_numpy())
        self._cache = by_recency.slice(
            0, cum_bytes.searchsorted(_WORD_CACHE_BYTES)
        ).combine_chunks()
        return (
            entries["packed"].take(pc.index_in(words, entries["word"])).combine_chunks()
        )

    def _encode_each(self, words: pa.StringArray) -> pa.BinaryArray:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self._id_type)
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)) * ids.itemsize
        )
        return _slice_by_offsets(ids.tobytes(), offsets, pa.binary())

    def _encode_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self._id_type).tobytes()


def _split_before_whitespace(texts: Sequence[str]) -> pa.ListArray:
    """Split each text like `split_words`, but only at boundaries detectable without decoding UTF-8.

    Non-ASCII whitespace is either two bytes starting with C2, or three starting with E1 to E3.
    """
    encoded = [text.encode() for text in texts]
    joined = b"".join(encoded)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    lead_bytes = data[spaces - 3]
    is_safe_split = (data[spaces - 2] != 0xC2) & (
        (lead_bytes < 0xE1) | (lead_bytes > 0xE3)
    )
    split_points = spaces[is_safe_split & (data[spaces - 1] > ord(" "))]
    word_offsets = np.insert(
        split_points, split_points.searchsorted(text_offsets), text_offsets
    )
    words = _slice_by_offsets(joined, word_offsets, pa.string())
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)


def _slice_by_offsets(
    data: bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Return a zero-copy Arrow array of the byte ranges between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)

"""Word counting and word n-gram hashing. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Matches the same words as `bytes.split()` on UTF-8 text.
WORD = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the index of each input hash among them.

    Sorting values is several times faster than argsort, so each hash's original index is packed
    into its low bits. A second sort fixes the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sort_order = packed.view(np.int64)
    sorted_hashes = hashes[sort_order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = sorted_hashes.argsort(kind="stable")
        sort_order = sort_order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    is_first = np.ones(len(hashes), bool)
    codes = np.empty(len(hashes), np.int32)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    codes[sort_order] = is_first.cumsum(dtype=np.int32) - 1
    return sorted_hashes[is_first], codes


def window_hashes(words: Sequence[bytes], window_size: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of words, in order; empty if there are too few."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_windows = max(0, len(words) - window_size + 1)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + n_windows]
    return mix64(hashes)

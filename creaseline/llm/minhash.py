"""MinHash sketches of word shingles, using one-permutation hashing with optimal densification.

Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum hash.
An empty bin copies the first non-empty bin in its own random probe sequence, which is the same for
all documents (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from creaseline.llm.words import GOLDEN_GAMMA, mix64, window_hashes


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose shingle Jaccard similarity is at least `min_percent`.

    Shingles are runs of `shingle_words` ASCII-lowercased words; a shorter text is a single shingle.
    Sets with similarity s share a bucket with probability 1 - (1 - s^band_bins)^bands. The default
    false negative rate is 3 in a million at s = 0.8, and under 1 in 100 million at s = 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_bins: int = 5

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the text's set of shingles as unhashed byte strings."""
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of the text's shingles in ascending order."""
        words = text.lower().split()
        hashes = np.sort(
            window_hashes(words, max(1, min(self.shingle_words, len(words))))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return one MinHash value per bin. `hashes` must be non-empty and sorted ascending."""
        bin_offsets = hashes.searchsorted(self._bin_starts)
        nonempty_bins = np.flatnonzero(np.diff(bin_offsets, append=len(hashes)))
        source_bins = nonempty_bins[self._probe_turns[:, nonempty_bins].argmin(axis=1)]
        return hashes[bin_offsets[source_bins]]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, hashed from the band's index and bin values."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for values in self.signature(hashes).reshape(self.band_bins, self.bands):
            keys = keys * GOLDEN_GAMMA + values
        return keys.view(np.int64)

    @cached_property
    def _bin_starts(self) -> np.ndarray:
        n_bins = self.bands * self.band_bins
        return np.array([(i << 64) // n_bins for i in range(n_bins)], np.uint64)

    @cached_property
    def _probe_turns(self) -> np.ndarray:
        """Entry [i, j] is bin j's rank in bin i's probe sequence. Each bin probes itself first."""
        n_bins = len(self._bin_starts)
        sort_keys = mix64(
            np.arange(1, n_bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(n_bins, -1)
        np.fill_diagonal(sort_keys, 0)
        return sort_keys.argsort().argsort().astype(np.min_scalar_type(n_bins))

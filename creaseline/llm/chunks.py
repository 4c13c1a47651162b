"""Content-defined chunking, where each boundary depends only on the characters just before it.

A passage is therefore split the same way wherever it appears, and edits affect only nearby chunks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# A gear hash adds one term per character and shifts the older ones, so 32 bits span 32 characters.
_WINDOW = 32
_GEAR_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Chunking:
    """Chunk size settings in characters: minimum length, mean boundary spacing, maximum length."""

    shortest: int = 128
    spacing: int = 512
    longest: int = 4096

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each chunk. Together they cover the text."""
        boundaries = (
            np.flatnonzero(_rolling_hashes(text) <= 0xFFFFFFFF // self.spacing) + 1
        )
        start = 0
        while start < len(text):
            index = boundaries.searchsorted(start + self.shortest)
            next_boundary = (
                int(boundaries[index]) if index < len(boundaries) else len(text)
            )
            end = min(next_boundary, start + self.longest)
            yield start, end
            start = end


def _rolling_hashes(text: str) -> np.ndarray:
    """Hash the window ending at each character, by repeatedly doubling the window width."""
    hashes = np.frombuffer(text.encode("utf-32-le"), "<u4") * _GEAR_MULTIPLIER
    hashes ^= hashes >> 15
    width = 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes

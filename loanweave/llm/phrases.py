"""Split texts into phrases using content-defined chunking, so identical passages get the same boundaries.

An anchor is a short span whose middle eight bytes have the minimum hash within that span. A phrase runs from the
start of one anchor to the end of the next; the first and last phrases extend to the ends of the text. Identical
windows of `length` bytes contain the same anchors, and therefore the same complete phrases, wherever they occur.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_GRAM_BYTES = 8
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowCells(NamedTuple):
    """Runs of consecutive windows that contain the same anchors.

    A cell's windows start at offsets in [`start`, `stop`) and contain the anchors in [`first`, `end`). Each window
    consists of a suffix of phrase `first`, the complete phrases in between (the core) and a prefix of phrase `end`.
    """

    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @property
    def core_phrases(self) -> np.ndarray:
        """The number of complete phrases per cell: 0 with a single anchor, -1 with none."""
        return self.end - self.first - 1


@dataclass(frozen=True)
class PhraseChunker:
    """Content-defined chunker for windows of `length` bytes, each of which contains about five anchors."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 20:
            raise ValueError("Repeats must be at least 20 bytes long")

    @property
    def radius(self) -> int:
        return (self.length - _GRAM_BYTES) // 12

    @property
    def anchor_bytes(self) -> int:
        return 2 * self.radius + _GRAM_BYTES

    def anchors(self, text: bytes) -> np.ndarray:
        """Return the start offsets of the anchors. The text must be at least `length` bytes long.

        Among tied minima only the first and last count, so a periodic span has anchors only at its ends.
        """
        grams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=1)
        hashes = ((grams * _HASH_MULTIPLIER) >> 32).astype(np.uint32)
        rolling_min, width = hashes, 1
        while width < self.radius:
            step = min(width, self.radius - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        middle = hashes[self.radius : -self.radius]
        left_min = rolling_min[: len(middle)]
        right_min = rolling_min[self.radius + 1 :]
        return np.flatnonzero(
            (middle <= np.minimum(left_min, right_min))
            & (middle < np.maximum(left_min, right_min))
        )

    def bounds(
        self, anchors: np.ndarray, n_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each phrase."""
        return np.concatenate([[0], anchors]), np.concatenate(
            [anchors + self.anchor_bytes, [n_bytes]]
        )

    def symbols(self, text: bytes, anchors: np.ndarray) -> np.ndarray:
        """Return a non-negative hash of each phrase."""
        starts, ends = self.bounds(anchors, len(text))
        hashes = [
            xxh3_64_intdigest(text[start:end]) >> 1
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.array(hashes, np.int64)

    def cells(self, anchors: np.ndarray, n_bytes: int) -> WindowCells:
        """Group all windows of a text into cells by the anchors they contain."""
        max_offset = self.length - self.anchor_bytes
        n_windows = n_bytes - self.length + 1
        boundaries = np.concatenate([[0, n_windows], anchors + 1, anchors - max_offset])
        boundaries = np.unique(
            boundaries[(boundaries >= 0) & (boundaries <= n_windows)]
        )
        starts = boundaries[:-1]
        return WindowCells(
            starts,
            boundaries[1:],
            anchors.searchsorted(starts),
            anchors.searchsorted(starts + max_offset, "right"),
        )

"""Word shingling, b-bit MinHash signatures, and join keys for a multi-index Hamming join on those signatures."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
N_HASHES = 128
# Each minimum hash is reduced to a 16-bit symbol.
SYMBOL = np.dtype("<u2")

_RNG = np.random.RandomState(5)
_WORD_MULTIPLIERS = _RNG.randint(0, 2**64, SHINGLE_WORDS, np.uint64) | 1
_POSITION_MULTIPLIERS = _RNG.randint(0, 2**64, N_HASHES, np.uint64) | 1
_SLOPES, _SHIFTS = _RNG.randint(0, 2**32, (2, N_HASHES, 1), np.uint32) | 1
_SHINGLES_PER_BATCH = 2048
_SYMBOLS_PER_BATCH = 1 << 20


def shingle_set(text: bytes) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles. Texts of one to four words yield one shingle.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(SHINGLE_WORDS, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    shingles = np.sort(
        sum(
            word_hashes[i : i + n_shingles] * _WORD_MULTIPLIERS[i] for i in range(width)
        )
    )
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def signature(shingles: np.ndarray) -> bytes:
    """Return the MinHash signature of a shingle set, with one symbol per hash function.

    The probability that two sets agree on a symbol is approximately their Jaccard similarity.
    """
    values = (shingles >> 32).astype(np.uint32)
    minima = np.full(N_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        permuted = _SLOPES * values[start : start + _SHINGLES_PER_BATCH]
        permuted += _SHIFTS
        np.minimum(minima, permuted.min(axis=1), out=minima)
    return (minima ^ (minima >> 16)).astype(SYMBOL).tobytes()


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing that finds all pairs of signatures within Hamming distance `radius`.

    Signatures are split into more than `radius / 2` chunks, so by the pigeonhole principle such a pair has a chunk
    with at most one mismatch. Each chunk yields one key per possible mismatch position, hashed from its other symbols.
    """

    radius: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "HammingIndex":
        """Choose the smallest radius that a pair at exactly `similarity` exceeds with probability <= `miss_rate`."""
        pmf = (
            math.comb(N_HASHES, distance)
            * (1 - similarity) ** distance
            * similarity ** (N_HASHES - distance)
            for distance in range(N_HASHES + 1)
        )
        return cls(sum(cdf < 1 - miss_rate for cdf in accumulate(pmf)))

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one join key per signature and symbol position."""
        n_chunks = self.radius // 2 + 1
        chunk_ids = np.arange(N_HASHES) * n_chunks // N_HASHES
        terms = (signatures.astype(np.uint64) + 1) * _POSITION_MULTIPLIERS
        chunk_hashes = np.add.reduceat(
            terms, chunk_ids.searchsorted(np.arange(n_chunks)), axis=1
        )
        return (chunk_hashes[:, chunk_ids] - terms).view(np.int64)

    def within_radius(
        self, left: Sequence[bytes], right: Sequence[bytes]
    ) -> np.ndarray:
        """Return a boolean matrix marking the signature pairs within Hamming distance `radius`."""
        lhs, rhs = (
            np.frombuffer(b"".join(side), SYMBOL).reshape(-1, N_HASHES).T.copy()
            for side in (left, right)
        )
        step = max(1, _SYMBOLS_PER_BATCH // rhs.size)
        mismatches = (
            lhs[:, start : start + step, None] != rhs[:, None]
            for start in range(0, len(left), step)
        )
        return (
            np.concatenate(
                [mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in mismatches]
            )
            <= self.radius
        )


def similar_sets(
    left: Sequence[bytes], right: Sequence[bytes], similarity: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of shingle sets whose Jaccard similarity is at least `similarity`.

    The threshold is checked in exact integer arithmetic. Intersection sizes come from a product of incidence
    matrices, restricted to shingles that occur in at least two distinct sets.
    """
    set_ids = {shingles: i for i, shingles in enumerate(dict.fromkeys([*left, *right]))}
    rows, columns = (
        np.array([set_ids[shingles] for shingles in side]) for side in (left, right)
    )
    sizes = np.array([len(shingles) // 8 for shingles in set_ids])
    shingles = np.frombuffer(b"".join(set_ids), np.uint64)
    order = np.argsort(shingles, kind="stable")
    equals_previous = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    shingle_idx = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersection = np.zeros((len(rows), len(columns)), np.int64)
    n_shared = shingle_idx[-1] + 1 if len(shingle_idx) else 0
    for start in range(0, n_shared, _SHINGLES_PER_BATCH):
        batch = slice(*shingle_idx.searchsorted([start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros(
            (len(sizes), min(_SHINGLES_PER_BATCH, n_shared - start)), np.float32
        )
        incidence[set_idx[batch], shingle_idx[batch] - start] = 1
        intersection += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    union = sizes[rows, None] + sizes[columns] - intersection
    return (intersection * similarity.denominator >= union * similarity.numerator) | (
        rows[:, None] == columns
    )

"""Shingling, MinHash signatures, and pruning and verification of candidate pairs."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    distinct,
    list_sums,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    sorted_unique,
    window_hashes,
)
from starloom.llm.text import hash_strings, split_words

# Signatures store 16 bits per MinHash value, so a band of four values fits in one 64-bit integer.
BAND_VALUES = 4

_VALUES_PER_ROUND = 16
_SHINGLES_PER_BATCH = 1024
_BITS_PER_BATCH = 1 << 24
_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least ``threshold`` over ``width``-word shingles.

    A pair becomes a candidate if its signatures match in any of ``bands`` LSH bands, and is pruned once
    the posterior probability of meeting the threshold falls below ``tolerance``. With the defaults, the
    false negative rate is about one in a million at the threshold, and far lower for more similar pairs.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 32
    tolerance: float = 1e-7

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted 64-bit shingle hashes. Fewer than ``width`` words form a single shingle."""
        words = split_words(texts)
        hashes = hash_strings(words.vocabulary)[words.codes]
        shingles = splitmix64(window_hashes(hashes, self.width))
        return [
            (
                sorted_unique(shingles[start : end - self.width + 1])
                if end - start >= self.width
                else splitmix64(window_hashes(hashes[start:end], max(end - start, 1)))
            )
            for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist())
        ]

    def signature(self, shingles: np.ndarray) -> bytes:
        min_hashes = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = (
                shingles[start : start + _SHINGLES_PER_BATCH, None].astype(np.uint32)
                * self._factors
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype(np.uint16).tobytes()

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass incremental signature comparison (Satuluri and Parthasarathy, 2012)."""
        n_matches = np.zeros(len(left), np.int64)
        for n_compared, min_matches in self.agreements_needed.items():
            values = signatures[:, n_compared - _VALUES_PER_ROUND : n_compared]
            n_matches += (values[left] == values[right]).sum(axis=1)
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        return left, right

    @cached_property
    def agreements_needed(self) -> dict[int, int]:
        """Minimum matches for a pair to remain a candidate, keyed by the number of values compared.

        Under a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior for the similarity.
        Its mass above the threshold t equals P(X <= m) for X ~ Binomial(n + 1, t).
        """
        t, min_matches = self.threshold, {}
        for n in range(
            _VALUES_PER_ROUND, self.bands * BAND_VALUES + 1, _VALUES_PER_ROUND
        ):
            posteriors = accumulate(
                comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(posterior < self.tolerance for posterior in posteriors)
        return min_matches

    def verify(
        self, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check each pair's exact Jaccard similarity against the threshold, using bitsets of shared shingles."""
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids = distinct(np.concatenate(sets))
        is_shared = np.bincount(shingle_ids) > 1
        set_ids = parent_indices(lengths_to_offsets(sizes))[is_shared[shingle_ids]]
        bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        overlap = np.zeros(len(left), np.int64)
        n_bits = int(is_shared.sum())
        bits_per_set = _BITS_PER_BATCH // len(sets)
        for first_bit in range(0, n_bits, bits_per_set):
            n_words = -(-min(n_bits - first_bit, bits_per_set) // 64)
            in_range = (bit_indices >= first_bit) & (
                bit_indices < first_bit + bits_per_set
            )
            membership = np.zeros((len(sets), 64 * n_words), bool)
            membership[set_ids[in_range], bit_indices[in_range] - first_bit] = True
            bitsets = np.packbits(membership, axis=1).view(np.uint64)
            for start in range(0, len(left), _WORDS_PER_BATCH // n_words):
                batch = slice(start, start + _WORDS_PER_BATCH // n_words)
                overlap[batch] += np.bitwise_count(
                    bitsets[left[batch]] & bitsets[right[batch]]
                ).sum(axis=1, dtype=np.int64)
        return overlap / (sizes[left] + sizes[right] - overlap) >= self.threshold

    def consensus(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the majority shingles and a mask of the sets close enough to them to guarantee pairwise similarity.

        If two sets lack m and m' of the c majority shingles and have e and e' extra ones, their Jaccard similarity
        is at least (c - m - m') / (c + e + e'). This bound lies between their two values of (c - 2m) / (c + 2e).
        """
        sizes = np.array([len(shingles) for shingles in sets])
        shingles, shingle_ids = distinct(np.concatenate(sets))
        is_common = 2 * np.bincount(shingle_ids) > len(sets)
        n_common = is_common.sum()
        overlap = list_sums(is_common[shingle_ids], lengths_to_offsets(sizes))
        return (
            shingles[is_common],
            (2 * overlap - n_common) / (n_common + 2 * (sizes - overlap))
            >= self.threshold,
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        """MinHash multipliers. Each is odd, so multiplying by it permutes the 32-bit hash space."""
        return splitmix64(np.arange(self.bands * BAND_VALUES)).astype(
            np.uint32
        ) | np.uint32(1)

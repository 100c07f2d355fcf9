"""Partitioned tables and per-shard computations for a Katz trigram model.

A trigram (u, v, w) is the token w preceded by the tokens u and v. The trigram, its context (u, v),
the bigram (v, w) and its context v all contain v. Partitioning by v therefore co-locates everything
needed to normalise or evaluate them in one shard.

A *frequent* v is a hot key that would overload one shard, so it is split across several by w. If a
pair (v, w) is still too frequent, it is also split by u. Each shard then has only partial data for the
contexts (u, v) of a frequent v, so these are aggregated in separate context shards, keyed by (u, v).
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import (
    hash_bucket,
    distinct,
    find_sorted,
    list_sums,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    take_or_default,
    sum_by_key,
)
from starloom.llm.vocabulary import Frequencies

# Counts above this threshold are not discounted (Katz, 1987).
MAX_DISCOUNTED_COUNT = 5


def good_turing(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute Good-Turing discount ratios, indexed by count, from the number of n-grams with counts 0 to 6.

    A count is not discounted if the data is too sparse to give a ratio between 0 and 1.
    """
    n = counts_of_counts.astype(np.float64)
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1] / n[1]
        discounts = (
            (counts + 1) * n[counts + 1] / (counts * n[counts]) - correction
        ) / (1 - correction)
    return np.concatenate(
        ([1], np.where((discounts > 0) & (discounts < 1), discounts, 1), [1])
    )


def counts_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2), weights, MAX_DISCOUNTED_COUNT + 3
    )[:-1].astype(np.int64)


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


def normalise(
    total: np.ndarray, discounted_mass: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each context's denominator and log10 backoff weight so that its probabilities sum to 1.

    ``discounted_mass`` is the count removed from its n-grams by discounting, and ``lower_order_mass`` is the
    total lower-order probability of their last tokens. If nothing was discounted, one pseudocount is reserved.
    """
    needs_pseudocount = discounted_mass == 0
    denominator = total + needs_pseudocount
    return denominator, np.log10(
        (discounted_mass + needs_pseudocount) / denominator / (1 - lower_order_mass)
    )


@dataclass(frozen=True)
class ShardLayout:
    """Maps trigrams to shards. Its array sizes are bounded by the number of shards.

    Frequent-token shards come first; the remaining tokens are range-partitioned by equal total count.
    """

    frequencies: Frequencies
    shard_tokens: int
    frequent_pairs: np.ndarray
    frequent_pair_counts: np.ndarray

    @property
    def radix(self) -> int:
        """An exclusive upper bound on token ids, so ``a * radix + b`` is a unique composite key."""
        return self.frequencies.n_distinct + 1

    @cached_property
    def spreads(self) -> np.ndarray:
        """The offsets of each frequent token's shard range."""
        is_frequent = self.frequencies.counts > self.shard_tokens
        shards_per_token = -(-self.frequencies.counts[is_frequent] // self.shard_tokens)
        return lengths_to_offsets(
            np.repeat(shards_per_token, self.frequencies.sizes[is_frequent])
        )

    @property
    def n_frequent(self) -> int:
        return len(self.spreads) - 1

    @property
    def n_context_shards(self) -> int:
        """The number of context shards, equal to the number of n-gram shards for frequent tokens."""
        return int(self.spreads[-1])

    @property
    def n_shards(self) -> int:
        return int(self._whole_shard(np.array([self.frequencies.n_distinct]))[0]) + 1

    def frequent_token(self, shard: int) -> int | None:
        """Return the frequent token this shard belongs to, or None for a range-partitioned shard."""
        return (
            int(np.searchsorted(self.spreads, shard, "right")) - 1
            if shard < self.spreads[-1]
            else None
        )

    def pair_keys(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return a composite key for each pair in which both tokens are frequent, and -1 otherwise."""
        return np.where(
            (v < self.n_frequent) & (w < self.n_frequent), v * self.n_frequent + w, -1
        )

    def shard_of(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        shard = self._whole_shard(v)
        is_frequent = v < self.n_frequent
        u = u[is_frequent]
        v = v[is_frequent]
        w = w[is_frequent]
        is_frequent_pair = find_sorted(self.frequent_pairs, self.pair_keys(v, w)) >= 0
        shard[is_frequent] = self.spreads[v] + hash_bucket(
            splitmix64(w) + splitmix64(u) * is_frequent_pair, np.diff(self.spreads)[v]
        )
        return shard

    def context_shard_of(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        return self.spreads[v] + hash_bucket(u, np.diff(self.spreads)[v])

    def _whole_shard(self, v: np.ndarray) -> np.ndarray:
        frequent_total = self.frequencies.total_below(np.array([self.n_frequent]))
        return (
            self.spreads[-1]
            + (self.frequencies.total_below(v) - frequent_total) // self.shard_tokens
        )


class Level(NamedTuple):
    """The n-grams of one order in one shard, grouped by sorted ``contexts`` with group lengths in ``sizes``.

    A bigram context is the token v. A trigram context is v's index in the bigram contexts times the radix, plus u.
    """

    contexts: np.ndarray
    sizes: np.ndarray
    last_tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(
        cls, contexts: np.ndarray, w: np.ndarray, occurrences: np.ndarray, radix: int
    ) -> tuple["Level", np.ndarray]:
        """Aggregate occurrences into a ``Level`` and return it with each input's context index."""
        contexts, context_idx = distinct(contexts)
        keys, counts = sum_by_key(context_idx * radix + w, occurrences)
        return (
            cls(contexts, np.bincount(keys // radix), keys % radix, counts),
            context_idx,
        )

    @property
    def context_places(self) -> np.ndarray:
        return parent_indices(lengths_to_offsets(self.sizes))

    def find_ngrams(
        self, context_idx: np.ndarray, w: np.ndarray, radix: int
    ) -> np.ndarray:
        keys = (self.context_places + 1) * radix + self.last_tokens
        return find_sorted(keys, (context_idx + 1) * radix + w)

    def context_sums(
        self, discounts: np.ndarray, lower_order_probs: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the per-context sums for ``normalise``, given each n-gram's lower-order probability."""
        columns = (
            self.counts,
            self.counts - apply_discounts(self.counts, discounts),
            lower_order_probs,
        )
        return [list_sums(column, lengths_to_offsets(self.sizes)) for column in columns]


class Weights(NamedTuple):
    """Per-context output of ``normalise``. Backoff weights repeat, so they are dictionary-encoded."""

    denominators: np.ndarray
    backoff_bits: np.ndarray
    backoff_places: np.ndarray

    @classmethod
    def of(cls, denominators: np.ndarray, backoffs: np.ndarray) -> "Weights":
        return cls(denominators, *distinct(backoffs.view(np.int64)))

    @property
    def backoffs(self) -> np.ndarray:
        return self.backoff_bits.view(np.float64)[self.backoff_places]


@dataclass(frozen=True)
class Parameters:
    """The small, unsharded model parameters. ``shares`` holds the ``good_turing`` discount ratios for each order from 1."""

    layout: ShardLayout
    shares: np.ndarray

    def unigram(self, w: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, assigning the discounted mass to the unknown token."""
        frequencies = self.layout.frequencies
        discounted_mass = (
            frequencies.counts - apply_discounts(frequencies.counts, self.shares[0])
        ) @ frequencies.sizes
        denominator, unknown_log_prob = normalise(
            np.int64(frequencies.n_tokens), discounted_mass, np.float64(0)
        )
        counts = frequencies.count_of(w)
        return np.where(
            counts > 0,
            apply_discounts(counts, self.shares[0]) / denominator,
            10**unknown_log_prob,
        )

    def log_probabilities(
        self, table: list[np.ndarray], u: np.ndarray, v: np.ndarray, w: np.ndarray
    ) -> np.ndarray:
        """Compute log10 P(w | u, v) from a shard's ``table``: the bigram and trigram levels, then their weights."""
        radix = self.layout.radix
        levels = {2: Level(*table[:4]), 3: Level(*table[4:8])}
        weights = {2: Weights(*table[8:11]), 3: Weights(*table[11:])}
        contexts = {2: find_sorted(levels[2].contexts, v)}
        contexts[3] = find_sorted(
            levels[3].contexts + radix, (contexts[2] + 1) * radix + u
        )

        def score_with_backoff(order: int, positions: np.ndarray) -> np.ndarray:
            if order == 1:
                return np.log10(self.unigram(w[positions]))
            context_idx = contexts[order][positions]
            ngram_idx = levels[order].find_ngrams(context_idx, w[positions], radix)
            seen = ngram_idx >= 0
            log_probs = np.empty(len(positions))
            adjusted_counts = apply_discounts(
                levels[order].counts[ngram_idx[seen]], self.shares[order - 1]
            )
            log_probs[seen] = np.log10(
                adjusted_counts / weights[order].denominators[context_idx[seen]]
            )
            log_probs[~seen] = take_or_default(
                weights[order].backoffs, context_idx[~seen], 0
            ) + score_with_backoff(order - 1, positions[~seen])
            return log_probs

        return score_with_backoff(3, np.arange(len(w)))

"""A character 4-gram model of word spelling, trained on a whole corpus.

A symbol is the 16-bit code of a lower-case letter, or 0 for any other character (a word boundary).
A state packs the word's last three symbols. Counts are hashed into a fixed-size table, so the
model can be broadcast regardless of corpus or vocabulary size.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.arrays import splitmix64, parent_indices, sum_by_key
from starloom.llm.tasks import Columns, map_slices, columns_to_numpy
from starloom.llm.text import character_categories, code_points, split_words

ORDER = 4
SLOT_BITS = 21

_SYMBOL_BITS = 16
# Wildcard symbol used to count the total occurrences of a context.
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_SMOOTHING = 5.0
_BASE_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class CharModel:
    counts: np.ndarray

    def cost(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Return -ln P(symbol | state), interpolated with lower orders. A boundary outside a word costs 0."""
        probability = _BASE_PROBABILITY
        for length in range(ORDER):
            count, context_count = (
                self.counts[_hash_slots(state, last, length)]
                for last in (symbol, _SYMBOL_MASK)
            )
            probability = (
                np.minimum(count, context_count) + _SMOOTHING * probability
            ) / (context_count + _SMOOTHING)
        return np.where((state == 0) & (symbol == 0), 0, -np.log(probability))


def to_symbols(char_codes: np.ndarray) -> np.ndarray:
    return _symbol_table().take(char_codes, mode="clip")


def advance_state(state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return np.where(
        symbol > 0, _last_symbols(state, ORDER - 2) << _SYMBOL_BITS | symbol, 0
    )


def spelling(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-terminated symbols of lower-case words, and the word index of each symbol."""
    char_codes, offsets = code_points(words)
    return np.insert(to_symbols(char_codes), offsets[1:], 0), parent_indices(
        offsets + np.arange(len(offsets))
    )


def fit_char_model(documents_df: DataFrame) -> CharModel:
    """Fit the model by counting character n-grams over all words in the corpus."""
    counts_df = map_slices(
        documents_df.selectExpr("coalesce(text, '') AS text"),
        _count_ngrams,
        "slot long, times long",
        8 << 20,
    )
    slots, counts = columns_to_numpy(
        counts_df.groupBy("slot").sum("times").toArrow(), "slot", "sum(times)"
    )
    return CharModel(np.bincount(slots, counts, 1 << SLOT_BITS).astype(np.float32))


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    symbol, word_index = spelling(pc.utf8_lower(words.vocabulary))
    # Encode with a compact per-slice alphabet so that n-grams are small integers, which sort faster.
    alphabet = np.flatnonzero(
        np.bincount(symbol, minlength=1) | (np.arange(symbol.max(initial=0) + 1) == 0)
    )
    letter_index = np.searchsorted(alphabet, np.arange(alphabet[-1] + 1))[symbol]
    ngram, in_word = letter_index, np.ones(len(letter_index), bool)
    for lag in range(1, ORDER):
        previous = np.roll(letter_index, lag)
        in_word &= previous > 0
        ngram = ngram + previous * in_word * len(alphabet) ** lag
    ngram, counts = sum_by_key(
        ngram, np.bincount(words.codes, minlength=len(words.vocabulary))[word_index]
    )
    ngram, counts = ngram[ngram > 0], counts[ngram > 0]
    symbol, *context = (
        alphabet[ngram // len(alphabet) ** lag % len(alphabet)] for lag in range(ORDER)
    )
    state = sum(previous << lag * _SYMBOL_BITS for lag, previous in enumerate(context))
    slots = [
        _hash_slots(state, last, length)
        for length in range(ORDER)
        for last in (symbol, _SYMBOL_MASK)
    ]
    return sum_by_key(np.concatenate(slots), np.tile(counts, len(slots)))


def _last_symbols(state: np.ndarray, length: int) -> np.ndarray:
    return state & ((1 << length * _SYMBOL_BITS) - 1)


def _hash_slots(state: np.ndarray, symbol: np.ndarray | int, length: int) -> np.ndarray:
    """Return the hash table slots for ``symbol`` following the last ``length`` symbols of ``state``."""
    hashes = splitmix64(
        _last_symbols(state, length) << _SYMBOL_BITS | symbol
    ) * np.uint64(2 * length + 1)
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


@cache
def _symbol_table() -> np.ndarray:
    is_letter = np.isin(character_categories().astype("U1"), ["L", "M"])
    return (np.arange(len(is_letter)) * is_letter).astype(np.int32)

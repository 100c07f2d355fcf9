"""Normalise leetspeak, spaced-out letters and repeated letters with a noisy channel model.

Each input character is one step in a lattice. Its arcs keep it, delete it (a separator or a repeat)
or substitute a letter that it resembles. An arc's cost is the negative log probability of that edit.
The Viterbi algorithm finds the decoding that minimises channel cost plus spelling model cost.

The spelling model resets its state at word boundaries, so words decode independently. Each distinct
word in a batch is decoded once, and decoding is vectorised across words.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    split_by_weight,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sort_order,
    to_lists,
)
from starloom.llm.char_model import CharModel, advance_state, to_symbols
from starloom.llm.text import Words, code_points, split_words

# Maps each character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "#": "h",
    "*": "aeiou",
}
SEPARATORS = " .,-_*/~'^:\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Lookalikes that are also ordinary trailing punctuation. They represent a letter only if the word continues.
_PUNCTUATION = "!|+(#*"
_LOOKALIKE_COST = 1.5
_STRAY_SYMBOL_COST = 8.0
_ISOLATED_SEPARATOR_COST = 3.0
_REPEATED_CHAR_COST = 5.0
_IN_PATTERN_COST = 0.2

_SPACED_LETTERS = 3
# Words and runs of spaced-out letters up to this length are decoded exactly. Longer ones are decoded in
# chunks with context on both sides, within which competing paths nearly always merge.
_CHUNK_CHARS = 1024
_CONTEXT_CHARS = 256
_CHARS_PER_BATCH = 100_000
_DROP = -1


def restore_texts(model: CharModel, texts: pa.Array) -> pa.Array:
    """Return the most likely deobfuscation of each text, lowercased and with single spaces between words."""
    words = restore_words(model, texts)
    return pc.binary_join(
        to_lists(words.vocabulary.take(words.codes), words.offsets), " "
    )


def restore_words(model: CharModel, texts: pa.Array) -> Words:
    """Like ``restore_texts``, but return tokens. A run of spaced-out letters is one token, however it decodes."""
    words = _join_spaced_letters(split_words(texts))
    lowercased = pc.utf8_lower(words.vocabulary)
    is_ambiguous = _is_ambiguous(lowercased)
    decoded = _read(model, lowercased.filter(is_ambiguous))
    restored = pc.replace_with_mask(
        lowercased, is_ambiguous, pa.array(decoded, lowercased.type)
    )
    return Words(restored, words.codes, words.offsets)


def build_lattice(
    codepoints: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the arc outputs and costs for each character of the words. Missing arcs have infinite cost."""
    word_index = parent_indices(offsets)

    def matches_neighbour(distance: int) -> np.ndarray:
        neighbour = np.arange(len(codepoints)) + distance
        return (
            (neighbour >= offsets[word_index])
            & (neighbour < offsets[word_index + 1])
            & (codepoints.take(neighbour, mode="clip") == codepoints)
        )

    is_letter = to_symbols(codepoints) > 0
    letters = _lookalike_table().take(codepoints, axis=0, mode="clip")
    is_word_char = is_letter | (letters[:, 0] > 0) & ~_is_in_charset(
        codepoints, _PUNCTUATION
    )
    word_chars_before = lengths_to_offsets(is_word_char)
    word_started = word_chars_before[:-1] > word_chars_before[offsets[word_index]]
    word_continues = word_chars_before[1:] < word_chars_before[offsets[word_index + 1]]
    is_lookalike = (letters[:, 0] > 0) & (is_word_char | word_continues)
    is_separator = (
        _is_in_charset(codepoints, SEPARATORS) & word_started & word_continues
    )
    is_repeat = is_word_char & matches_neighbour(-1)
    in_pattern = is_separator & (
        matches_neighbour(-2) | matches_neighbour(2)
    ) | is_repeat & (matches_neighbour(-2) | matches_neighbour(1))

    keep_costs = np.where(
        is_lookalike & (is_word_char | word_started), _STRAY_SYMBOL_COST, 0
    )
    deletion_costs = np.select(
        [in_pattern, is_separator, is_repeat],
        [_IN_PATTERN_COST, _ISOLATED_SEPARATOR_COST, _REPEATED_CHAR_COST],
        np.inf,
    )
    substitution_costs = np.where(
        is_lookalike[:, None] & (letters > 0), _LOOKALIKE_COST, np.inf
    )
    arc_outputs = np.column_stack(
        (codepoints, np.full_like(codepoints, _DROP), letters)
    )
    return arc_outputs, np.column_stack(
        (keep_costs, deletion_costs, substitution_costs)
    )


def viterbi(
    model: CharModel,
    arc_outputs: np.ndarray,
    arc_costs: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each character's output on the minimum-cost path through its word's lattice, or -1 if deleted."""
    positions, ends = offsets[:-1], offsets[1:]
    state = np.zeros(len(positions), np.int64)
    cost = np.zeros(len(positions))
    backpointers = []
    while len(positions):
        parent, arc = np.nonzero(np.isfinite(arc_costs[positions]))
        positions = positions[parent]
        ends = ends[parent]
        state = state[parent]
        emitted = arc_outputs[positions, arc]
        cost = cost[parent] + arc_costs[positions, arc]
        has_output = emitted != _DROP
        is_last = positions + 1 == ends
        symbol = to_symbols(emitted[has_output])
        cost[has_output] += model.cost(state[has_output], symbol)
        state[has_output] = advance_state(state[has_output], symbol)
        cost[is_last] += model.cost(state[is_last], np.zeros(is_last.sum(), np.int64))
        state[is_last] = 0

        # Keep the minimum-cost path per (position, state); no other can be optimal.
        order = np.lexsort((cost, state, positions))
        best = order[
            np.append(
                True, (np.diff(positions[order]) != 0) | (np.diff(state[order]) != 0)
            )
        ]
        active = best[~is_last[best]]
        finished = best[is_last[best]]
        survivor_paths = np.append(active, finished)
        backpointers.append(
            (
                parent[survivor_paths],
                positions[survivor_paths],
                emitted[survivor_paths],
                len(active),
            )
        )
        positions = positions[active] + 1
        ends = ends[active]
        state = state[active]
        cost = cost[active]

    result = np.empty(len(arc_outputs), arc_outputs.dtype)
    paths = np.empty(0, np.int64)
    for parent, positions, emitted, n_active in reversed(backpointers):
        paths = np.append(paths, np.arange(n_active, len(parent)))
        result[positions[paths]] = emitted[paths]
        paths = parent[paths]
    return result


def _read(model: CharModel, words: pa.Array) -> list[str]:
    codepoints, offsets = code_points(words)
    chunk_offsets = np.append(
        np.flatnonzero(concat_ranges(0, np.diff(offsets)) % _CHUNK_CHARS == 0),
        len(codepoints),
    )
    word_index = np.searchsorted(offsets, chunk_offsets[:-1], "right") - 1
    window_starts = np.maximum(chunk_offsets[:-1] - _CONTEXT_CHARS, offsets[word_index])
    window_lengths = (
        np.minimum(chunk_offsets[1:] + _CONTEXT_CHARS, offsets[word_index + 1])
        - window_starts
    )
    emitted = np.empty_like(codepoints)
    # Batch windows of similar length, since decoding takes one step per character of the longest window.
    by_length = sort_order(window_lengths)
    for batch in split_by_weight(window_lengths[by_length], _CHARS_PER_BATCH):
        batch_chunks = by_length[batch]
        positions = concat_ranges(
            window_starts[batch_chunks], window_lengths[batch_chunks]
        )
        window_offsets = lengths_to_offsets(window_lengths[batch_chunks])
        chunk_index = batch_chunks[parent_indices(window_offsets)]
        in_chunk = (positions >= chunk_offsets[chunk_index]) & (
            positions < chunk_offsets[chunk_index + 1]
        )
        emitted[positions[in_chunk]] = viterbi(
            model, *build_lattice(codepoints[positions], window_offsets), window_offsets
        )[in_chunk]
    decoded_text = emitted[emitted != _DROP].astype("<i4").tobytes().decode("utf-32-le")
    decoded_offsets = lengths_to_offsets(emitted != _DROP)[offsets].tolist()
    return [
        decoded_text[start:end]
        for start, end in zip(decoded_offsets, decoded_offsets[1:])
    ]


def _is_ambiguous(words: pa.Array) -> np.ndarray:
    """Return a mask of the words that contain a letter and may have more than one lattice path."""
    codepoints, offsets = code_points(words)
    is_letter = to_symbols(codepoints) > 0
    is_repeat_or_after_nonletter = is_letter & (
        (codepoints == np.roll(codepoints, 1)) | ~np.roll(is_letter, 1)
    )
    is_repeat_or_after_nonletter[offsets[offsets < len(codepoints)]] = False
    is_lookalike = _is_in_charset(
        codepoints, "".join(char for char in LOOKALIKES if char not in _PUNCTUATION)
    )
    return (list_sums(is_letter, offsets) > 0) & (
        list_sums(is_repeat_or_after_nonletter | is_lookalike, offsets) > 0
    )


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of single-character tokens into one word. The first and last may include punctuation."""
    short_indices = np.flatnonzero(pc.utf8_length(words.vocabulary).to_numpy() <= 2)

    def matches_pattern(pattern: str) -> np.ndarray:
        is_match = np.zeros(len(words.vocabulary), bool)
        is_match[short_indices] = pc.match_substring_regex(
            words.vocabulary.take(short_indices), pattern.format(r"[\p{L}\p{N}@$!]")
        )
        return is_match[words.codes]

    joins_previous = np.zeros(len(words.codes) + 1, bool)
    joins_previous[1:-1] = (
        matches_pattern(r'^[("]?{}$')[:-1] & matches_pattern(r"^{}\p{{P}}?$")[1:]
    )
    joins_previous[words.offsets] = False
    starts, ends = run_offsets(joins_previous)[1:-1].reshape(-1, 2).T
    long_enough = ends - starts + 1 >= _SPACED_LETTERS
    starts, lengths = starts[long_enough] - 1, (ends - starts + 1)[long_enough]

    run_tokens = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    vocabulary = pa.concat_arrays(
        [
            words.vocabulary,
            pc.binary_join(to_lists(run_tokens, lengths_to_offsets(lengths)), " "),
        ]
    )
    codes = words.codes.copy()
    merged_indices = concat_ranges(starts + 1, lengths - 1)
    codes[starts] = len(words.vocabulary) + np.arange(len(starts))
    return Words(
        vocabulary,
        np.delete(codes, merged_indices),
        words.offsets - np.searchsorted(merged_indices, words.offsets),
    )


def _is_in_charset(codepoints: np.ndarray, characters: str) -> np.ndarray:
    return _membership_table(characters).take(codepoints, mode="clip")


@cache
def _membership_table(characters: str) -> np.ndarray:
    return np.bincount(list(map(ord, characters)), minlength=1 << 16) > 0


@cache
def _lookalike_table() -> np.ndarray:
    table = np.zeros((1 << 16, max(map(len, LOOKALIKES.values()))), np.int32)
    for char, letters in LOOKALIKES.items():
        table[ord(char), : len(letters)] = list(map(ord, letters))
    return table

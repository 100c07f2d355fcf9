"""Line-level text features. All features are language-agnostic and computed independently for each text."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    from_lists,
    list_sums,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    duplicate_masks,
    window_hashes,
)
from starloom.llm.text import character_categories, code_points, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
N_FEATURES = 15

_SENTENCE_ENDS = ".?。？…"
_CLAUSE_MARKS = ",;:'\"()-–—‘’“”«»、，"
_KINDS = _LETTER, _CAPITAL, _DIGIT, _SENTENCE_END, _CLAUSE_MARK, _SYMBOL, _OTHER = (
    range(7)
)


@dataclass(frozen=True)
class LineFeatures:
    """Features of lines with at least one word. Text ``i`` spans lines ``offsets[i]:offsets[i + 1]``.

    ``counts`` holds each line's ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (1 if it duplicates
    an earlier line) and ``n_repeat_words`` (words in an n-gram that occurs more than once in the text).
    """

    offsets: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    all_lines, offsets = from_lists(pc.split_pattern(texts, "\n"))
    words = split_words(all_lines)
    has_words = words.counts > 0
    offsets = lengths_to_offsets(has_words)[offsets]
    n_words = words.counts[has_words]
    line_offsets = lengths_to_offsets(n_words)
    codes = words.codes

    char_codes, word_offsets = code_points(words.vocabulary)
    char_kinds = _character_kinds().take(char_codes, mode="clip")
    char_counts = np.array(
        [
            list_sums(list_sums(char_kinds == kind, word_offsets)[codes], line_offsets)
            for kind in _KINDS
        ]
    )
    word_chars = char_counts.sum(axis=0)

    line_codes = all_lines.filter(has_words).dictionary_encode().indices.to_numpy()
    _, is_duplicate = duplicate_masks(
        parent_indices(offsets) * len(line_codes) + line_codes
    )
    n_repeat_words = list_sums(
        _in_repeated_windows(codes, line_offsets[offsets]), line_offsets
    )
    repeats_previous = codes == np.roll(codes, 1)
    repeats_previous[line_offsets[:-1]] = False

    char_ratios = char_counts / word_chars
    features = [
        np.ones(len(n_words)),
        np.minimum(np.log(n_words) / 4, 1),
        n_words < 4,
        np.minimum(np.log(word_chars / n_words) / 2, 2) - 1,
        *char_ratios[[_CAPITAL, _DIGIT, _SENTENCE_END, _CLAUSE_MARK, _OTHER]],
        np.sqrt(char_ratios[_SYMBOL]),
        char_kinds[word_offsets[codes[line_offsets[:-1]]]] == _CAPITAL,
        char_kinds[word_offsets[codes[line_offsets[1:] - 1] + 1] - 1] == _SENTENCE_END,
        list_sums(repeats_previous, line_offsets) / n_words,
        n_repeat_words / n_words,
        is_duplicate,
    ]
    counts = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": char_counts[_SYMBOL],
        "n_dup_lines": is_duplicate,
        "n_repeat_words": n_repeat_words,
    }
    return LineFeatures(offsets, counts, np.column_stack(features))


def _in_repeated_windows(codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    text_ids = parent_indices(text_offsets)
    # Include the text index in each word's hash so that windows only match within the same text.
    repeated, _ = duplicate_masks(
        window_hashes(splitmix64(text_ids << 32 | codes), REPEAT_WINDOW)
    )
    covered = np.zeros(len(codes), bool)
    for shift in range(REPEAT_WINDOW):
        covered[shift : shift + len(repeated)] |= repeated
    return covered


@cache
def _character_kinds() -> np.ndarray:
    categories = character_categories()
    major_categories = categories.astype("U1")
    masks = {
        _CAPITAL: categories == "Lu",
        _LETTER: np.isin(major_categories, ["L", "M"]),
        _DIGIT: major_categories == "N",
    }
    kinds = np.select(list(masks.values()), list(masks), _OTHER)
    for characters, kind in (
        (_SENTENCE_ENDS, _SENTENCE_END),
        (_CLAUSE_MARKS, _CLAUSE_MARK),
        (SYMBOLS, _SYMBOL),
    ):
        kinds[list(map(ord, characters))] = kind
    return kinds.astype(np.uint8)

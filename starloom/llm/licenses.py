"""License detection using the Dice coefficient over word bigrams.

A license is usually a small part of a document, so templates are matched against passages. For
bigram multisets A and T, Dice is 2 |A ∩ T| / (|A| + |T|). To reach threshold t, a passage must have between
t / (2 - t) and (2 - t) / t times the template's bigram count, and the overlap must meet the same lower bound.
The lower bound prunes nearly all templates for a document up front, and then most start positions;
the upper bound caps the passage length. Remaining candidates are scored per template over a batch of texts.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    distinct,
    split_by_weight,
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sum_by_key,
)
from starloom.llm.license_templates import TEMPLATES, Template
from starloom.llm.tasks import apply_text_udf
from starloom.llm.text import Words, split_words

_EPSILON = 1e-9
_PASSAGES_PER_BATCH = 1 << 16
_MATCHES_SCHEMA = (
    "array<struct<license: string, dice: double, first_word: long, n_words: long>>"
)


class Match(NamedTuple):
    license: str
    dice: float
    first_word: int
    n_words: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document: ``doc_id``, the primary ``license``, its ``dice`` score, and all ``matches``.

    A match is a passage, measured in normalised words, that scores at least ``threshold`` against a
    template. Overlaps are resolved by highest score, then longest passage, earliest position and license
    name. Matches are sorted longest first, and the first is the primary match. Texts with no match,
    including null and empty texts, get nulls and an empty list. Long texts are not truncated.
    Rows are processed independently, regardless of id, so there is no shuffle. Other columns are
    ignored, and empty input returns no rows.
    """
    matches = apply_text_udf(
        TemplateIndex(templates, threshold).scan, _MATCHES_SCHEMA
    ).alias("matches")
    return documents.select("doc_id", matches).selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "get(matches, 0).dice AS dice",
        "matches",
    )


def normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, dropping comment markers and mapping "licence" to "license"."""
    words = split_words(texts)
    alphanumeric = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", ""
    )
    is_word = pc.binary_length(alphanumeric).to_numpy()[words.codes] > 0
    normalised = pc.replace_substring(alphanumeric, "licenc", "licens")
    return Words(
        normalised, words.codes[is_word], lengths_to_offsets(is_word)[words.offsets]
    )


class TemplateIndex:
    """Inverted index from each bigram to the templates containing it and its frequency in each."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = threshold
        self._licenses = [template.license for template in templates]
        words = normalised_words(
            pa.array([template.text for template in templates], pa.string())
        )
        keywords = normalised_words(
            pa.array([template.key_words for template in templates], pa.string())
        )
        self._vocabulary = pa.concat_arrays(
            [words.vocabulary, keywords.vocabulary]
        ).unique()
        self._key_words = np.split(self._numbered(keywords), keywords.offsets[1:-1])
        self._sizes = np.maximum(words.counts - 1, 0)
        self._least_shared = self._sizes * threshold / (2 - threshold) - _EPSILON
        self._longest_passage = (
            self._sizes * (2 - threshold) / threshold + _EPSILON
        ).astype(np.int64)

        positions, keys = self._bigram_keys(self._numbered(words), words.offsets)
        self._bigrams, bigram_ids = distinct(keys)
        template_ids = parent_indices(words.offsets)[positions]
        self._posted, self._times = sum_by_key(
            bigram_ids * len(templates) + template_ids, np.ones_like(bigram_ids)
        )
        posting_bigram_ids, self._holder = np.divmod(self._posted, len(templates))
        self._postings = lengths_to_offsets(np.bincount(posting_bigram_ids))

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        words = normalised_words(texts)
        word_ids = self._numbered(words)
        positions, keys = self._bigram_keys(word_ids, words.offsets)
        bigram_ids = find_sorted(self._bigrams, keys)
        positions = positions[bigram_ids >= 0]
        bigram_ids = bigram_ids[bigram_ids >= 0]
        hit_offsets = np.searchsorted(positions, words.offsets)
        keyword_hits = np.flatnonzero(
            np.isin(word_ids, np.concatenate(self._key_words))
        )
        keyword_ids = word_ids[keyword_hits]

        passages = [[] for _ in range(len(texts))]
        candidate_texts, candidate_templates = self._candidates(
            parent_indices(hit_offsets), bigram_ids
        )
        for template_id in np.unique(candidate_templates):
            text_ids = candidate_texts[candidate_templates == template_id]
            hit_indices = concat_ranges(
                hit_offsets[text_ids], hit_offsets[text_ids + 1] - hit_offsets[text_ids]
            )
            postings = find_sorted(
                self._posted,
                bigram_ids[hit_indices] * len(self._licenses) + template_id,
            )
            shared_positions = positions[hit_indices[postings >= 0]]
            postings = postings[postings >= 0]
            keyword_positions = [
                keyword_hits[keyword_ids == word_id]
                for word_id in self._key_words[template_id]
            ]
            for text_id, *match_fields in self._passages(
                template_id,
                shared_positions,
                postings,
                keyword_positions,
                words.offsets,
            ):
                passages[text_id].append(
                    Match(self._licenses[template_id], *match_fields)
                )
        return list(map(_remove_overlaps, passages))

    def _numbered(self, words: Words) -> np.ndarray:
        """Return each word's index in the template vocabulary, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )

    def _bigram_keys(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and keys of bigrams whose words are both in vocabulary and in the same text."""
        is_text_start = np.zeros(len(word_ids) + 1, bool)
        is_text_start[offsets] = True
        positions = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & ~is_text_start[1:-1]
        )
        return (
            positions,
            word_ids[positions].astype(np.int64) * len(self._vocabulary)
            + word_ids[positions + 1],
        )

    def _candidates(
        self, text_ids: np.ndarray, bigram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (text, template) pairs that meet the minimum bigram overlap across the whole text."""
        keys, frequencies = sum_by_key(
            text_ids * len(self._bigrams) + bigram_ids, np.ones_like(bigram_ids)
        )
        text_ids, bigram_ids = np.divmod(keys, len(self._bigrams))
        n_postings = np.diff(self._postings)[bigram_ids]
        postings = concat_ranges(self._postings[bigram_ids], n_postings)
        pairs = (
            np.repeat(text_ids, n_postings) * len(self._licenses)
            + self._holder[postings]
        )
        pairs, overlap = sum_by_key(
            pairs, np.minimum(np.repeat(frequencies, n_postings), self._times[postings])
        )
        text_ids, template_ids = np.divmod(pairs, len(self._licenses))
        return (
            text_ids[overlap >= self._least_shared[template_ids]],
            template_ids[overlap >= self._least_shared[template_ids]],
        )

    def _passages(
        self,
        template_id: int,
        positions: np.ndarray,
        postings: np.ndarray,
        keyword_positions: list[np.ndarray],
        offsets: np.ndarray,
    ) -> Iterator[tuple[int, float, int, int]]:
        """Yield (text index, Dice, first word, word count) for each start's best passage, if it meets the threshold.

        Only the ``positions`` of bigrams shared with the template need to be tried as passage boundaries.
        """
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        stop = np.minimum(
            positions + self._longest_passage[template_id], offsets[text_ids + 1]
        )
        n_ends = np.searchsorted(positions, stop) - np.arange(len(positions))
        starts = np.flatnonzero(n_ends >= self._least_shared[template_id])
        # Occurrences of a bigram beyond its frequency in the template do not count towards the overlap.
        excess_cutoff = _earlier_occurrence(postings, self._times[postings])
        last_keyword = positions
        for occurrences in keyword_positions:
            last_keyword = np.maximum(
                last_keyword,
                np.append(occurrences, offsets[-1])[
                    np.searchsorted(occurrences, positions)
                ],
            )

        for batch in split_by_weight(n_ends[starts], _PASSAGES_PER_BATCH):
            counts = n_ends[starts[batch]]
            first = np.repeat(starts[batch], counts)
            last = concat_ranges(starts[batch], counts)
            group_offsets = lengths_to_offsets(counts)[:-1]
            prefix_sums = lengths_to_offsets(first > excess_cutoff[last])
            overlap = prefix_sums[1:] - np.repeat(prefix_sums[group_offsets], counts)
            length = positions[last] - positions[first] + 1
            dice = np.where(
                last_keyword[first] <= positions[last] + 1,
                2 * overlap / (length + self._sizes[template_id]),
                0,
            )
            required_dice = np.maximum(
                np.maximum.reduceat(dice, group_offsets), self._threshold
            )
            tied = np.flatnonzero(dice >= np.repeat(required_dice, counts))
            best = tied[run_offsets(first[tied])[1:] - 1]
            start = first[best]
            columns = (
                text_ids[start],
                dice[best],
                positions[start] - offsets[text_ids[start]],
                length[best] + 1,
            )
            yield from zip(*(column.tolist() for column in columns))


def _earlier_occurrence(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """For each ``values[i]``, return the index of its ``lags[i]``-th previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    lagged_ranks = np.arange(len(values)) - lags[order]
    lagged_indices = order[np.maximum(lagged_ranks, 0)]
    positions = np.empty(len(values), np.int64)
    positions[order] = np.where(
        (lagged_ranks >= 0) & (values[lagged_indices] == values[order]),
        lagged_indices,
        -1,
    )
    return positions


def _remove_overlaps(passages: list[Match]) -> list[Match]:
    selected, covered = [], set()
    for passage in sorted(
        passages,
        key=lambda match: (
            -match.dice,
            -match.n_words,
            match.first_word,
            match.license,
        ),
    ):
        span = range(passage.first_word, passage.first_word + passage.n_words)
        if covered.isdisjoint(span):
            covered.update(span)
            selected.append(passage)
    return sorted(selected, key=lambda match: (-match.n_words, match.first_word))

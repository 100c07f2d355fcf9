"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first deobfuscated (see ``deobfuscation``), then scored by a noisy-OR model over words and
character 5-grams: each selected feature, or *cue*, independently makes the text toxic with its own
probability. An insult therefore has the same weight regardless of text length, and unseen variants
of a known insult are detected by their n-grams. Cues are learned from labels; there is no word list.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    from_lists,
    list_sums,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_unique,
    sum_by_key,
    to_lists,
    window_hashes,
)
from starloom.llm.char_model import CharModel, fit_char_model, spelling
from starloom.llm.deobfuscation import restore_texts, restore_words
from starloom.llm.tables import checkpoint_and_free_shuffle, temporary
from starloom.llm.tasks import Columns, map_slices, apply_text_udf
from starloom.llm.text import Words, split_words
from starloom.operators.lookups import broadcast_if_small

_CHAR_NGRAM_SIZE = 5
# Minimum log-likelihood ratio for a cue, against the null hypothesis of equal rates in toxic and clean texts.
_MIN_EVIDENCE = 5.0
# Smoothing pseudocount of clean texts added to each cue.
_PRIOR_CLEAN_TEXTS = 1.0
_EM_STEPS = 12


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: feature hashes (``cues``), their probabilities (``chances``) and a baseline (``leak``)."""

    spelling: CharModel
    cues: np.ndarray
    chances: np.ndarray
    leak: float

    def score(self, texts: pa.Array) -> np.ndarray:
        cue_idx, offsets = _find_cues(self.cues, restore_words(self.spelling, texts))
        return 1 - (1 - self.leak) * np.exp(
            list_sums(np.log1p(-self.chances)[cue_idx], offsets)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_cues: int = 50_000,
    max_samples: int = 200_000,
) -> ToxicityModel:
    """Fit a character model on all documents, and a toxicity model on those with a ``toxic`` value in ``labels``.

    Cues are the top ``max_cues`` features by log-likelihood ratio over all labelled documents. Their
    probabilities are fitted on at most ``max_samples`` distinct texts. Null labels are ignored, and
    conflicting labels resolve to the maximum. Without toxic examples every score is 0.
    """
    char_model = fit_char_model(documents)
    flags = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) > 0 AS is_toxic"))
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast_if_small(checkpoint_and_free_shuffle(flags)), "doc_id"
    )
    restored = apply_text_udf(partial(restore_texts, char_model), "string").alias(
        "text"
    )
    with temporary(labelled.select("is_toxic", restored)) as examples:
        cues = _select_cues(examples, max_cues)
        cue_idx = apply_text_udf(
            lambda texts: to_lists(*_find_cues(cues, split_words(texts))), "array<int>"
        )
        sample = examples.select(
            F.xxhash64("text").alias("lot"), "is_toxic", cue_idx.alias("cues")
        ).distinct()
        sample = sample.orderBy("lot", "is_toxic").limit(max_samples).toArrow()
    cue_idx, offsets = from_lists(sample["cues"].combine_chunks())
    cue_probs, leak = _fit_cue_probabilities(
        cue_idx.to_numpy(), offsets, sample["is_toxic"].to_numpy(), len(cues)
    )
    return ToxicityModel(char_model, cues, cue_probs, leak)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Null and empty texts get the leak probability, and long texts are not truncated. Rows are scored independently,
    regardless of id, so there is no shuffle. Other columns are ignored, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", apply_text_udf(model.score, "double").alias("score")
    )


def restore_documents(documents: DataFrame, model: CharModel) -> DataFrame:
    """Return each document's ``doc_id`` and the ``restored`` text used for scoring (empty for null text)."""
    return documents.select(
        "doc_id",
        apply_text_udf(partial(restore_texts, model), "string").alias("restored"),
    )


def _extract_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram and whole-word hashes, and the vocabulary index each came from.

    An n-gram may start or end with a word separator. Words of one or two letters produce no features.
    """
    symbols, vocab_idx = spelling(vocabulary)
    symbols = np.append(0, symbols)
    hashes = window_hashes(splitmix64(symbols), _CHAR_NGRAM_SIZE)
    in_word = np.logical_and.reduce(
        [
            symbols[shift : shift + len(hashes)] > 0
            for shift in range(1, _CHAR_NGRAM_SIZE - 1)
        ]
    )
    positions = np.flatnonzero(in_word)
    starts = np.flatnonzero(symbols[positions] == 0)
    word_hashes = list_sums(
        splitmix64(hashes[positions]), np.append(starts, len(positions))
    )
    return (
        np.append(hashes[positions], word_hashes).view(np.int64),
        vocab_idx[np.append(positions, positions[starts])],
    )


def _distinct_per_text(
    text_idx: np.ndarray, values: np.ndarray, n_values: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_unique(text_idx * n_values + values), max(n_values, 1))


def _find_cues(cues: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``cues`` of each text's distinct matches, and per-text offsets."""
    features, vocab_idx = _extract_features(words.vocabulary)
    cue_idx = pc.index_in(features, pa.array(cues)).fill_null(-1).to_numpy()
    vocab_idx, cue_idx = _distinct_per_text(
        vocab_idx[cue_idx >= 0], cue_idx[cue_idx >= 0], len(cues)
    )
    n_cues = np.bincount(vocab_idx, minlength=len(words.vocabulary))
    positions = np.flatnonzero((n_cues > 0)[words.codes])
    text_idx = np.searchsorted(words.offsets, positions, "right") - 1
    vocab_idx = words.codes[positions]
    matches = cue_idx[
        concat_ranges(lengths_to_offsets(n_cues)[vocab_idx], n_cues[vocab_idx])
    ]
    text_idx, matches = _distinct_per_text(
        np.repeat(text_idx, n_cues[vocab_idx]), matches, len(cues)
    )
    return matches, lengths_to_offsets(
        np.bincount(text_idx, minlength=len(words.counts))
    )


def _count_features(examples: pa.RecordBatch) -> Columns:
    """Count each feature in toxic texts and in all texts, after deduplicating words within each text."""
    words = split_words(examples["text"])
    text_idx, codes = _distinct_per_text(
        parent_indices(words.offsets), words.codes, len(words.vocabulary)
    )
    toxic_codes = codes[examples["is_toxic"].to_numpy(zero_copy_only=False)[text_idx]]
    features, vocab_idx = _extract_features(words.vocabulary)
    doc_freqs = (
        np.bincount(subset, minlength=len(words.vocabulary))
        for subset in (toxic_codes, codes)
    )
    return sum_by_key(features, *(doc_freq[vocab_idx] for doc_freq in doc_freqs))


def _select_cues(examples: DataFrame, max_cues: int) -> np.ndarray:
    """Select statistically significant features that occur mostly in toxic texts."""
    counts = map_slices(
        examples, _count_features, "feature long, toxic long, seen long"
    )
    with temporary(
        counts.groupBy("feature").agg(
            F.expr("sum(toxic) AS toxic"), F.expr("sum(seen) AS seen")
        )
    ) as totals:
        (prior,) = totals.selectExpr(
            "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(seen), 0) + 2)"
        ).first()
        llr_sql = f"toxic * ln(toxic / seen / {prior}D) + (seen - toxic) * ln(greatest(seen - toxic, 1) / seen / {1 - prior}D)"
        candidates = totals.filter(f"toxic > seen * {max(prior, 0.5)}D").selectExpr(
            "feature", f"{llr_sql} AS evidence"
        )
        top_cues = (
            candidates.filter(f"evidence >= {_MIN_EVIDENCE}")
            .orderBy(F.desc("evidence"), "feature")
            .limit(max_cues)
        )
        return top_cues.toArrow()["feature"].to_numpy()


def _fit_cue_probabilities(
    cue_idx: np.ndarray, offsets: np.ndarray, is_toxic: np.ndarray, n_cues: int
) -> tuple[np.ndarray, float]:
    """Fit by expectation maximisation, splitting responsibility for each toxic text among its cues and the leak.

    A cue that only co-occurs with stronger cues gets little responsibility, so its probability decays.
    """
    text_idx = parent_indices(offsets)
    cue_counts = np.bincount(cue_idx, minlength=n_cues)
    cue_probs, leak = np.full(n_cues, 0.5), 0.01
    for _ in range(_EM_STEPS):
        toxic_probs = 1 - (1 - leak) * np.exp(
            list_sums(np.log1p(-cue_probs)[cue_idx], offsets)
        )
        weights = is_toxic / np.maximum(toxic_probs, 1e-12)
        cue_probs = (
            cue_probs
            * np.bincount(cue_idx, weights[text_idx], n_cues)
            / (cue_counts + _PRIOR_CLEAN_TEXTS)
        )
        leak = leak * weights.sum() / (len(is_toxic) + _PRIOR_CLEAN_TEXTS)
    return cue_probs, float(leak)

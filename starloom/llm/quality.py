"""Quality filtering with a conditional random field that labels each line as content or boilerplate.

A document is kept if it passes the word count and repetition checks and enough of its characters are
in content lines. Evaluation is a single pass with no shuffle, and the model has only a few parameters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    hash_bucket,
    from_lists,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
    to_struct_array,
)
from starloom.llm.crf import ChainModel, fit_chain
from starloom.llm.line_features import N_FEATURES, extract_line_features
from starloom.llm.tasks import Columns, map_slices, columns_to_numpy, apply_text_udf

_RUN_LINES = 4
_SEQUENCE_LINES = 16
_RESULT_SCHEMA = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, content_share: double, is_content: array<boolean>>"""


@dataclass(frozen=True)
class QualityRules:
    """The line classification ``model`` (label 1 is content) and the thresholds a document must meet."""

    model: ChainModel
    least_words: int = 10
    most_repeat_percent: int = 20
    least_content_share: float = 0.5

    def judge(self, texts: pa.Array) -> pa.StructArray:
        lines = extract_line_features(texts)
        totals = {
            name: list_sums(counts, lines.offsets)
            for name, counts in lines.counts.items()
        }
        too_repetitive = (
            100 * totals["n_repeat_words"]
            > self.most_repeat_percent * totals["n_words"]
        )
        base_failed = (totals["n_words"] < self.least_words) | too_repetitive
        is_content = self.model.decode(lines.features, lines.offsets)
        content_share = list_sums(
            lines.counts["word_chars"] * is_content, lines.offsets
        ) / np.maximum(totals["word_chars"], 1)
        return to_struct_array(
            **totals,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= self.least_content_share),
            content_share=content_share,
            is_content=to_lists(is_content, lines.offsets),
        )


def evaluate_quality(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per document with its ``doc_id``, quality metrics and filter result.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (see
    ``line_features``). ``base_failed`` flags documents that are too short or too repetitive, ``is_content``
    labels each line with at least one word, ``content_share`` is the character-weighted mean of those
    labels, and ``kept`` is the overall result. Values exactly at a threshold pass. Null and empty texts
    have no words and therefore fail. Rows are evaluated independently and in full, regardless of id or
    length. Other columns are ignored, and empty input returns no rows.
    """
    result = apply_text_udf(rules.judge, _RESULT_SCHEMA).alias("verdict")
    return documents.select("doc_id", result).select("doc_id", "verdict.*")


def drop_low_quality(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Filter ``documents`` to the rows that pass ``evaluate_quality``, preserving all columns."""
    return documents.filter(
        apply_text_udf(lambda texts: rules.judge(texts).field("kept"), "boolean")
    )


def fit_line_model(
    documents: DataFrame, labels: DataFrame, sample_documents: int = 8000
) -> ChainModel:
    """Train the line classifier on at most ``sample_documents`` documents whose ``quality`` is 0 or 1 in ``labels``.

    Line-level labels are unavailable, so training sequences are built by concatenating short runs of
    lines, one run per document. High-quality documents provide content examples. Low-quality documents
    provide boilerplate examples from their longer lines, which account for the low label. Conflicting
    labels resolve to the minimum, and null labels are ignored. If either class has no examples, the
    model labels every line as content.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    doc_labels = doc_labels.groupBy("doc_id").agg(F.expr("min(quality) > 0 AS is_good"))
    sample = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .filter("text IS NOT NULL")
    )
    examples = examples.selectExpr("xxhash64(doc_id, text) AS lot", "is_good", "text")
    runs = map_slices(
        examples, _sample_line_runs, "lot long, is_good boolean, features array<double>"
    )
    runs = runs.orderBy("lot").limit(sample_documents).toArrow()

    values, offsets = from_lists(runs["features"].combine_chunks())
    is_content = np.repeat(runs["is_good"].to_numpy(), np.diff(offsets) // N_FEATURES)
    if is_content.all() or not is_content.any():
        return ChainModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    sequences = np.resize(
        np.arange(len(is_content)),
        (-(-len(is_content) // _SEQUENCE_LINES), _SEQUENCE_LINES),
    )
    return fit_chain(
        values.to_numpy().reshape(-1, N_FEATURES)[sequences],
        is_content[sequences].astype(np.int64),
    )


def _sample_line_runs(examples: pa.RecordBatch) -> Columns:
    doc_hashes, is_good = columns_to_numpy(examples, "lot", "is_good")
    lines = extract_line_features(examples["text"])
    text_ids = parent_indices(lines.offsets)
    char_counts = lines.counts["word_chars"]
    is_long = (
        char_counts * np.diff(lines.offsets)[text_ids]
        >= list_sums(char_counts, lines.offsets)[text_ids]
    )
    eligible = is_good[text_ids] | is_long
    n_eligible = list_sums(eligible, lines.offsets)
    lengths = np.minimum(n_eligible, _RUN_LINES)
    sampled = concat_ranges(
        lengths_to_offsets(n_eligible)[:-1]
        + hash_bucket(doc_hashes, n_eligible - lengths + 1),
        lengths,
    )
    return [
        doc_hashes,
        is_good,
        to_lists(
            lines.features[eligible][sampled].ravel(),
            lengths_to_offsets(lengths * N_FEATURES),
        ),
    ]

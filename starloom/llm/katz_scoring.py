"""Score documents with a partitioned Katz model.

Each token and its two predecessors are shuffled to the shard that holds their n-grams, where scoring
backs off from trigram to bigram to unigram as needed. Only per-document sums are sent downstream.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    hash_bucket,
    find_sorted,
    list_sums,
    lengths_to_offsets,
    take_or_default,
    sum_by_key,
)
from starloom.llm.exchange import SHUFFLE_BLOCK_SCHEMA, Exchange
from starloom.llm.katz import KatzModel
from starloom.llm.katz_tables import Level, Parameters, Weights
from starloom.llm.tables import checkpoint_and_free_shuffle, temporary
from starloom.llm.tasks import Columns, map_rows
from starloom.llm.vocabulary import Corpus, unpack_slice, extract_trigrams
from starloom.operators.frames import union_all

# Sum log probabilities as fixed-point integers so scores do not depend on summation order.
_FIXED_POINT_SCALE = 2**32
_DOCUMENT_STATS_SCHEMA = (
    "row long, n_tokens long, n_known long, base_score double, without_context double"
)


def score_corpus(model: KatzModel, corpus: Corpus, passes: int = 3) -> DataFrame:
    """Score a corpus encoded with the model's vocabulary, returning one row per document.

    The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability under add-one smoothed unigrams) and ``score`` (under the model). Null or empty text counts
    as a single end token, and long text is not truncated. Duplicate rows and null ids are each scored,
    other columns are ignored, and an empty corpus returns no rows. Shard lookups are split into
    ``passes`` rounds to reduce peak shuffle storage.
    """
    layout = model.parameters.layout
    (n_tokens,) = corpus.slices.selectExpr("coalesce(sum(n_tokens), 0)").first()
    sum_exchange = Exchange.sized_for(corpus.slices.sparkSession, n_tokens)
    stages = _ScoringStages(
        model.parameters,
        Exchange(layout.n_shards),
        Exchange(layout.n_context_shards),
        sum_exchange,
    )
    # Assume each shard's lookup volume is proportional to its share of the training tokens.
    scale = n_tokens / max(layout.frequencies.n_tokens, 1)
    replicas_sql = f"1 + floor(load * {scale}D / {2 * layout.shard_tokens}) AS copies"

    with ExitStack() as stack:
        pass_results = []
        for pass_idx in range(passes):
            requests = map_rows(
                corpus.slices,
                partial(stages.ask, pass_idx, passes),
                SHUFFLE_BLOCK_SCHEMA,
            )
            tables = model.ngrams.filter(f"shard % {passes} = {pass_idx}").selectExpr(
                "*", replicas_sql
            )
            responses = stages.to_ngrams.consult(
                requests,
                tables,
                stages.evaluate,
                f"{SHUFFLE_BLOCK_SCHEMA}, is_sum boolean",
            )
            pass_results.append(stack.enter_context(temporary(responses)))
        ngram_sums, context_requests = (
            union_all(pass_results).filter(condition).drop("is_sum")
            for condition in ("is_sum", "NOT is_sum")
        )
        context_sums = stages.to_contexts.consult(
            context_requests,
            model.contexts.selectExpr("*", replicas_sql),
            stages.finish,
            SHUFFLE_BLOCK_SCHEMA,
        )
        totals = checkpoint_and_free_shuffle(
            sum_exchange.receive(
                ngram_sums.union(context_sums), _sum_by_row, "row long, total long"
            )
        )

    document_stats = map_rows(
        corpus.slices, stages.unigram_figures, _DOCUMENT_STATS_SCHEMA
    )
    score_sql = f"without_context + coalesce(total, 0) / {_FIXED_POINT_SCALE} AS score"
    scored = corpus.documents.join(document_stats, "row").join(totals, "row", "left")
    return scored.selectExpr("doc_id", "n_tokens", "n_known", "base_score", score_sql)


@dataclass(frozen=True)
class _ScoringStages:
    """The task functions for each scoring stage and the exchanges that connect them."""

    parameters: Parameters
    to_ngrams: Exchange
    to_contexts: Exchange
    to_sums: Exchange

    def ask(self, pass_idx: int, passes: int, slices: pa.RecordBatch) -> Columns:
        layout = self.parameters.layout
        row, u, v, w = extract_trigrams(slices, layout.frequencies.n_distinct)
        shard = layout.shard_of(u, v, w)
        in_pass = shard % passes == pass_idx
        return self.to_ngrams.send(
            shard[in_pass], row[in_pass], u[in_pass], v[in_pass], w[in_pass]
        )

    def evaluate(
        self, shard: int, table: list[np.ndarray], *request_columns: np.ndarray
    ) -> Columns:
        """Return shuffle blocks of partial scores, plus context lookup requests if ``v`` is a frequent token."""
        layout, (row, u, v, w) = self.parameters.layout, request_columns
        shards, blocks = self._send_sums(
            row, self.parameters.log_probabilities(table, u, v, w)
        )
        n_sum_blocks = len(blocks)
        if layout.frequent_token(shard) is not None:
            trigrams = Level(*table[4:8])
            seen = (
                trigrams.find_ngrams(find_sorted(trigrams.contexts, u), w, layout.radix)
                >= 0
            )
            context_shards, context_requests = self.to_contexts.send(
                layout.context_shard_of(u, v), row, u, seen
            )
            shards = np.append(shards, context_shards)
            blocks = blocks + context_requests
        return [shards, blocks, np.arange(len(blocks)) < n_sum_blocks]

    def finish(
        self,
        _: int,
        table: list[np.ndarray],
        row: np.ndarray,
        u: np.ndarray,
        seen: np.ndarray,
    ) -> Columns:
        """Apply each trigram's context term: the denominator if the trigram was seen, else the backoff weight."""
        context_idx = find_sorted(table[0], u)
        weights = Weights(*table[1:])
        log_terms = np.where(
            seen,
            -np.log10(take_or_default(weights.denominators, context_idx, 1)),
            take_or_default(weights.backoffs, context_idx, 0),
        )
        return self._send_sums(row, log_terms)

    def unigram_figures(self, slices: pa.RecordBatch) -> Columns:
        """Compute document statistics that need no shard lookup, including scores of tokens after an unknown token."""
        frequencies = self.parameters.layout.frequencies
        rows, lengths, _, tokens = unpack_slice(slices)
        counts = frequencies.count_of(tokens)
        add_one_log_probs = np.log10(
            (counts + 1) / (frequencies.n_tokens + frequencies.n_distinct + 1)
        )
        without_context = np.zeros(len(tokens))
        follows_unknown = np.roll(counts, 1) == 0
        without_context[follows_unknown] = np.log10(
            self.parameters.unigram(tokens[follows_unknown])
        )
        sums = (
            list_sums(values, lengths_to_offsets(lengths))
            for values in (counts > 0, add_one_log_probs, without_context)
        )
        return [rows, lengths, *sums]

    def _send_sums(self, row: np.ndarray, log_terms: np.ndarray) -> Columns:
        row, total = sum_by_key(
            row, np.rint(log_terms * _FIXED_POINT_SCALE).astype(np.int64)
        )
        return self.to_sums.send(hash_bucket(row, self.to_sums.shards), row, total)


def _sum_by_row(_: int, row: np.ndarray, total: np.ndarray) -> Columns:
    return sum_by_key(row, total)

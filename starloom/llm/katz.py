"""Fit a Katz backoff trigram model on a full corpus.

No training n-grams are pruned. Good-Turing discounting applies to counts up to 5, and each context's
backoff weight redistributes exactly the discounted probability mass to tokens unseen in that context.
See ``katz_tables`` for the partitioning scheme and ``katz_scoring`` for scoring.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.arrays import find_sorted, sum_by_key
from starloom.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    SHARD_RECORDS,
    Exchange,
    pack,
    unpack,
)
from starloom.llm.katz_tables import (
    MAX_DISCOUNTED_COUNT,
    ShardLayout,
    Level,
    Parameters,
    Weights,
    counts_of_counts,
    apply_discounts,
    good_turing,
    normalise,
)
from starloom.llm.tables import materialize_to_parquet, temporary
from starloom.llm.tasks import Columns, map_rows
from starloom.llm.vocabulary import Corpus, Vocabulary, extract_trigrams
from starloom.operators.staging import scratch_path, shuffle_partitions

_SHARD_TABLE_SCHEMA = "shard long, load long, table binary"


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``ngrams`` and ``contexts`` have one row per shard: its packed ``table`` and ``load`` in training tokens."""

    vocabulary: Vocabulary
    parameters: Parameters
    ngrams: DataFrame
    contexts: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load the model that ``fit_katz`` wrote to ``model_dir``."""
        vocabulary_df, parameters_df, ngrams, contexts = (
            spark.read.parquet(f"{model_dir}/{name}")
            for name in ("vocabulary", "parameters", "ngrams", "contexts")
        )
        vocabulary, (shard_tokens, pairs, pair_counts, discounts) = (
            Vocabulary.of(vocabulary_df),
            parameters_df.first(),
        )
        layout = ShardLayout(
            vocabulary.frequencies,
            shard_tokens,
            *np.array([pairs, pair_counts], np.int64),
        )
        return cls(
            vocabulary, Parameters(layout, np.array(discounts)), ngrams, contexts
        )


def fit_katz(
    corpus: Corpus, model_dir: str | None = None, shard_tokens: int = SHARD_RECORDS
) -> KatzModel:
    """Fit a model on the corpus's training documents and write it to a new directory, ``model_dir``.

    The default is a shared scratch path. With no training tokens, every token is unknown and has probability 1.
    """
    spark = corpus.slices.sparkSession
    model_dir = model_dir or scratch_path(spark, "katz")
    layout = _plan_shard_layout(corpus, shard_tokens)
    exchange = Exchange(layout.n_shards)
    context_exchange = Exchange(layout.n_context_shards)
    trigrams = map_rows(
        corpus.slices, partial(_send_trigrams, layout, exchange), SHUFFLE_BLOCK_SCHEMA
    )
    schema = f"{_SHARD_TABLE_SCHEMA}, histogram array<long>"
    with temporary(
        exchange.receive(trigrams, partial(_count_ngrams, layout), schema, width=4)
    ) as shard_counts:
        parameters = Parameters(layout, _compute_discounts(shard_counts, layout))
        frequent_shards = shard_counts.filter(f"shard < {layout.n_context_shards}")
        frequent_weights = _frequent_token_weights(frequent_shards, parameters)
        context_sums = map_rows(
            frequent_shards,
            partial(_send_context_sums, parameters, frequent_weights, context_exchange),
            SHUFFLE_BLOCK_SCHEMA,
        )
        contexts = materialize_to_parquet(
            context_exchange.receive(
                context_sums, _compute_context_weights, _SHARD_TABLE_SCHEMA, width=4
            ),
            f"{model_dir}/contexts",
        )
        ngrams = materialize_to_parquet(
            map_rows(
                shard_counts,
                partial(_compute_backoff_weights, parameters, frequent_weights),
                _SHARD_TABLE_SCHEMA,
            ),
            f"{model_dir}/ngrams",
        )
    parameter_columns = {
        "shard_tokens": [layout.shard_tokens],
        "frequent_pairs": [layout.frequent_pairs],
        "frequent_pair_counts": [layout.frequent_pair_counts],
        "shares": [parameters.shares.tolist()],
    }
    materialize_to_parquet(
        spark.createDataFrame(pa.table(parameter_columns)), f"{model_dir}/parameters"
    )
    materialize_to_parquet(corpus.vocabulary.table, f"{model_dir}/vocabulary")
    return KatzModel(corpus.vocabulary, parameters, ngrams, contexts)


def _plan_shard_layout(corpus: Corpus, shard_tokens: int) -> ShardLayout:
    frequencies = corpus.vocabulary.frequencies
    tokens_per_partition = -(
        -frequencies.n_tokens // shuffle_partitions(corpus.slices.sparkSession)
    )
    # The lower bound ensures frequent pairs are never discounted and do not affect other n-grams' discounts.
    shard_tokens = max(
        min(shard_tokens, tokens_per_partition), MAX_DISCOUNTED_COUNT + 1
    )
    layout = ShardLayout(frequencies, shard_tokens, *np.empty((2, 0), np.int64))

    def count_pairs(slices: pa.RecordBatch) -> Columns:
        keys = layout.pair_keys(
            *extract_trigrams(
                slices, layout.frequencies.n_distinct, only_training=True
            )[2:]
        )
        return sum_by_key(keys[keys >= 0], np.ones((keys >= 0).sum(), np.int64))

    pair_counts = (
        map_rows(corpus.slices, count_pairs, "pair long, times long")
        .groupBy("pair")
        .sum("times")
    )
    frequent_pairs = np.array(
        sorted(pair_counts.filter(f"`sum(times)` > {shard_tokens}").collect()), np.int64
    ).reshape(-1, 2)
    return replace(
        layout,
        frequent_pairs=frequent_pairs[:, 0].copy(),
        frequent_pair_counts=frequent_pairs[:, 1].copy(),
    )


def _send_trigrams(
    layout: ShardLayout, exchange: Exchange, slices: pa.RecordBatch
) -> Columns:
    """Route trigrams to shards, pre-aggregating those that end in a frequent pair, as only they can be hot keys."""
    _, u, v, w = extract_trigrams(
        slices, layout.frequencies.n_distinct, only_training=True
    )
    pair_idx = find_sorted(layout.frequent_pairs + 1, layout.pair_keys(v, w) + 1)
    is_hot = pair_idx >= 0
    keys, counts = sum_by_key(
        pair_idx[is_hot] * layout.radix + u[is_hot], np.ones(is_hot.sum(), np.int64)
    )
    aggregated = (
        keys % layout.radix,
        *np.divmod(layout.frequent_pairs[keys // layout.radix], layout.n_frequent),
        counts,
    )
    u, v, w, counts = (
        np.append(raw_col[~is_hot], aggregated_col)
        for raw_col, aggregated_col in zip((u, v, w, np.ones_like(w)), aggregated)
    )
    return exchange.send(layout.shard_of(u, v, w), u, v, w, counts)


def _count_ngrams(
    layout: ShardLayout,
    shard: int,
    u: np.ndarray,
    v: np.ndarray,
    w: np.ndarray,
    times: np.ndarray,
) -> Columns:
    bigrams, v_idx = Level.count(v, w, times, layout.radix)
    trigrams, _ = Level.count(v_idx * layout.radix + u, w, times, layout.radix)
    merged_bigrams = _merge_frequent_bigrams(layout, shard, bigrams)
    histogram = np.append(
        counts_of_counts(merged_bigrams.counts), counts_of_counts(trigrams.counts)
    )
    return [[shard], [times.sum()], [pack([*bigrams, *trigrams])], [histogram]]


def _merge_frequent_bigrams(layout: ShardLayout, shard: int, bigrams: Level) -> Level:
    """Merge in the global counts of a frequent token's frequent pairs, so any of its shards can look them up."""
    token = layout.frequent_token(shard)
    if token is None:
        return bigrams
    starts_with_token = layout.frequent_pairs // layout.n_frequent == token
    frequent_successors = layout.frequent_pairs[starts_with_token] % layout.n_frequent
    is_rare = find_sorted(frequent_successors, bigrams.last_tokens) < 0
    last_tokens, counts = sum_by_key(
        np.append(bigrams.last_tokens[is_rare], frequent_successors),
        np.append(
            bigrams.counts[is_rare], layout.frequent_pair_counts[starts_with_token]
        ),
    )
    return Level(np.array([token]), np.array([len(counts)]), last_tokens, counts)


def _compute_discounts(counted: DataFrame, layout: ShardLayout) -> np.ndarray:
    bin_totals = sorted(
        counted.selectExpr("posexplode(histogram)").groupBy("pos").sum("col").collect()
    )
    unigram_histogram = counts_of_counts(
        layout.frequencies.counts, layout.frequencies.sizes
    )
    return np.array(
        [
            good_turing(histogram)
            for histogram in (
                unigram_histogram,
                *np.array(bin_totals)[:, 1].reshape(2, -1),
            )
        ]
    )


def _unpack_counts(counted: pa.RecordBatch) -> tuple[int, Level, Level]:
    table = unpack(counted["table"][0].as_py())
    return counted["shard"][0].as_py(), Level(*table[:4]), Level(*table[4:])


def _frequent_token_weights(
    frequent_shards: DataFrame, parameters: Parameters
) -> Weights:
    """Compute the bigram context weights of frequent tokens by aggregating across their shards."""

    def compute_partial_sums(counted: pa.RecordBatch) -> Columns:
        _, bigrams, _ = _unpack_counts(counted)
        # Frequent pairs span multiple shards, so exclude them here and add them once below.
        v = bigrams.contexts[bigrams.context_places]
        is_rare = (
            find_sorted(layout.frequent_pairs, layout.pair_keys(v, bigrams.last_tokens))
            < 0
        )
        unigram_probs = parameters.unigram(bigrams.last_tokens) * is_rare
        rare_bigrams = bigrams._replace(counts=bigrams.counts * is_rare)
        return [
            bigrams.contexts,
            *rare_bigrams.context_sums(parameters.shares[1], unigram_probs),
        ]

    layout = parameters.layout
    partial_sums = map_rows(
        frequent_shards,
        compute_partial_sums,
        "v long, total long, freed double, lower double",
    )
    total, discounted_mass, lower_order_mass = np.zeros(
        layout.n_frequent, np.int64
    ), *np.zeros((2, layout.n_frequent))
    for v, *sums in partial_sums.groupBy("v").sum("total", "freed", "lower").collect():
        total[v], discounted_mass[v], lower_order_mass[v] = sums
    v, w = np.divmod(layout.frequent_pairs, layout.n_frequent)
    np.add.at(total, v, layout.frequent_pair_counts)
    np.add.at(lower_order_mass, v, parameters.unigram(w))
    return Weights.of(*normalise(total, discounted_mass, lower_order_mass))


def _shard_sums(
    parameters: Parameters, frequent: Weights, counted: pa.RecordBatch
) -> tuple[Level, Weights, Level, list[np.ndarray]]:
    """Return a shard's bigrams, bigram weights, trigrams and trigram context sums."""
    layout = parameters.layout
    shard, bigrams, trigrams = _unpack_counts(counted)
    bigrams = _merge_frequent_bigrams(layout, shard, bigrams)
    if layout.frequent_token(shard) is None:
        unigram_probs = parameters.unigram(bigrams.last_tokens)
        weights = Weights.of(
            *normalise(*bigrams.context_sums(parameters.shares[1], unigram_probs))
        )
    else:
        weights = Weights.of(
            frequent.denominators[bigrams.contexts], frequent.backoffs[bigrams.contexts]
        )
    v_idx = (trigrams.contexts // layout.radix)[trigrams.context_places]
    suffix_counts = bigrams.counts[
        bigrams.find_ngrams(v_idx, trigrams.last_tokens, layout.radix)
    ]
    bigram_probs = (
        apply_discounts(suffix_counts, parameters.shares[1])
        / weights.denominators[v_idx]
    )
    return (
        bigrams,
        weights,
        trigrams,
        trigrams.context_sums(parameters.shares[2], bigram_probs),
    )


def _compute_backoff_weights(
    parameters: Parameters, frequent: Weights, counted: pa.RecordBatch
) -> Columns:
    bigrams, bigram_weights, trigrams, context_sums = _shard_sums(
        parameters, frequent, counted
    )
    if parameters.layout.frequent_token(counted["shard"][0].as_py()) is None:
        trigram_weights = Weights.of(*normalise(*context_sums))
    else:
        # Use identity weights as placeholders; the actual weights are stored in the context shards.
        trigram_weights = Weights.of(
            np.ones(len(trigrams.contexts), np.int64), np.zeros(len(trigrams.contexts))
        )
    return [
        counted["shard"],
        counted["load"],
        [pack([*bigrams, *trigrams, *bigram_weights, *trigram_weights])],
    ]


def _send_context_sums(
    parameters: Parameters,
    frequent: Weights,
    exchange: Exchange,
    counted: pa.RecordBatch,
) -> Columns:
    bigrams, _, trigrams, (total, discounted_mass, lower_order_mass) = _shard_sums(
        parameters, frequent, counted
    )
    u = trigrams.contexts
    shard = parameters.layout.context_shard_of(u, bigrams.contexts)
    return exchange.send(
        shard, u, total, discounted_mass.view(np.int64), lower_order_mass.view(np.int64)
    )


def _compute_context_weights(
    shard: int, u: np.ndarray, total: np.ndarray, freed: np.ndarray, lower: np.ndarray
) -> Columns:
    u, *sums = sum_by_key(u, total, freed.view(np.float64), lower.view(np.float64))
    return [[shard], [total.sum()], [pack([u, *Weights.of(*normalise(*sums))])]]

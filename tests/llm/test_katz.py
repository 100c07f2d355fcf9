import random
from collections import Counter, defaultdict
from functools import cache, partial
from math import log10

import pytest

from starloom.llm.katz import KatzModel, fit_katz
from starloom.llm.katz_scoring import score_corpus
from starloom.llm.vocabulary import encode_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose, split_words


def tokenize(text):
    return [word.encode().lower().decode() for word in split_words(text)] + [""]


def extract_trigrams(text):
    tokens = [None, "", *tokenize(text)]
    return [((u, v), w) for u, v, w in zip(tokens, tokens[1:], tokens[2:])]


class ReferenceKatzModel:
    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for history, w in (
            trigram for text in texts for trigram in extract_trigrams(text)
        ):
            for start in range(3):
                self.followers[history[start:]][w] += 1
        self.n = Counter(
            (len(h), count)
            for h, counts in self.followers.items()
            for count in counts.values()
        )
        self.weights = cache(self.weights)

    def kept(self, history, r):
        n = {count: self.n[len(history), count] for count in range(1, 7)}
        if r > 5 or not n[1] or 6 * n[6] == n[1]:
            return r
        discount = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return r * discount if 0 < discount < 1 else r

    def weights(self, history):
        counts = self.followers[history]
        discounted_total = sum(self.kept(history, count) for count in counts.values())
        total = counts.total() + (discounted_total == counts.total())
        lower_order_mass = (
            sum(self.probability(history[1:], w) for w in counts) if history else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(self, history, w):
        total, backoff = self.weights(history)
        if w in self.followers[history]:
            return self.kept(history, self.followers[history][w]) / total
        return backoff * (self.probability(history[1:], w) if history else 1)

    def row(self, doc_id, text):
        counts = self.followers[()]
        token_counts = [counts[token] for token in tokenize(text)]
        baseline = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        score = sum(
            log10(self.probability(*trigram)) for trigram in extract_trigrams(text)
        )
        return (
            doc_id,
            len(token_counts),
            sum(count > 0 for count in token_counts),
            baseline,
            score,
        )


def assert_scores(scored_df, reference_model, rows):
    expected = sort_rows(reference_model.row(*row) for row in rows)
    approx = partial(pytest.approx, rel=1e-9, abs=1e-8)
    assert sort_rows(scored_df.collect()) == [
        (*counts, approx(baseline), approx(score))
        for *counts, baseline, score in expected
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = [
        f"{prose(rng, rng.randint(0, 30))} Of The {prose(rng, 3)}"
        + " and so on" * (n % 6)
        for n in range(400)
    ]
    return [*enumerate([*texts, prose(rng, 8000)]), *EDGE_CASE_ROWS]


def test_reference_probabilities_sum_to_one(rows):
    reference_model = ReferenceKatzModel(text for _, text in rows)
    for history in [
        (None, ""),
        ("of", "the"),
        ("and", "so"),
        ("unseen", "the"),
        ("an", "de"),
        ("unseen", "too"),
    ]:
        assert sum(
            reference_model.probability(history, w)
            for w in [*reference_model.followers[()], "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("shard_tokens", [150, 10**6])
def test_scores_match_reference_model_regardless_of_sharding(spark, rows, shard_tokens):
    corpus = encode_corpus(documents(spark, rows), training="doc_id % 7 != 2")
    model = fit_katz(corpus, shard_tokens=shard_tokens)
    assert (len(model.parameters.layout.frequent_pairs) > 0) == (shard_tokens == 150)
    reference_model = ReferenceKatzModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 7 != 2
    )
    assert_scores(score_corpus(model, corpus), reference_model, rows)


def test_saved_model_scores_unseen_documents(spark, rows, tmp_path):
    fit_katz(encode_corpus(documents(spark, rows[:30])), str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    corpus = encode_corpus(documents(spark, rows), vocabulary=model.vocabulary)
    assert_scores(
        score_corpus(model, corpus, passes=1),
        ReferenceKatzModel(text for _, text in rows[:30]),
        rows,
    )


@pytest.mark.parametrize("given", [[], [(1, "two words")]])
def test_log_probabilities_are_zero_without_training_tokens(spark, given):
    corpus = encode_corpus(documents(spark, given), training="false")
    assert sort_rows(score_corpus(fit_katz(corpus), corpus, passes=1).collect()) == [
        (1, 3, 0, 0.0, 0.0)
    ] * len(given)

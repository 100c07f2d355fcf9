import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.crf import ChainModel, likelihood_gradient
from starloom.llm.line_features import N_FEATURES
from starloom.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_line_model,
    evaluate_quality,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose, split_words
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_FRAGMENTS = ["a ", "a a a ", "b\n", "\n", "é#", "\r", " ", "😀\t"]


def count_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def boilerplate(rng, n_words):
    words = split_words(prose(rng, n_words))
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(14)
    return [
        (
            n,
            (prose if n % 4 else boilerplate)(rng, rng.randint(12, 150)),
            int(n % 4 > 0),
        )
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def rules(spark, labelled):
    labels = [
        *((n, quality) for n, _, quality in labelled[:200]),
        (None, 1),
        (1, None),
        (0, 1),
        (9001, 0),
        (9003, 1),
    ]
    corpus_df = documents(spark, [*(row[:2] for row in labelled), *EDGE_CASE_ROWS])
    return QualityRules(
        fit_line_model(corpus_df, create_df(spark, LABELS_SCHEMA, labels))
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_quality_metrics_match_reference_implementation(texts):
    results = QualityRules(ChainModel(np.zeros(N_FEATURES), np.zeros((2, 2)))).judge(
        pa.array(texts)
    )
    assert [tuple(result.values())[:6] for result in results.to_pylist()] == list(
        map(count_plainly, texts)
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(6, 3))
    label_sequences = np.array(list(product([0, 1], repeat=6)))
    transition_counts = [
        np.bincount(2 * labels[:-1] + labels[1:], minlength=4)
        for labels in label_sequences
    ]
    feature_sums = np.hstack([label_sequences @ features, transition_counts])
    potentials = np.exp(feature_sums @ np.append(model.weights, model.transitions))
    assert (
        model.decode(features, np.array([0, 0, 6])).tolist()
        == label_sequences[potentials.argmax()].tolist()
    )
    gradient = likelihood_gradient(model, features[None], label_sequences[21:22])
    assert gradient == pytest.approx(
        feature_sums[21] - potentials @ feature_sums / potentials.sum()
    )


def test_held_out_predictions_match_labels(spark, rules, labelled):
    results_df = evaluate_quality(
        documents(spark, [row[:2] for row in labelled[200:]]), rules
    )
    assert dict(results_df.select("doc_id", "kept").collect()) == {
        n: quality == 1 for n, _, quality in labelled[200:]
    }


def test_filters_documents_by_content_ratio(spark, rules):
    rng = random.Random(15)
    article = prose(rng, 60).replace("\n", " ")
    nav_menu = " | ".join(split_words(prose(rng, 200)))
    rows = [
        (1, f"{nav_menu[:80]}\n{article}\n\n{nav_menu[-80:]}"),
        (2, f"{nav_menu}\n{article}"),
        (3, prose(rng, 50_000)),
    ]
    rows += EDGE_CASE_ROWS
    corpus_df = documents(spark, rows)
    results = evaluate_quality(corpus_df, rules).collect()
    assert sort_rows(row[:7] for row in results) == sort_rows(
        (doc_id, *count_plainly(text)) for doc_id, text in rows
    )
    by_id = {result.doc_id: (result.is_content, result.kept) for result in results}
    assert (by_id[1], by_id[2], by_id[9001]) == (
        ([False, True, False], True),
        ([False, True], False),
        ([], False),
    )

    filtered_df = drop_low_quality(corpus_df, rules)
    assert filtered_df.columns == corpus_df.columns
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        result[:1] for result in results if result.kept
    )


def test_only_heuristic_rules_apply_without_training_data(spark):
    rules = QualityRules(
        fit_line_model(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    )
    results = rules.judge(pa.array([boilerplate(random.Random(0), 50), "too short"]))
    assert results.field("kept").to_pylist() == [True, False]
    assert evaluate_quality(documents(spark, []), rules).count() == 0

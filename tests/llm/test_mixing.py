import random
import re
from collections import Counter

import pytest

from starloom.llm.mixing import MixConfig, mix_documents, plan_mix
from starloom.llm.queries import MIX
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, split_words

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def compute_redistributed_targets(sizes, mix):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: mix.weights[i % len(mix.weights)] for i, source in enumerate(sources)
    }
    targets = {}
    while weights:
        budget_per_weight = (
            mix.budget * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > mix.max_epochs * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), mix.max_epochs * sizes[source]
            )
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = rng.choices(
        ["web", "Books", "écrits", "", None, "rare"], [50, 20, 10, 8, 8, 1], k=600
    )
    base_rows = [
        (n, "word " * rng.randint(1, 60), source) for n, source in enumerate(sources)
    ]
    return [
        *base_rows,
        *((*row, "odd") for row in EDGE_CASE_ROWS),
        (700, "", "void"),
        (701, "long " * 20_000, "web"),
    ]


@pytest.mark.parametrize("mix", [MIX, MixConfig(budget=5.0)])
def test_sampled_source_sizes_approximate_targets(spark, like_a_cluster, rows, mix):
    plan = plan_mix(documents(spark, rows, SOURCE_DOCUMENTS_SCHEMA), mix).collect()
    assert sort_rows((row.doc_id, row.size, row.source) for row in plan) == sort_rows(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_redistributed_targets(sizes, mix)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= mix.max_epochs
        assert row.copies - int(row.target / max(row.source_size, 1)) in (0, 1)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in plan if row.source == source) / 2
        )


def test_mixed_corpus_matches_plan_regardless_of_partitioning(spark, rows):
    corpus_df = documents(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    mixed_df = mix_documents(corpus_df.repartition(5), MIX)
    assert mixed_df.columns == corpus_df.columns
    expected = [
        (row.doc_id, row.size)
        for row in plan_mix(corpus_df, MIX).collect()
        for _ in range(row.copies)
    ]
    assert sort_rows(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    ) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas", mixed_df._jdf.queryExecution().toString()
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    corpus_df = documents(
        spark, [(n, "word", "web") for n in range(12_000)], SOURCE_DOCUMENTS_SCHEMA
    )
    plan_df = plan_mix(
        corpus_df, MixConfig(budget=0.05, quality="array(1, 4, NULL)[int(doc_id % 3)]")
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in plan_df.where("copies > 0").collect()
    )
    assert sample_counts[0] + sample_counts[1] == 600
    assert 3 < sample_counts[1] / sample_counts[0] < 5


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, [], SOURCE_DOCUMENTS_SCHEMA), MIX).count() == 0

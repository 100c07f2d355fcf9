import random
from math import comb

import numpy as np
import pytest

from starloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from starloom.llm.minhash import BAND_VALUES, Similarity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    find_connected_components,
    prose,
    split_words,
)


def brute_force_jaccard_clusters(rows):
    def extract_shingles(words):
        return (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [extract_shingles(split_words(text)) for _, text in rows]
    adjacency = np.array(
        [
            [bool(a) and 9 * len(a & b) >= 4 * (len(a) + len(b)) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    return find_connected_components([doc_id for doc_id, _ in rows], adjacency)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def mutate_text(text, n_edits):
        words = text.split(" ")
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return " ".join(words)

    base_text = prose(rng, 200)
    shared_prefix = prose(rng, 60)
    long_text = prose(rng, 30_000)
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        *(mutate_text(base_text, rng.randint(0, 5)) for _ in range(120)),
        *(f"{shared_prefix} {prose(rng, rng.randint(1, 60))}" for _ in range(60)),
        *(" ".join(unique_words[start : start + 104]) for start in range(0, 200, 10)),
        *(" ".join(unique_words[350 : 350 + length]) for length in (3, 3, 4, 7, 8, 9)),
        *(long_text, mutate_text(long_text, 300), mutate_text(long_text, 1500)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("block_nodes", [16, 1024])
def test_links_and_clusters_match_brute_force(spark, rows, block_nodes):
    joined_df = jaccard_join(documents(spark, rows), block_nodes=block_nodes)
    assert sort_rows(
        joined_df.select("doc_id", "n_links", "class_id").collect()
    ) == brute_force_jaccard_clusters(rows)


def test_cliques_with_peripheral_nodes_and_exact_duplicates_match_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{n}" for n in range(120)]
    texts = [
        " ".join(
            [
                *words[: len(words) - rng.randint(0, 9)],
                *(f"x{n}.{i}" for i in range(rng.randint(0, 12))),
            ]
        )
        for n in range(200)
    ]
    rows = list(
        enumerate([*texts, *texts[:20], *(" ".join(words[n:]) for n in range(30))])
    )
    joined_df = jaccard_join(documents(spark, rows), block_nodes=16)
    assert sort_rows(
        joined_df.select("doc_id", "n_links", "class_id").collect()
    ) == brute_force_jaccard_clusters(rows)


def test_sets_close_to_consensus_are_pairwise_similar():
    rng = np.random.default_rng(1)
    shingle_sets = [
        np.append(
            rng.permutation(50)[rng.integers(7) :],
            rng.integers(50, 2**63, rng.integers(8)),
        ).astype(np.uint64)
        for _ in range(300)
    ]
    consensus, close_mask = Similarity().consensus(shingle_sets)
    close_sets = [
        set(shingles)
        for shingles, is_close in zip(shingle_sets, close_mask)
        if is_close
    ]
    assert consensus.tolist() == list(range(50))
    assert 50 < len(close_sets) < 250
    assert min(len(a & b) / len(a | b) for a in close_sets for b in close_sets) == 0.8


def test_keeps_one_document_per_cluster(spark):
    text = prose(random.Random(6), 100)
    corpus_df = documents(
        spark,
        [(3, text), (1, text + " more"), (2, text.replace(" ", "\t")), *EDGE_CASE_ROWS],
    )
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert sort_rows(row[:2] for row in deduped_df.collect()) == sort_rows(
        {(1, text + " more"), *EDGE_CASE_ROWS}
    )


def test_pruning_drops_dissimilar_pairs_with_low_false_negative_rate():
    similarity = Similarity()
    prune_probability = sum(
        comb(n_compared, n_matches) * 0.8**n_matches * 0.2 ** (n_compared - n_matches)
        for n_compared, min_matches in similarity.agreements_needed.items()
        for n_matches in range(min_matches)
    )
    assert prune_probability + (1 - 0.8**BAND_VALUES) ** similarity.bands < 2e-6

    shingles = np.random.default_rng(0).integers(
        2**63, size=(500, 100), dtype=np.uint64
    )
    triplets = [[row[:90], row[10:], row[55:]] for row in shingles]
    signatures = np.array(
        [
            np.frombuffer(similarity.signature(subset), np.uint16)
            for triplet in triplets
            for subset in triplet
        ]
    )
    left_indices = np.arange(0, 1500, 3)
    assert len(similarity.prune(signatures, left_indices, left_indices + 1)[0]) == 500
    assert len(similarity.prune(signatures, left_indices, left_indices + 2)[0]) == 0


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0

import numpy as np
import pyarrow as pa

from starloom.llm.embedding_dedup import link_embeddings
from starloom.llm.quantizer import fit_quantizer, unit_vectors
from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows, find_connected_components


def create_embeddings_df(spark, ids, vectors):
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", *(f"1 AS {name}" for name in CONFLICTING_COLUMNS))
    )


def rotate_vectors(rng, normalized, cosines):
    orthogonal = rng.normal(size=normalized.shape)
    orthogonal = unit_vectors(
        orthogonal - (orthogonal * normalized).sum(axis=1, keepdims=True) * normalized
    )
    return (
        cosines[:, None] * normalized + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


def test_links_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(7)
    originals = unit_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [originals, 3 * rotate_vectors(rng, originals, rng.uniform(0.94, 0.96, 2000))]
    ).astype(np.float32)
    normalized = unit_vectors(vectors)
    expected_counts = (normalized @ normalized.T >= 0.95).sum(axis=1) - 1
    linked_df = link_embeddings(create_embeddings_df(spark, range(4000), list(vectors)))
    actual_counts = np.array([row.n_links for row in sorted(linked_df.collect())])
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.99 * expected_counts.sum() > 1500


def test_skewed_inverted_list_is_tiled_without_missing_or_duplicate_links(spark):
    rng = np.random.default_rng(8)
    centre = unit_vectors(np.tile(rng.normal(size=20), (150, 1)))
    chain = [[np.cos(step / 4), np.sin(step / 4), *[0] * 18] for step in range(12)]
    vectors = np.vstack(
        [
            rotate_vectors(rng, centre, rng.uniform(0.95, 1, 150)),
            centre[:30],
            chain,
            rng.normal(size=(60, 20)),
        ]
    )
    normalized = unit_vectors(vectors.astype(np.float32))
    ids = rng.permutation(len(vectors)).tolist()
    linked_df = link_embeddings(
        create_embeddings_df(spark, ids, vectors.tolist()), recall=1.0, block_rows=16
    )
    assert sort_rows(
        row[:3] for row in linked_df.collect()
    ) == find_connected_components(ids, normalized @ normalized.T >= 0.95)


def test_near_duplicates_spanning_many_inverted_lists_keep_all_links(spark):
    rng = np.random.default_rng(10)
    centre = unit_vectors(np.tile(rng.normal(size=64), (1500, 1)))
    vectors = np.vstack(
        [rotate_vectors(rng, centre, np.full(1500, 0.997)), rng.normal(size=(3000, 64))]
    )
    linked_df = link_embeddings(
        create_embeddings_df(spark, range(4500), list(vectors.astype(np.float32))),
        recall=0.5,
    )
    expected = [(n, 1499, 0) if n < 1500 else (n, 0, n) for n in range(4500)]
    assert sort_rows(row[:3] for row in linked_df.collect()) == expected


def test_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [3e38, 1e30]),
        (21, [1.0, 0.0, 0.0]),
    ]
    linked_df = link_embeddings(create_embeddings_df(spark, *zip(*rows)))
    assert sort_rows(linked_df.collect()) == [
        (None, 2, 20, False),
        *((n, 0, n, True) for n in range(12)),
        *[(20, 2, 20, False), (20, 2, 20, True), (21, 0, 21, True)],
    ]
    assert link_embeddings(create_embeddings_df(spark, [], [])).count() == 0


def test_approximate_distances_are_within_quantization_error():
    normalized = unit_vectors(np.random.default_rng(9).normal(size=(1000, 30)))
    quantizer = fit_quantizer(normalized, 1, 0.95, 0.99)
    codes, errors = quantizer.encode(normalized, np.zeros(1000, int))
    exact_distances = np.linalg.norm(normalized[:, None] - normalized[:50], axis=2)
    assert (
        np.abs(quantizer.distances(codes, normalized[:50], 0) - exact_distances)
        <= errors[:, None] + 1e-3
    ).all()

"""Validate production query settings on the sample tables against SQL and Python references and held-out labels."""

import zlib

import pyarrow.parquet as pq
import pytest

from starloom.llm import queries
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_quality import count_plainly
from tests.support import assert_tables_equal, run_reference_query, collect_sorted


def read_column_by_id(data_dir, table, column):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def rows(sample_dir):
    return sorted(read_column_by_id(sample_dir, "documents", "text").items())


def test_fluency_scores_match_reference_model(spark, sample_dir, rows):
    reference_model = ReferenceKatzModel(
        text for doc_id, text in rows if assign_fold(doc_id, 7) != 2
    )
    n_train_tokens = reference_model.followers[()].total()
    assert collect_sorted(queries.score_fluency(spark, sample_dir)) == [
        (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            n_tokens,
            n_known,
            n_train_tokens,
            pytest.approx(baseline),
            pytest.approx(score),
        )
        for doc_id, n_tokens, n_known, baseline, score in (
            reference_model.row(*row) for row in rows
        )
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.dedup_embeddings, "similar_embeddings"),
        (queries.join_similar_documents, "similar_documents"),
        (queries.dedup_passages, "unrepeated_bytes"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_tables_equal(
        query(spark, sample_dir), run_reference_query(sample_dir, statement)
    )


def test_quality_predictions_agree_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    results = {
        row.doc_id: row for row in queries.judge_quality(spark, data_dir).collect()
    }
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        assert results[doc_id][1:7] == count_plainly(text)
    labelled_results = [
        (results[doc_id], label)
        for doc_id, label in read_column_by_id(data_dir, "labels", "quality").items()
    ]
    is_correct = [
        result.kept == label
        for result, label in labelled_results
        if not result.base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_agrees_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    scored_rows = queries.score_toxicity(spark, data_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.9

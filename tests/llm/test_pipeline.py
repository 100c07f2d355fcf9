import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.llm.tables import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_words
from tests.support import create_arrow_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int"

# Rows with null metadata columns: clean prose with edge-case IDs (some long or duplicated), and very short texts.
CLEAN_ROWS = [
    (doc_id, prose(random.Random(n_words), n_words), None, None, None)
    for doc_id, n_words in [
        (1, 30_000),
        (None, 150),
        (None, 160),
        (1, 170),
        (-(2**62), 180),
    ]
]
DUPLICATE_ROWS = CLEAN_ROWS[:2]
SHORT_ROWS = [
    (doc_id, text, None, None, None)
    for doc_id, text in EDGE_CASE_ROWS
    if len(split_words(text)) < 10
]
MIXED_ROWS = [*CLEAN_ROWS, *DUPLICATE_ROWS, *SHORT_ROWS]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(19)
    clean_texts = [prose(rng, 150) for _ in range(60)]
    nav_menus = [" | ".join(split_words(prose(rng, 80))) for _ in range(20)]
    texts = [
        *clean_texts,
        *nav_menus,
        clean_texts[0],
        clean_texts[1] + " Mar.",
        f"{prose(rng, 150)}\n{clean_texts[2][:500]}",
    ]
    sources = ["web", "books", None]
    return [
        (n, text, None, sources[(n or 0) % 3], len(text or ""))
        for n, text in (*enumerate(texts), *EDGE_CASE_ROWS)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, rows):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(create_arrow_table(SCHEMA, rows), corpus_dir / "documents.parquet")
    pq.write_table(
        create_arrow_table(LABELS_SCHEMA, [(n, int(n < 60)) for n in range(80)]),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir, rows):
    stage_dfs = [documents(spark, rows, SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_to_parquet(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, doc_deduped, passage_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    def get_generated_texts(stage_rows):
        return {row.doc_id: row.text for row in stage_rows if row.doc_id in range(100)}

    assert set(get_generated_texts(filtered)) == {*range(60), 80, 81, 82}
    assert set(get_generated_texts(doc_deduped)) == {*range(60), 82}
    assert [
        doc_id
        for doc_id, text in get_generated_texts(passage_deduped).items()
        if text != get_generated_texts(raw)[doc_id]
    ] == [82]
    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    weights = [
        8 * word_counts[source] / word_counts.total()
        for source in ("books", "web", None)
    ]
    assert weights == pytest.approx([5, 2, 1], abs=0.1)
    assert sum(chunk.piece == 0 for chunk in packed) == len(mixed)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_quality, SHORT_ROWS),
        (corpus_pipeline.dedup_documents, DUPLICATE_ROWS),
        (corpus_pipeline.dedup_passages, DUPLICATE_ROWS),
        (corpus_pipeline.mix_sources, []),
    ],
)
def test_stage_handles_unfiltered_edge_case_rows(spark, data_dir, stage, dropped):
    input_df = documents(spark, MIXED_ROWS, SCHEMA)
    output_df = materialize_to_parquet(stage(spark, input_df, data_dir))
    assert output_df.dtypes == input_df.dtypes
    assert Counter(row[:5] for row in output_df.collect()) == Counter(
        MIXED_ROWS
    ) - Counter(dropped)


def test_final_stage_packs_edge_case_rows_without_gaps(spark, data_dir):
    chunks = corpus_pipeline.pack_sequences(
        spark, documents(spark, MIXED_ROWS, SCHEMA), data_dir
    ).collect()
    assert Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0) == Counter(
        row[0] for row in MIXED_ROWS
    )
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 2048


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    pq.write_table(create_arrow_table(SCHEMA, []), tmp_path / "documents.parquet")
    pq.write_table(create_arrow_table(LABELS_SCHEMA, []), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

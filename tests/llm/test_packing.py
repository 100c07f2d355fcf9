import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.bin_plan import plan_bins
from starloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from starloom.llm.queries import TOKENIZER, build_packing_manifest
from starloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.support import create_df


def pack_sequentially(lengths, capacity):
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_items:
        bins.append([large_items.pop()])
        if candidate_items := [
            length for length in large_items if length + bins[-1][0] <= capacity
        ]:
            large_items.remove(candidate_items[-1])
            bins[-1].append(candidate_items[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            bin_items for bin_items in bins if sum(bin_items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    bin_loads, placed_counts = Counter(), Counter()
    for placement in plan_bins(Counter(lengths), 30):
        assert placement.first_item == placed_counts[placement.length]
        placed_counts[placement.length] += placement.n_items
        for item in range(placement.n_items):
            bin_offset, slot = divmod(item, placement.per_bin)
            assert (
                bin_loads[placement.first_bin + bin_offset]
                == placement.first_offset + slot * placement.length
            )
            bin_loads[placement.first_bin + bin_offset] += placement.length
    assert placed_counts == Counter(lengths)
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == sorted(
        map(sum, pack_sequentially(lengths, 30))
    )


def test_plan_size_does_not_grow_with_item_count():
    rng = random.Random(1)
    assert (
        len(
            plan_bins({length: rng.randrange(10**9) for length in range(1, 2049)}, 2048)
        )
        < 20_000
    )


def test_sequences_contain_each_token_exactly_once(spark):
    rng = random.Random(2)
    boundary_rows = [(500 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    short_rows = [(n, prose(rng, rng.randint(1, 40))) for n in range(150)]
    rows = [*short_rows, (400, prose(rng, 20_000)), *boundary_rows, *EDGE_CASE_ROWS]
    packed_df = pack_chunks(
        chunk_documents(
            documents(spark, rows), resolve_tokenizer_path(TOKENIZER), 64, 0
        ),
        64,
    )
    chunks = packed_df.collect()
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(
        expected_pieces(rows, 64)
    )

    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            len(sequences[chunk.sequence_id])
            == 4 * chunk.offset
            <= 4 * (64 - chunk.length)
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert len(sequences) == len(
        pack_sequentially([chunk.length for chunk in chunks], 64)
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_manifest_includes_checksums(spark):
    manifest_df = build_packing_manifest(documents(spark, EDGE_CASE_ROWS))
    assert manifest_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(EDGE_CASE_ROWS, 2048)
    ]
    assert sort_rows(chunk[:5] for chunk in manifest_df.collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_chunks(spark):
    assert build_packing_manifest(documents(spark, [])).count() == 0


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            create_df(
                spark,
                "doc_id bigint, piece int, length bigint",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )

import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import collection_bwt, suffix_dedup
from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.collection_bwt import index_strings
from starloom.llm.fragments import split_into_fragments
from starloom.llm.suffix_dedup import drop_repeated_passages, remove_duplicate_spans
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose

TWO_LETTER_TEXTS = st.text("ab", min_size=1, max_size=12).map(str.encode)


def brute_force_window_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            is_duplicate[start : start + window] |= data[start : start + window] in seen
            seen.add(data[start : start + window])
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        deduped_bytes = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                list(zip(boundaries[::2], boundaries[1::2])),
                deduped_bytes,
            )
        )
    return sort_rows(results)


def find_first_window_occurrences(texts, window, work_dir):
    """Return (text index, offset) for the first occurrence of each window, processing all fragments as one block."""
    fragments = split_into_fragments(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        window,
    )
    payloads = [
        texts[i][start : start + n + window - 1]
        for i, start, n in zip(fragments.text, fragments.start, fragments.windows)
    ]
    block = pa.record_batch(
        {
            "key": fragments.anchor,
            "lead": fragments.lead,
            "bytes": payloads,
            "row": fragments.text,
            "start": fragments.start,
        }
    )
    runs = suffix_dedup._find_first_occurrences(window, work_dir, block.sort_by("key"))
    return sorted(
        (row, offset) for row, start, end in zip(*runs) for offset in range(start, end)
    )


@pytest.fixture(scope="module")
def work_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("index"))


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(
        TWO_LETTER_TEXTS | st.binary(min_size=1, max_size=6), min_size=1, max_size=8
    ),
    st.sampled_from([5, 1000]),
)
def test_index_matches_brute_force_suffix_sort(work_folder, strings, page_entries):
    offsets = lengths_to_offsets(list(map(len, strings)))
    index = index_strings(
        np.frombuffer(b"".join(strings), np.uint8), offsets, work_folder, page_entries
    )
    suffixes = sorted(
        (string[i:], start + i)
        for start, string in zip(offsets, strings)
        for i in range(len(string))
    )
    assert index.suffixes.tolist() == [start for _, start in suffixes]
    adjacent_suffixes = pairwise([b"", *(suffix for suffix, _ in suffixes)])
    assert index.common.tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_suffixes
    ]
    assert not os.listdir(work_folder)


def test_index_supports_all_byte_values_and_long_common_prefixes(work_folder):
    data = np.tile(np.arange(256, dtype=np.uint8), 4)
    assert (
        index_strings(data, np.array([0, 512, 1024]), work_folder).common.max() == 512
    )


def test_long_string_does_not_cause_extra_rewrites_of_short_strings(
    work_folder, monkeypatch
):
    original_insert = collection_bwt._insert
    write_sizes = []

    def spy_on_insert(*args):
        for bwt, lcp in original_insert(*args):
            write_sizes.append(len(bwt))
            yield bwt, lcp

    monkeypatch.setattr(collection_bwt, "_insert", spy_on_insert)
    lengths = [100, *[2] * 1000]
    index_strings(
        np.zeros(sum(lengths), np.uint8), lengths_to_offsets(lengths), work_folder
    )
    # For each column it spans, a string contributes its end marker and one more suffix than in the previous column.
    assert sum(write_sizes) <= sum(
        1 + n_suffixes for length in lengths for n_suffixes in range(length + 1)
    )


def test_fragments_that_share_an_anchor_but_no_window_are_not_indexed(
    work_folder, monkeypatch
):
    rng, indexed_buffers = random.Random(12), []

    def spy_on_index_strings(data, *args):
        indexed_buffers.append(data.tobytes())
        return index_strings(data, *args)

    monkeypatch.setattr(suffix_dedup, "index_strings", spy_on_index_strings)
    phrase = rng.randbytes(90)
    passage = rng.randbytes(100)
    texts = [
        rng.randbytes(50) + shared + rng.randbytes(50)
        for shared in [passage] * 2 + [phrase] * 20
    ]
    all_windows = {
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 99)
    }
    assert all_windows - set(
        find_first_window_occurrences(texts, 100, work_folder)
    ) == {(1, 50)}
    (data,) = indexed_buffers
    assert passage in data and phrase[29:61] not in data


@pytest.mark.parametrize("window", [8, 9, 12, 16, 50, 97, 100])
def test_finds_duplicates_at_any_length_and_fragment_offset(work_folder, window):
    rng = random.Random(window)
    texts = [b"", b"ab" * window, b"b" * (window + 1)]
    for length in [*range(window - 3, window + 12)] * 8:
        passage = rng.randbytes(length)
        texts += (
            rng.randbytes(rng.randrange(window))
            + passage
            + rng.randbytes(rng.randrange(window))
            for _ in "12"
        )
    first_occurrences = {}
    for row, text in enumerate(texts):
        for offset in range(len(text) - window + 1):
            first_occurrences.setdefault(text[offset : offset + window], (row, offset))
    assert find_first_window_occurrences(texts, window, work_folder) == sorted(
        first_occurrences.values()
    )


@pytest.mark.parametrize(
    ("window", "group_fragments"), [(100, 2048), (100, 2), (12, 30)]
)
def test_removed_spans_match_brute_force(spark, window, group_fragments):
    rng = random.Random(10)
    passage = prose(rng, 80)
    long_text = prose(rng, 30_000)
    texts = [
        *(
            prose(rng, n % 30)
            + passage[rng.randint(0, 200) : rng.randint(250, 500)]
            + prose(rng, 9)
            for n in range(80)
        ),
        *("".join(rng.choices("ab", [40, 1], k=400)) for _ in range(10)),
        *("x" * length for length in (99, 99, 100, 100, 101)),
        *(
            "spam é " * 90,
            passage * 3,
            long_text,
            long_text[70_000:75_000],
            passage[:60],
            passage[60:130],
        ),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (7, texts[7]), (None, passage)]
    result = remove_duplicate_spans(
        documents(spark, rows), window, group_fragments=group_fragments
    ).collect()
    actual = sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    )
    assert actual == brute_force_window_dedup(rows, window)


def test_long_single_character_run_keeps_only_first_byte(spark):
    (row,) = remove_duplicate_spans(documents(spark, [(1, "a" * 1_000_000)])).collect()
    assert (row.spans, row.kept) == ([(1, 1_000_000)], b"a")


def test_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    passage = prose(random.Random(11), 40)
    rows = [
        (1, f"é{passage}é", 0),
        (2, f"a ѩ{passage}è b", 0),
        (3, passage, 0),
        (4, None, None),
        (None, "", 7),
    ]
    corpus_df = documents(spark, rows, "doc_id bigint, text string, n_chars bigint")
    deduped_df = drop_repeated_passages(corpus_df)
    assert deduped_df.dtypes == corpus_df.dtypes
    assert sort_rows(row[:3] for row in deduped_df.collect()) == [
        rows[4],
        rows[0],
        (2, "a  b", 4),
        rows[3],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0

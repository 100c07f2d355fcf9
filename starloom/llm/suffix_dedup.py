"""Exact substring deduplication using suffix arrays.

A byte is removed if it lies in a window (100 bytes by default) that also occurs earlier in the corpus.
In a suffix array, identical windows are adjacent entries whose common prefix is at least that long.

A single suffix array over the corpus would have to fit on one machine, so the work is partitioned:

1. Split texts into fragments such that identical windows fall in fragments with the same anchor.
2. Shuffle bytes only for candidate fragments, whose anchor occurs more than once. A fragment with a
   unique anchor cannot contain a duplicate window.
3. Index identical fragments once. Repeatedly split any anchor with too many distinct fragments by its
   windows' leads (offsets to the anchor) and more of their bytes, so no group is large or truncated.
4. Index blocks of whole groups column by column (see ``collection_bwt``) to find the first occurrence
   of each window. All other candidate windows are duplicates. Parts of fragments that cannot share
   a window (see ``find_candidate_spans``) count as first occurrences without being indexed.

Hashes only determine how fragments are partitioned. Window equality is checked on the actual bytes.
"""

from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    hash_bucket,
    split_by_weight,
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    duplicate_masks,
    run_offsets,
    sort_order,
    to_lists,
    to_struct_array,
)
from starloom.llm.collection_bwt import index_strings
from starloom.llm.exchange import SHUFFLE_BLOCK_SCHEMA, Exchange
from starloom.llm.fragments import (
    anchor_bytes,
    anchor_hashes,
    split_into_fragments,
    find_candidate_spans,
)
from starloom.llm.tables import (
    assign_row_keys,
    select_keyed_texts,
    checkpoint_and_free_shuffle,
    temporary,
)
from starloom.llm.tasks import (
    Columns,
    map_groups,
    map_slices,
    columns_to_numpy,
    apply_text_udf,
)
from starloom.llm.text import from_bytes, to_bytes
from starloom.operators.frames import union_all
from starloom.operators.lookups import broadcast_if_small, first_per_key, join_lookup
from starloom.operators.staging import shared_folder

GROUP_FRAGMENTS = 2048

_ANCHORED_BYTES = 16 << 20
_BLOCK_BYTES = 1 << 20
_LEAD_SPLIT_STRIDES = (8, 1)
# Within a task, a byte position is packed into one integer: text index in the high bits, offset in these low bits.
_POSITION_BITS = 32

# A run of one repeated character yields a fragment per byte, so candidates are stored in this compact form.
_CANDIDATE_DTYPE = np.dtype([("start", "<i4"), ("lead", "<i2"), ("windows", "<i2")])
_CANDIDATES_SCHEMA = "row long, suspects binary"
_FRAGMENTS_SCHEMA = "key long, lead int, bytes binary, row long, start int"
_FIRST_OCCURRENCES_SCHEMA = "row long, start long, end long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_spans(
    documents: DataFrame,
    window: int = 100,
    work_folder: str | None = None,
    group_fragments: int = GROUP_FRAGMENTS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    Spans are maximal ranges ``[start, end)`` of removed UTF-8 bytes. A window is earlier if its document
    has a smaller id, or if it starts earlier in the same document, including overlaps. Windows never
    cross document boundaries and are compared on the original input. Null ids sort last, and ties between
    duplicate ids are broken arbitrarily. Null texts are treated as empty, and long texts are not truncated.
    Other columns are ignored, and empty input returns no rows. Index files are written under
    ``work_folder`` (the shared folder by default), which must be writable by PyArrow.
    """
    records = assign_row_keys(documents.select("doc_id", "text"), "doc_id", "text")
    with_spans = _with_duplicate_spans(records, window, work_folder, group_fragments)
    return with_spans.select(
        "record.doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        "spans",
        apply_text_udf(_remove_spans_as_bytes, "binary", "spans").alias("kept"),
    )


def drop_repeated_passages(documents: DataFrame, window: int = 100) -> DataFrame:
    """Return ``documents`` with the spans found by ``remove_duplicate_spans`` removed from their texts.

    Partially removed characters are dropped entirely, as are documents whose whole text is removed.
    ``n_chars``, if present, is recomputed for modified texts. Null texts stay null.
    """
    with_spans = _with_duplicate_spans(
        assign_row_keys(documents, "doc_id", "text"), window, None, GROUP_FRAGMENTS
    )
    deduped = with_spans.select(
        "record",
        "spans",
        apply_text_udf(_remove_spans_as_text, "string", "spans").alias("kept"),
    )
    updated = F.col("record").withField("text", F.col("kept"))
    if "n_chars" in documents.columns:
        updated = updated.withField(
            "n_chars", F.char_length("kept").cast(documents.schema["n_chars"].dataType)
        )
    remaining = deduped.filter(
        "NOT exists(spans, span -> span.end - span.start = octet_length(record.text))"
    )
    record = F.when(F.size("spans") > 0, updated).otherwise(F.col("record"))
    return remaining.select(record.alias("record")).select("record.*")


def _with_duplicate_spans(
    records: DataFrame, window: int, work_folder: str | None, group_fragments: int
) -> DataFrame:
    texts = select_keyed_texts(records)
    folder = work_folder or shared_folder(records.sparkSession)
    with ExitStack() as stack:
        candidates = stack.enter_context(
            temporary(_find_candidate_fragments(texts, window))
        )
        fragments = map_slices(
            candidates.join(texts, "row"),
            partial(_extract_fragments, window),
            _FRAGMENTS_SCHEMA,
            _BLOCK_BYTES,
        )
        groups = _build_bounded_groups(fragments, window, group_fragments, stack)
        first_runs = map_groups(
            groups,
            "key",
            partial(_find_first_occurrences, window, folder),
            _FIRST_OCCURRENCES_SCHEMA,
            _BLOCK_BYTES,
        )
        first_runs = first_runs.groupBy("row").agg(
            F.expr("collect_list(struct(start, end)) AS firsts")
        )
        joined = candidates.join(first_runs, "row", "left")
        spans = checkpoint_and_free_shuffle(
            map_slices(
                joined,
                partial(_compute_duplicate_spans, window),
                f"row long, spans {_SPANS_TYPE}",
            )
        )
    return records.join(spans, "row", "left").selectExpr(
        "record", "record.text", "coalesce(spans, array()) AS spans"
    )


def _find_candidate_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Find fragments whose anchor occurs more than once, returning one row per text that has any."""
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    exchange = Exchange.sized_for(
        texts.sparkSession, 2 * n_bytes // (window - anchor_bytes(window) + 2)
    )
    anchors = map_slices(
        texts,
        partial(_shuffle_anchors, exchange, window),
        SHUFFLE_BLOCK_SCHEMA,
        _ANCHORED_BYTES,
    )
    duplicates = exchange.receive(
        anchors, partial(_filter_duplicate_anchors, exchange), SHUFFLE_BLOCK_SCHEMA
    )
    return exchange.receive(duplicates, _pack_candidates_by_text, _CANDIDATES_SCHEMA)


def _shuffle_anchors(exchange: Exchange, window: int, batch: pa.RecordBatch) -> Columns:
    """Send one occurrence of each anchor to its shard. The rest are known duplicates and are sharded by row."""
    fragments = split_into_fragments(*to_bytes(batch["text"]), window)
    is_duplicate, is_extra_copy = duplicate_masks(fragments.anchor)
    row = batch["row"].to_numpy()[fragments.text]
    shard = hash_bucket(np.where(is_extra_copy, row, fragments.anchor), exchange.shards)
    anchor = np.where(is_extra_copy, 0, fragments.anchor)
    return exchange.send(
        shard,
        anchor,
        is_duplicate,
        row,
        fragments.start,
        fragments.lead,
        fragments.windows,
    )


def _filter_duplicate_anchors(
    exchange: Exchange,
    _: int,
    anchor: np.ndarray,
    known: np.ndarray,
    row: np.ndarray,
    *fragment: np.ndarray,
) -> Columns:
    is_duplicate = duplicate_masks(anchor)[0] | (known > 0)
    return exchange.send(
        hash_bucket(row[is_duplicate], exchange.shards),
        *(column[is_duplicate] for column in (row, *fragment)),
    )


def _pack_candidates_by_text(_: int, row: np.ndarray, *fragment: np.ndarray) -> Columns:
    order = sort_order(row)
    text_offsets = run_offsets(row[order])
    candidates = np.rec.fromarrays(fragment, _CANDIDATE_DTYPE)[order].view(np.uint8)
    return [
        row[order][text_offsets[:-1]],
        from_bytes(candidates, text_offsets * _CANDIDATE_DTYPE.itemsize),
    ]


def _unpack_candidates(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return each candidate fragment's text index within the batch, start, lead and window count."""
    packed, offsets = to_bytes(batch["suspects"])
    return [
        parent_indices(offsets // _CANDIDATE_DTYPE.itemsize),
        *(packed.view(_CANDIDATE_DTYPE)[name] for name in _CANDIDATE_DTYPE.names),
    ]


def _extract_fragments(window: int, batch: pa.RecordBatch) -> Columns:
    """Extract the bytes of candidate fragments, keeping the earliest occurrence of each within the batch."""
    text_index, start, lead, n_windows = _unpack_candidates(batch)
    data, offsets = to_bytes(batch["text"])
    row = batch["row"].to_numpy()[text_index]
    data_start = offsets[text_index] + start
    latest_first = np.lexsort((start, row))[::-1]
    raw, earliest = data.tobytes(), {}
    for part in split_by_weight(n_windows[latest_first] + window, _BLOCK_BYTES):
        indices = latest_first[part]
        begins, ends = (
            data_start[indices].tolist(),
            (data_start[indices] + n_windows[indices] + window - 1).tolist(),
        )
        earliest.update(
            zip((raw[begin:end] for begin, end in zip(begins, ends)), indices.tolist())
        )
    selected = np.fromiter(earliest.values(), np.int64)
    return [
        anchor_hashes(data, (data_start + lead)[selected], window),
        lead[selected],
        list(earliest),
        row[selected],
        start[selected],
    ]


def _build_bounded_groups(
    fragments: DataFrame, window: int, max_group_size: int, stack: ExitStack
) -> DataFrame:
    """Deduplicate fragments, keeping the earliest, and split hot keys with more than ``max_group_size`` of them."""
    groups = []
    for stride in (*_LEAD_SPLIT_STRIDES, None):
        earliest = first_per_key(
            fragments, ["key", "lead", "bytes"], ["row", "start"], ["row", "start"]
        )
        earliest = stack.enter_context(temporary(earliest))
        hot_keys = checkpoint_and_free_shuffle(
            earliest.groupBy("key")
            .count()
            .filter(f"count > {max_group_size}")
            .select("key")
        )
        if stride is None or hot_keys.isEmpty():
            return union_all([*groups, earliest])
        hot_keys = broadcast_if_small(hot_keys)
        groups.append(join_lookup(earliest, hot_keys, ["key"], "left_anti"))
        fragments = _split_by_lead(
            join_lookup(earliest, hot_keys, ["key"], "left_semi"), window, stride
        )


def _split_by_lead(fragments: DataFrame, window: int, stride: int) -> DataFrame:
    """Split fragments at leads that are multiples of ``stride``, and rekey each part by the bytes all its windows share."""
    with_last_lead = fragments.selectExpr(
        "*", f"lead - (length(bytes) - {window}) AS last_lead"
    )
    parts = with_last_lead.selectExpr(
        "*",
        f"explode(sequence(last_lead - last_lead % {stride}, lead, {stride})) AS lowest",
    )
    parts = parts.selectExpr(
        "*",
        f"least(lead, lowest + {stride} - 1) AS top",
        "greatest(last_lead, lowest) AS bottom",
    )
    return parts.selectExpr(
        f"xxhash64(key, lowest, substring(bytes, lead - lowest + 1, {window - stride + 1})) AS key",
        "top AS lead",
        f"substring(bytes, lead - top + 1, top - bottom + {window}) AS bytes",
        "row",
        "start + lead - top AS start",
    )


def _find_first_occurrences(window: int, folder: str, block: pa.RecordBatch) -> Columns:
    """Return the runs of start offsets whose windows have no earlier occurrence."""
    group_sizes = np.diff(run_offsets(block["key"].to_numpy()))
    is_singleton = np.repeat(group_sizes == 1, group_sizes)
    singletons = block.filter(is_singleton)
    row, start = columns_to_numpy(singletons, "row", "start")
    runs = [
        (row, start, start + np.diff(to_bytes(singletons["bytes"])[1]) - window + 1)
    ]
    if not is_singleton.all():
        runs.append(
            _find_first_occurrences_in_index(
                block.filter(~is_singleton), window, folder
            )
        )
    return [np.concatenate(column) for column in zip(*runs)]


def _find_first_occurrences_in_index(
    fragments: pa.RecordBatch, window: int, folder: str
) -> Columns:
    # Sort by corpus position so that, among equal suffixes, the smallest offset is the earliest occurrence.
    fragments = fragments.sort_by([("row", "ascending"), ("start", "ascending")])
    data, offsets = to_bytes(fragments["bytes"])
    duplicate_starts = _find_duplicate_windows(
        data, offsets, fragments["lead"].to_numpy(), window, folder
    )
    is_first = np.zeros(len(data), bool)
    is_first[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    is_first[duplicate_starts] = False
    run_start, run_end = (
        np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    )
    fragment_index = np.searchsorted(offsets, run_start, "right") - 1
    row, start = columns_to_numpy(fragments, "row", "start")
    shift = (start - offsets[:-1])[fragment_index]
    return [row[fragment_index], run_start + shift, run_end + shift]


def _find_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, lead: np.ndarray, window: int, folder: str
) -> np.ndarray:
    """Return the start positions of windows that also occur earlier in the fragments delimited by ``offsets``."""
    starts, lengths = find_candidate_spans(data, offsets, lead, window)
    if not len(starts):
        return starts
    index = index_strings(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths), folder
    )
    earliest = np.minimum.reduceat(
        index.suffixes, np.flatnonzero(index.common < window)
    )
    return np.delete(concat_ranges(starts, lengths), earliest)


def _compute_duplicate_spans(window: int, batch: pa.RecordBatch) -> Columns:
    """Return the merged byte spans covered by candidate windows that are not first occurrences."""
    text_index, start, _, n_windows = _unpack_candidates(batch)
    candidate_start = (text_index << _POSITION_BITS) + start
    candidate_end = candidate_start + n_windows
    first_runs, first_offsets = from_lists(batch["firsts"])
    first_start, first_end = (
        parent_indices(first_offsets) << _POSITION_BITS
    ) + np.array(columns_to_numpy(first_runs, "start", "end"))
    # First-occurrence runs lie inside candidate fragments, so duplicate runs start where they end and vice versa.
    start = np.sort(np.concatenate((candidate_start, first_end)))
    end = np.sort(np.concatenate((candidate_end, first_start)))
    start, end = start[start < end], end[start < end] + window - 1
    span_offsets = run_offsets(lengths_to_offsets(start[1:] > end[:-1])[: len(start)])
    text_index, start = np.divmod(start[span_offsets[:-1]], 1 << _POSITION_BITS)
    merged = to_struct_array(
        start=start, end=end[span_offsets[1:] - 1] % (1 << _POSITION_BITS)
    )
    text_offsets = run_offsets(text_index)
    return [
        batch["row"].take(text_index[text_offsets[:-1]]),
        to_lists(merged, text_offsets),
    ]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.ListArray) -> list[bytes]:
    return [b"".join(segments) for segments in _split_around_spans(texts, spans)]


def _remove_spans_as_text(texts: pa.Array, spans: pa.ListArray) -> list[str]:
    return [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _split_around_spans(texts, spans)
    ]


def _split_around_spans(texts: pa.Array, spans: pa.ListArray) -> list[list[bytes]]:
    """Return each text's byte segments before, between and after its spans."""
    segments = []
    for text, text_spans in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        boundaries = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(text),
        ]
        segments.append(
            [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
        )
    return segments

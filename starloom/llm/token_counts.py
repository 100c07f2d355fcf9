"""Exact token counts, with very large documents distributed across tasks.

A large text is split into overlapping chunks that are encoded independently, with offsets. Tokens near
a chunk boundary may be wrong, so adjacent chunks are spliced at a shared word start well inside the overlap.

The splice is exact. A tokenizer finds words from left to right with limited lookahead and encodes each
word independently. The left chunk is correct until shortly before its end, so its word start is a true
word boundary. The right chunk also starts a word there, so from that point its tokens match those of
the full text. If an overlap has no shared word start, such as inside a very long word, the text is
retried with wider overlaps, eventually as a single chunk.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import (
    assign_row_keys,
    select_keyed_texts,
    checkpoint_and_free_shuffle,
)
from starloom.llm.tasks import Columns, map_slices, apply_text_udf
from starloom.llm.tokenizing import load_tokenizer
from starloom.operators.frames import union_all
from starloom.operators.staging import shuffle_partitions

_GROWTH_FACTOR = 8
_LOOKAHEAD_CHARS = 4
_CHUNKS_SCHEMA = "row long, chunk int, is_last boolean, text string"
_ENCODED_SCHEMA = "row long, chunk int, is_last boolean, n_tokens long, head map<int, int>, tail map<int, int>"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens``.

    Counts match those from encoding each text whole, regardless of chunk size. Null and empty texts
    have zero tokens. Duplicate rows and rows with null ids are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    with_sizes = documents.selectExpr(
        "doc_id", "text", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    token_count = apply_text_udf(
        lambda texts: np.diff(load_tokenizer(tokenizer_path).encode(texts)[1]), "long"
    )
    results = [
        with_sizes.filter(f"n_bytes <= {chunk_chars}").select(
            "doc_id", "n_bytes", token_count.alias("n_tokens")
        )
    ]

    pending = assign_row_keys(with_sizes.filter(f"n_bytes > {chunk_chars}"))
    while True:
        counts = checkpoint_and_free_shuffle(
            _count_tokens_in_chunks(
                select_keyed_texts(pending), tokenizer_path, chunk_chars, overlap_chars
            )
        )
        aligned = pending.join(counts.filter("aligned"), "row")
        results.append(aligned.select("record.doc_id", "record.n_bytes", "n_tokens"))
        unaligned = counts.filter("NOT aligned")
        if unaligned.isEmpty():
            return union_all(results)
        pending = pending.join(unaligned, "row", "left_semi")
        overlap_chars *= _GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)


def _count_tokens_in_chunks(
    texts: DataFrame, tokenizer_path: str, stride: int, overlap: int
) -> DataFrame:
    """Compute ``n_tokens`` for each text. The count is valid only if all its chunks were ``aligned``."""
    chunks = map_slices(
        texts, partial(_split_into_chunks, stride, overlap), _CHUNKS_SCHEMA
    )
    # Encoding is expensive per byte, so set an explicit partition count to stop AQE from coalescing by size.
    chunks = chunks.repartition(shuffle_partitions(texts.sparkSession), "row", "chunk")
    encoded = map_slices(
        chunks,
        partial(_encode_chunks, tokenizer_path, stride, overlap),
        _ENCODED_SCHEMA,
    )
    # Boundary i (the seam column) lies between the tail of chunk i and the head of chunk i + 1.
    chunk_edges = encoded.selectExpr(
        "row",
        "stack(2, chunk, n_tokens, is_last, tail, NULL, chunk - 1, 0L, chunk = 0, NULL, head)"
        " AS (seam, n_tokens, is_outer, tail, head)",
    )
    boundaries = chunk_edges.groupBy("row", "seam").agg(
        F.expr("sum(n_tokens) AS n_tokens"),
        F.expr("any(is_outer) AS is_outer"),
        F.expr("any_value(tail, true) AS tail"),
        F.expr("any_value(head, true) AS head"),
    )
    spliced = boundaries.selectExpr(
        "row",
        "array_min(array_intersect(map_keys(tail), map_keys(head))) AS at",
        "n_tokens - if(is_outer, 0, tail[at] + head[at]) AS own_tokens",
    )
    return spliced.groupBy("row").agg(
        F.expr("sum(own_tokens) AS n_tokens"),
        F.expr("every(own_tokens IS NOT NULL) AS aligned"),
    )


def _split_into_chunks(stride: int, overlap: int, batch: pa.RecordBatch) -> Columns:
    chunks = [
        (
            row,
            start // stride,
            start + stride + overlap >= len(text),
            text[start : start + stride + overlap],
        )
        for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist())
        for start in range(0, max(len(text) - overlap, 1), stride)
    ]
    return list(zip(*chunks))


def _encode_chunks(
    tokenizer_path: str, stride: int, overlap: int, batch: pa.RecordBatch
) -> Columns:
    """Encode chunks and map each stable word start in an overlap to the number of tokens a splice there discards."""
    tokenizer = load_tokenizer(tokenizer_path)
    margin = tokenizer.longest_special + _LOOKAHEAD_CHARS
    counts, heads, tails = [], [], []
    for text in batch["text"].to_pylist():
        words = tokenizer.word_starts(text)
        # A chunk boundary can split a special token, which also corrupts the adjacent word.
        stable = np.flatnonzero(
            (words.positions >= margin) & (words.positions <= len(text) - margin)
        )[1:-1]
        positions = words.positions[stable]
        tokens_before = words.tokens_before[stable]
        in_head = positions < overlap
        in_tail = positions >= stride
        counts.append(words.n_tokens)
        heads.append(
            dict(zip(positions[in_head].tolist(), tokens_before[in_head].tolist()))
        )
        tails.append(
            dict(
                zip(
                    (positions[in_tail] - stride).tolist(),
                    (words.n_tokens - tokens_before[in_tail]).tolist(),
                )
            )
        )
    return [batch["row"], batch["chunk"], batch["is_last"], counts, heads, tails]

"""Best-fit packing of tokenised documents into training sequences of a fixed capacity.

Packing is global, not per partition: a single plan is built from the histogram of all chunk lengths
(see ``bin_plan``), and each chunk is assigned a slot by its rank among chunks of the same length.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from starloom.llm.bin_plan import Placement, plan_bins
from starloom.llm.tables import temporary
from starloom.llm.tasks import Columns, map_slices
from starloom.llm.text import from_bytes
from starloom.llm.tokenizing import TOKEN_ID, load_tokenizer
from starloom.operators.lookups import MAX_BROADCAST_ROWS
from starloom.operators.ordering import number_rows

# Encoding uses many times a text's size in memory, in addition to the tokenizer loaded on the worker.
_ENCODED_BYTES = 1 << 20


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and split only those longer than ``capacity``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the
    document), ``length`` and ``ids`` as little-endian unsigned 32-bit integers. Every chunk after a
    document's first is full, regardless of document length. Null and empty texts produce only ``end_id``,
    null document ids are preserved, and duplicate rows are chunked independently. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        texts,
        partial(_chunk_batch, tokenizer_path, capacity, end_id),
        schema,
        _ENCODED_BYTES,
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Chunks of equal length are ordered by ``doc_id`` and ``piece``, so the result is deterministic.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved.
    Empty input returns no rows.
    """
    records = chunks.drop("sequence_id", "offset").selectExpr(
        "length", "doc_id", "piece", "struct(*) AS record"
    )
    with temporary(records) as stored:
        invalid_length = f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
        histogram = dict(
            stored.groupBy(F.expr(f"if({invalid_length}, 0, length)")).count().collect()
        )
        if 0 in histogram:
            raise ValueError(
                f"{histogram[0]} pieces are not 1 to {capacity} tokens long"
            )
        numbered = number_rows(
            stored, ["length", "doc_id", "piece"], "number", after=-1
        )

    lengths = sorted(histogram)
    rank_offsets = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    placements = [
        placement._replace(
            first_item=rank_offsets[placement.length] + placement.first_item
        )._asdict()
        for placement in plan_bins(histogram, capacity)
    ]
    plan_schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, plan_schema)
    )
    joined = numbered.join(
        F.broadcast(plan) if len(placements) <= MAX_BROADCAST_ROWS else plan, "length"
    )
    return joined.filter("number - first_item BETWEEN 0 AND n_items - 1").selectExpr(
        "record.*",
        "first_bin + (number - first_item) DIV per_bin AS sequence_id",
        "first_offset + (number - first_item) % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and its chunk ``lengths``."""
    sorted_chunks = F.expr(
        "array_sort(collect_list(struct(offset, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)) AS ids",
            "pieces.length AS lengths",
        )
    )


def _chunk_batch(
    tokenizer_path: str, capacity: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = load_tokenizer(tokenizer_path).encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    n_full, first_length = np.divmod(np.diff(offsets), capacity)
    first_length += 1
    doc_indices = parent_indices(lengths_to_offsets(n_full + 1))
    chunk_indices = concat_ranges(0, n_full + 1)
    length = np.where(chunk_indices > 0, capacity, first_length[doc_indices])
    start = first_length[doc_indices] + chunk_indices * capacity - length
    chunk_tokens = from_bytes(ids, lengths_to_offsets(length) * TOKEN_ID.itemsize)
    return [
        batch["doc_id"].take(doc_indices),
        chunk_indices,
        start,
        length,
        chunk_tokens,
    ]

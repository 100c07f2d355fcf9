"""Executor-side steps of functional dependency discovery, operating on blocks of integer hash codes.

A block is an array of shape (columns, rows), with columns in descending order of cardinality. Each
column is paired, as the leading column ``a``, with every later column ``b``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]
FrequentValues = Sequence[Sequence[int]]

PACKED_BUCKETS_SCHEMA = "a long, bucket long, rows long, codes binary"
PAIRS_SCHEMA = "a long, b long, a_value long, b_value long, rows long"
GAINS_SCHEMA = "a long, b long, value long, bucket long, gain long, unanimous long"


def pack_by_bucket(
    batches: Batches, frequent: FrequentValues, num_buckets: int, block_rows: int
) -> Batches:
    """Bucket rows by each leading column's value and compress each bucket, skipping frequent leading values."""
    for block in _iter_blocks(batches, block_rows):
        for a in range(len(block) - 1):
            indices = np.flatnonzero(~np.isin(block[a], frequent[a]))
            if len(indices):
                row_buckets = block[a, indices] % num_buckets
                bucket_ids, sizes = np.unique(row_buckets, return_counts=True)
                chunks = np.split(
                    block[a:].take(indices[row_buckets.argsort(stable=True)], 1),
                    sizes.cumsum()[:-1],
                    1,
                )
                packed = pa.array(
                    [
                        pa.compress(chunk.tobytes(), "zstd", asbytes=True)
                        for chunk in chunks
                    ]
                )
                yield _build_record_batch(
                    len(bucket_ids), a=a, bucket=bucket_ids, rows=sizes
                ).append_column("codes", packed)


def frequent_pairs(
    batches: Batches, frequent: FrequentValues, block_rows: int
) -> Batches:
    """Yield partial counts of the pairs with a frequent leading value, which ``pack_by_bucket`` skips."""
    for block in _iter_blocks(batches, block_rows):
        for a in range(len(block) - 1):
            frequent_block = block[a:].compress(np.isin(block[a], frequent[a]), 1)
            (a_values, a_indices), *other_columns = map(_numbered, frequent_block)
            for b, (b_values, b_indices) in enumerate(other_columns, a + 1):
                left, right, counts = _count_cooccurrences(a_indices, b_indices)
                yield _build_record_batch(
                    len(counts),
                    a=a,
                    b=b,
                    a_value=a_values[left],
                    b_value=b_values[right],
                    rows=counts,
                )


def compute_bucket_gains(group: pa.Table, width: int) -> pa.Table:
    """Compute each value's gain within one bucket: its highest co-occurrence count minus one.

    All rows of a leading value are in the same bucket, so the leading column's gains are summed here.
    For the other columns, each value with a positive gain is emitted separately.
    """
    a = group["a"][0].as_py()
    bucket = group["bucket"][0].as_py()
    chunks = [
        np.frombuffer(
            pa.decompress(codes, 8 * num_rows * (width - a), "zstd"), np.int64
        ).reshape(-1, num_rows)
        for codes, num_rows in zip(
            group["codes"].to_pylist(), group["rows"].to_pylist(), strict=True
        )
    ]
    (_, a_indices), *other_columns = map(_numbered, np.hstack(chunks))
    a_counts, results = np.bincount(a_indices), []
    for b, (b_values, b_indices) in enumerate(other_columns, a + 1):
        left, right, counts = _count_cooccurrences(a_indices, b_indices)
        a_gain = np.zeros_like(a_counts)
        b_gain = np.zeros_like(b_values)
        np.maximum.at(a_gain, left, counts - 1)
        np.maximum.at(b_gain, right, counts - 1)
        num_consistent = np.count_nonzero((a_gain > 0) & (a_gain + 1 == a_counts))
        results.append(
            _build_record_batch(
                1,
                a=a,
                b=b,
                value=None,
                bucket=bucket,
                gain=a_gain.sum(),
                unanimous=num_consistent,
            )
        )
        values = b_values[b_gain > 0]
        gain = b_gain[b_gain > 0]
        results.append(
            _build_record_batch(
                len(gain),
                a=b,
                b=a,
                value=values,
                bucket=None,
                gain=gain,
                unanimous=None,
            )
        )
    return pa.Table.from_batches(results).combine_chunks()


def _iter_blocks(batches: Batches, block_rows: int) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_rows += len(batch)
        if num_rows >= block_rows:
            block, buffer, num_rows = np.hstack(buffer), [], 0
            yield block
    if num_rows:
        yield np.hstack(buffer)


def _numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``codes``, returning the distinct codes and each row's index into them."""
    encoded = pa.array(codes).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _count_cooccurrences(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left index, right index and row count of each distinct index pair."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_record_batch(
    size: int, **columns: np.ndarray | int | None
) -> pa.RecordBatch:
    arrays = [
        (
            pa.nulls(size, pa.int64())
            if column is None
            else pa.array(np.full(size, column, np.int64))
        )
        for column in columns.values()
    ]
    return pa.record_batch(arrays, list(columns))

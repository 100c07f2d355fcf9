"""Grouping, searching and hashing of NumPy arrays inside a task.

Variable-length lists are stored as flat values plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_bucket(values: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Hash integers uniformly into ``n_buckets`` buckets; equal values share a bucket."""
    return (splitmix64(values) >> np.uint64(1)).view(np.int64) % n_buckets


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return combined


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Argsort integer keys. Small non-negative keys are bit-packed with their index, which sorts much faster."""
    index_bits = len(keys).bit_length()
    if len(keys) and keys.min() >= 0 and int(keys.max()).bit_length() + index_bits < 64:
        return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
            (1 << index_bits) - 1
        )
    return np.argsort(keys)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that map each input key to them."""
    order = sort_order(keys)
    sorted_keys = keys[order]
    offsets = run_offsets(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = parent_indices(offsets)
    return sorted_keys[offsets[:-1]], inverse


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, followed by the per-key sums of each value array."""
    order = sort_order(keys)
    sorted_keys = keys[order]
    offsets = run_offsets(sorted_keys)
    return sorted_keys[offsets[:-1]], *(
        list_sums(values[order], offsets) for values in value_arrays
    )


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: all occurrences of duplicated keys, and all but the first of each."""
    order = sort_order(keys)
    offsets = run_offsets(keys[order])
    first_indices = np.minimum.reduceat(order, offsets[:-1])
    is_duplicated, is_later_occurrence = np.ones((2, len(keys)), bool)
    is_duplicated[first_indices[np.diff(offsets) == 1]] = is_later_occurrence[
        first_indices
    ] = False
    return is_duplicated, is_later_occurrence


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or -1 if it is not found."""
    indices = np.full(len(keys), -1)
    if len(sorted_values):
        order = sort_order(keys)
        sorted_keys = keys[order]
        candidates = np.minimum(
            np.searchsorted(sorted_values, sorted_keys), len(sorted_values) - 1
        )
        indices[order] = np.where(
            sorted_values[candidates] == sorted_keys, candidates, -1
        )
    return indices


def take_or_default(
    values: np.ndarray, indices: np.ndarray, default: float
) -> np.ndarray:
    """Return ``values[indices]``, with ``default`` where the index is -1."""
    return np.append(values, default)[indices]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flat value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(
        len(offsets) - 1, values.dtype if values.dtype.itemsize == 8 else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def split_by_weight(weights: np.ndarray, target_weight: float) -> Iterator[slice]:
    """Split a sequence into slices of about ``target_weight``. A slice's last item may push it over the target."""
    boundaries = run_offsets(lengths_to_offsets(weights)[:-1] // target_weight).tolist()
    return map(slice, boundaries, boundaries[1:])


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

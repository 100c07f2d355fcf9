"""Split texts into short overlapping fragments so that identical windows can be co-located.

A *window* is a fixed-length byte string. Its *anchor* is the shorter substring with the minimum
hash, taking the leftmost on ties (a minimizer; Roberts et al., 2004). Identical windows therefore
have identical anchors at the same offset from their start, called the *lead*. Consecutive windows
usually share an anchor, and those that do form a *fragment*.
"""

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    duplicate_masks,
    run_offsets,
    sorted_unique,
)

# Positions within a chunk fit in the low 16 bits of a sort key whose high bits hold the anchor's hash.
_CHUNK_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Per-fragment arrays: text index, first window's start and lead, window count and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchor_bytes(window_size: int) -> int:
    """Return the anchor length, about a third of a window: long enough to be rare, short enough for many windows to share."""
    if not 8 <= window_size <= 4096:
        raise ValueError("a window must have 8 to 4096 bytes")
    return 8 * min(max(window_size // 24, 1), 4)


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Fragments:
    """Split the texts delimited by ``offsets`` into fragments. Every window belongs to exactly one fragment."""
    if len(data) < window_size:
        return Fragments(*np.empty((5, 0), np.int64))
    change_points, anchors = _anchor_changes(data, window_size)
    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = sorted_unique(np.concatenate((change_points, offsets, stops)))
    text_index = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[text_index]
    text_index = text_index[in_bounds]
    start = boundaries[:-1][in_bounds]
    n_windows = np.diff(boundaries)[in_bounds]
    anchor = anchors[np.searchsorted(change_points, start, "right") - 1]
    return Fragments(
        text_index,
        start - offsets[text_index],
        anchor - start,
        n_windows,
        anchor_hashes(data, anchor, window_size),
    )


def anchor_hashes(
    data: np.ndarray, positions: np.ndarray, window_size: int
) -> np.ndarray:
    return _hash_bytes(data, positions, anchor_bytes(window_size))


def find_candidate_spans(
    data: np.ndarray, offsets: np.ndarray, lead: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of spans that may share a window, within the fragments delimited by ``offsets``.

    Windows are grouped into bands of a few consecutive leads, and all windows in a band contain the
    same *core* substring. Identical windows have the same band and core, so leading and trailing bands
    with a unique core are trimmed from each fragment, and fragments with no remaining bands are dropped.
    """
    core_bytes = (window_size - 1) // 8 * 8
    leads_per_band = window_size - core_bytes + 1
    first_band = (lead - (np.diff(offsets) - window_size)) // leads_per_band
    n_bands = lead // leads_per_band - first_band + 1
    fragment = parent_indices(lengths_to_offsets(n_bands))
    band = concat_ranges(first_band, n_bands)
    core = (offsets[:-1] + lead)[fragment] - band * leads_per_band
    is_duplicate, _ = duplicate_masks(_hash_bytes(data, core, core_bytes) ^ band)

    fragment = fragment[is_duplicate]
    core = core[is_duplicate]
    runs = run_offsets(fragment)
    fragment = fragment[runs[:-1]]
    last_core = core[runs[:-1]]
    first_core = core[runs[1:] - 1]
    start = np.maximum(first_core + core_bytes - window_size, offsets[fragment])
    return start, np.minimum(last_core + window_size, offsets[fragment + 1]) - start


def _hash_bytes(data: np.ndarray, positions: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash the ``n_bytes`` bytes starting at each position. ``n_bytes`` must be a multiple of eight."""
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, n_bytes, 8):
        hashes = splitmix64(hashes ^ _sliding_uint64(data)[positions + offset])
    return hashes.view(np.int64)


def _anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts at which the anchor position changes, and the new anchor positions."""
    n_candidates = window_size - anchor_bytes(window_size) + 1
    n_windows = len(data) - window_size + 1
    step = _CHUNK_SIZE - n_candidates
    positions = np.arange(_CHUNK_SIZE, dtype=np.uint32)
    change_points, anchors = [], []
    for chunk_start in range(0, n_windows, step):
        candidates = _sliding_uint64(data)[
            chunk_start : min(chunk_start + step, n_windows) + n_candidates - 1
        ]
        min_keys = (candidates * _HASH_MULTIPLIER >> np.uint64(48)).astype(
            np.uint32
        ) << 16 | positions[: len(candidates)]
        covered = 1
        while covered < n_candidates:
            shift = min(covered, n_candidates - covered)
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
            covered += shift
        starts = run_offsets(min_keys)[:-1]
        change_points.append(chunk_start + starts)
        anchors.append(chunk_start + min_keys[starts].astype(np.int64) % _CHUNK_SIZE)
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    run_starts = run_offsets(anchors)[:-1]
    return change_points[run_starts], anchors[run_starts]


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

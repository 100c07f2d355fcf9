"""Build the Burrows-Wheeler transform (BWT), suffix array and LCP array of a string collection.

They are built column by column, from right to left (Bauer, Cox and Rosone, 2013; with longest common
prefixes (LCP) as in Cox, Garofalo, Rosone and Sciortino, 2016). Each iteration prepends one symbol to
every string and merges the new suffixes into the existing ones. Suffixes are never compared: a new
suffix's position comes from a rank query on the partial BWT, and its LCP with a neighbour from a
range minimum query on the partial LCP array. Both arrays are stored in a file that each iteration
scans sequentially, one page at a time, and replaces with a longer one.

Strings are left-aligned, so a short string becomes active late and its suffixes are not read and
rewritten in the iterations that only longer strings need.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem

from starloom.llm.arrays import lengths_to_offsets, sort_order

PAGE_ENTRIES = 1 << 17

# The BWT symbol preceding a whole string. Strings end in distinct sentinels that sort below all bytes.
_START = 0

_Page = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SuffixIndex:
    """All non-empty suffixes in sorted order, with ties broken by string index.

    ``suffixes`` holds each suffix's start offset in the data, and ``common`` the length of its longest
    common prefix with the previous suffix. Prefixes never extend past the end of a string.
    """

    suffixes: np.ndarray
    common: np.ndarray


def index_strings(
    data: np.ndarray,
    offsets: np.ndarray,
    temp_dir: str,
    page_entries: int = PAGE_ENTRIES,
) -> SuffixIndex:
    """Index the non-empty byte strings delimited by ``offsets``, using a new subdirectory of ``temp_dir``.

    The cost is quadratic in each string's length, so keep strings short.
    """
    n_strings = len(offsets) - 1
    lengths = np.diff(offsets)
    ranks = np.cumsum(np.bincount(data, minlength=256) > 0)
    dtype = np.min_scalar_type(max(ranks[-1], lengths.max() + 1))
    symbols = ranks.astype(dtype)[data]

    # For each active string, track the start offset and sorted position of its latest suffix.
    cursors = offsets[1:][lengths == lengths.max()]
    positions = np.arange(len(cursors))
    symbol_counts = np.zeros(ranks[-1] + 1, np.int64)
    with closing(_SequentialPageFile(temp_dir, dtype, page_entries)) as page_file:
        preceding_symbols = symbols[cursors - 1]
        page_file.replace([(preceding_symbols, np.zeros(len(cursors), dtype))])
        for column in reversed(range(lengths.max())):
            active_strings = np.flatnonzero(lengths >= column)
            new_sentinels = np.flatnonzero(lengths[active_strings] == column)
            symbol_counts += np.bincount(
                preceding_symbols, minlength=len(symbol_counts)
            )
            positions, lcp_positions, lcp_values = _extend_suffixes(
                page_file.pages(),
                positions,
                len(active_strings) + lengths_to_offsets(symbol_counts)[:-1],
            )
            order = np.argsort(preceding_symbols, kind="stable")
            cursors = np.concatenate(
                (offsets[active_strings[new_sentinels] + 1], cursors[order] - 1)
            )
            positions = np.concatenate((new_sentinels, positions[order]))
            preceding_symbols = (
                symbols[cursors - 1] if column else np.full(n_strings, _START, dtype)
            )
            page_file.replace(
                _insert(
                    page_file.pages(),
                    positions,
                    preceding_symbols,
                    lcp_positions,
                    lcp_values,
                )
            )
        bwt, lcp = map(np.concatenate, zip(*page_file.pages()))
    return SuffixIndex(_suffix_array(bwt, offsets)[n_strings:], lcp[n_strings:])


def _extend_suffixes(
    pages: Iterable[_Page], latest_positions: np.ndarray, next_position: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the new positions of the suffixes at sorted ``latest_positions`` after prepending their BWT symbol.

    Also returns the sorted positions whose LCP may change (the new suffixes and their successors) and
    their LCP values. ``next_position`` initially holds the start of each symbol's bucket.
    """
    new_positions = []
    lcp_positions = []
    lcp_values = []
    first_symbols = []
    running_min_lcp = np.full(len(next_position), -1)
    start = 0
    for bwt, lcp in pages:
        by_symbol = np.argsort(bwt, kind="stable")
        alphabet = np.arange(len(next_position)).astype(bwt.dtype)
        bounds = np.append(np.searchsorted(bwt, alphabet, sorter=by_symbol), len(bwt))
        present_symbols = np.flatnonzero(np.diff(bounds)[1:]) + 1
        is_latest = np.zeros(len(bwt), bool)
        is_latest[
            latest_positions[
                slice(*np.searchsorted(latest_positions, [start, start + len(bwt)]))
            ]
            - start
        ] = True

        is_affected = is_latest.take(by_symbol)
        is_affected[1:] |= is_affected[:-1]
        is_affected[bounds[present_symbols]] = True
        ranks = np.flatnonzero(is_affected)
        ranks = ranks[sort_order(by_symbol[ranks])]
        source = by_symbol[ranks]
        symbol = bwt[source]
        is_first = ranks == bounds[symbol]
        # For adjacent suffixes with the same first symbol, the LCP is 1 + the range minimum between their tails.
        min_lcp = _range_minima(
            lcp, np.where(is_first, 0, by_symbol[ranks - 1] + 1), source + 1
        )
        lcp_values.append(
            1
            + np.where(is_first, np.minimum(min_lcp, running_min_lcp[symbol]), min_lcp)
        )
        lcp_positions.append(next_position[symbol] + ranks - bounds[symbol])
        new_positions.append(lcp_positions[-1][is_latest[source]])
        first_symbols.append(symbol)

        after_last_occurrence = by_symbol[bounds[present_symbols + 1] - 1] + 1
        running_min_lcp = np.minimum(running_min_lcp, lcp.min())
        running_min_lcp[present_symbols] = _range_minima(
            lcp, after_last_occurrence, np.full(len(present_symbols), len(lcp))
        )
        next_position = next_position + np.diff(bounds)
        start += len(bwt)
    # Suffixes with the same first symbol keep the relative order of their tails.
    order = np.argsort(np.concatenate(first_symbols), kind="stable")
    return (
        np.concatenate(new_positions),
        np.concatenate(lcp_positions)[order],
        np.concatenate(lcp_values)[order],
    )


def _insert(
    pages: Iterable[_Page],
    places: np.ndarray,
    symbols: np.ndarray,
    changed: np.ndarray,
    prefixes: np.ndarray,
) -> Iterator[_Page]:
    """Yield pages with ``symbols`` inserted at the sorted ``places`` and the LCPs at ``changed`` set to ``prefixes``."""
    n_existing_before = places - np.arange(len(places))
    n_read = n_inserted = 0
    for bwt, lcp in pages:
        start = n_read + n_inserted
        n_read += len(bwt)
        inserts = slice(
            n_inserted,
            n_inserted := int(np.searchsorted(n_existing_before, n_read, "right")),
        )
        is_existing = np.ones(n_read + n_inserted - start, bool)
        is_existing[places[inserts] - start] = False
        new_bwt, new_lcp = np.zeros((2, len(is_existing)), bwt.dtype)
        new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
        new_bwt[places[inserts] - start] = symbols[inserts]
        updates = slice(*np.searchsorted(changed, [start, n_read + n_inserted]))
        new_lcp[changed[updates] - start] = prefixes[updates]
        yield new_bwt, new_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``, given sorted ``ends``.

    An empty range at the end of the array gives the dtype's maximum.
    """
    # With descending ends, reduceat only processes a single element between consecutive ranges.
    padded = np.append(values, values.dtype.type(np.iinfo(values.dtype).max))
    minima = np.minimum.reduceat(
        padded, np.column_stack((starts[::-1], ends[::-1])).ravel()
    )[::2]
    return minima[::-1].astype(np.int64)


def _suffix_array(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover the suffix array by traversing every string backwards with the BWT's LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    suffixes = np.empty(len(bwt), np.int64)
    positions = np.arange(len(offsets) - 1)
    cursors = offsets[1:]
    while len(positions):
        suffixes[positions] = cursors
        is_active = bwt[positions] != _START
        positions = lf_mapping[positions[is_active]]
        cursors = cursors[is_active] - 1
    return suffixes


class _SequentialPageFile:
    """Paged file storage for the BWT and LCP arrays, using only sequential I/O."""

    def __init__(self, parent: str, dtype: np.dtype, page_entries: int):
        self._files, self._folder = FileSystem.from_uri(
            f"{parent}/tape-{uuid.uuid4().hex}"
        )
        self._files.create_dir(self._folder)
        self._entry = dtype
        self._page_entries = page_entries
        self._page_sizes: list[int] = []
        self._generation = 0

    def pages(self) -> Iterator[_Page]:
        with self._files.open_input_stream(
            f"{self._folder}/{self._generation}"
        ) as file:
            for size in self._page_sizes:
                page = np.frombuffer(
                    file.read(2 * size * self._entry.itemsize), self._entry
                )
                yield page[:size], page[size:]

    def replace(self, pages: Iterable[_Page]) -> None:
        """Write ``pages`` to a replacement file. The input may stream from the current file."""
        sizes = []
        with self._files.open_output_stream(
            f"{self._folder}/{self._generation + 1}"
        ) as file:
            for page in map(np.stack, pages):
                for chunk in np.array_split(
                    page, -(-page.shape[1] // self._page_entries), axis=1
                ):
                    file.write(chunk.ravel())
                    sizes.append(chunk.shape[1])
        if self._generation:
            self._files.delete_file(f"{self._folder}/{self._generation}")
        self._generation += 1
        self._page_sizes = sizes

    def close(self) -> None:
        self._files.delete_dir(self._folder)

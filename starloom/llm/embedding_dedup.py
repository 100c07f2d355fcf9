"""Find near-duplicate vectors by cosine similarity, using a product-quantised inverted index (IVF-PQ).

Every vector is stored in one inverted list and probes its nearest lists. Lookup-table distances
prune nearly all members of a list; the rest are reranked by exact cosine in double precision.
Each code is stored with its quantisation error, so by the triangle inequality pruning causes no
false negatives. A link is missed only if neither vector probes the other's list.

A list's members and queries are both split into blocks, and each pair of blocks is a tile, so a
skewed list is spread across many tasks. A block holds a few average lists' worth of rows, so a vector
is replicated to about one tile per probe, regardless of table size. Vectors within half the threshold
angle of the same centroid form a clique and are linked regardless of their lists (see ``tiles``).
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import run_offsets, to_lists
from starloom.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    assign_components,
    group_exact_duplicates,
)
from starloom.llm.quantizer import Quantizer, fit_quantizer, unit_vectors
from starloom.llm.tables import assign_row_keys, checkpoint_and_free_shuffle
from starloom.llm.tasks import Columns, map_groups, map_slices, columns_to_numpy
from starloom.llm.text import to_bytes
from starloom.llm.tiles import assign_visits_to_tiles, compute_clique_counts
from starloom.operators.frames import union_all

# Tolerance for single-precision rounding in the lookup tables.
_DISTANCE_MARGIN = 5e-3
# Tolerance for double-precision rounding in cosine similarity.
_EPSILON = 1e-9
_MIN_SAMPLE_ROWS = 8192
_SAMPLE_ROWS_PER_LIST = 32
_LISTS_PER_BLOCK = 3
_MAX_BLOCK_VALUES = 1 << 22
_DISTANCES_PER_BATCH = 1 << 21
_PAIRS_PER_BATCH = 8192
_INDEX_SCHEMA = (
    "row long, copies long, lists array<int>, code binary, error float, centre int"
)
_IS_VALID_VECTOR = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"


def link_embeddings(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.999,
    sample_rows: int = 262_144,
    block_rows: int | None = None,
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``is_first`` for each input row. ``n_links``
    counts the other rows found with similarity of at least ``cosine``, ``component_id`` is the
    component's minimum id, and ``is_first`` flags exactly one row with that id per component. The index
    is fitted on at most ``sample_rows`` vectors and probes enough lists to reach the target ``recall``
    for pairs exactly at the threshold. All rows are both indexed and queried.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different dimensions never link, duplicate rows always do, and null ids sort last. Other
    columns are ignored, and empty input produces no rows.
    """
    records = assign_row_keys(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    vectors = records.selectExpr(
        "row", "bigint(record.vec_id) AS id", "record.embedding AS vector"
    )
    digest_expr = f"if({_IS_VALID_VECTOR}, array(xxhash64(vector), xxhash64(1, vector)), NULL) AS digest"
    members = group_exact_duplicates(vectors.selectExpr("row", "id", digest_expr))
    nodes = checkpoint_and_free_shuffle(
        vectors.filter(_IS_VALID_VECTOR)
        .join(members.filter("row = node"), "row")
        .select("row", "copies", "vector")
    )

    link_counts = [
        embeddings.sparkSession.range(0).selectExpr(
            "id AS node", "id AS n_links", "id AS root"
        )
    ]
    for dim, count in (
        nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
    ):
        same_dim_nodes = nodes.filter(f"size(vector) = {dim}")
        quantizer = fit_quantizer(
            _sample_vectors(same_dim_nodes, isqrt(count), sample_rows),
            isqrt(count),
            cosine,
            recall,
        )
        default_block_rows = min(
            _LISTS_PER_BLOCK * count // len(quantizer.centroids),
            -(-_MAX_BLOCK_VALUES // dim),
        )
        index_entries = checkpoint_and_free_shuffle(
            map_slices(
                same_dim_nodes,
                partial(_index_vectors, quantizer, cosine),
                _INDEX_SCHEMA,
            )
        )
        cliques = compute_clique_counts(index_entries)
        tile_assignments = _assign_tiles(
            index_entries, cliques, block_rows or default_block_rows
        ).join(same_dim_nodes.drop("copies"), "row")
        link_counts += [
            cliques,
            map_groups(
                tile_assignments,
                "tile",
                partial(_search_tiles, quantizer, cosine),
                LINK_COUNT_SCHEMA,
            ),
        ]
    components = assign_components(members, union_all(link_counts))
    return components.selectExpr(
        "id AS vec_id", "n_links", "first_id AS component_id", "is_first"
    )


def _sample_vectors(nodes: DataFrame, n_lists: int, max_rows: int) -> np.ndarray:
    n_rows = min(max(_SAMPLE_ROWS_PER_LIST * n_lists, _MIN_SAMPLE_ROWS), max_rows)
    sample = nodes.orderBy(F.xxhash64("row"), "row").limit(n_rows).select("vector")
    return _to_unit_vectors(sample.toArrow()["vector"].combine_chunks())


def _assign_tiles(
    index_entries: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate each index entry to every tile in which it is a list member or a query."""
    bucket_assignments = index_entries.selectExpr(
        "row", "posexplode(array_prepend(lists, lists[0])) AS (turn, bucket)"
    )
    bucket_assignments = bucket_assignments.selectExpr(
        "row", "bucket", "turn = 0 AS is_member", "1 AS weight"
    )
    tile_assignments = assign_visits_to_tiles(
        bucket_assignments, cliques, block_rows, two_sided=True
    )
    return tile_assignments.selectExpr(
        "tile", "bucket AS list", "is_member", "clique", "row"
    ).join(index_entries.drop("centre"), "row")


def _index_vectors(
    quantizer: Quantizer, cosine: float, nodes: pa.RecordBatch
) -> Columns:
    normalised = _to_unit_vectors(nodes["vector"])
    list_ids = quantizer.probe(normalised)
    codes, errors = quantizer.encode(normalised, list_ids[:, 0])
    probed_lists = to_lists(
        list_ids.ravel(), np.arange(len(list_ids) + 1) * list_ids.shape[1]
    )
    centroid_ids = quantizer.first_within(normalised, sqrt((1 + cosine) / 2) + _EPSILON)
    centroid_ids = pa.array(centroid_ids, mask=centroid_ids < 0)
    return [
        nodes["row"],
        nodes["copies"],
        probed_lists,
        list(map(bytes, codes)),
        errors.astype(np.float32),
        centroid_ids,
    ]


def _search_tiles(
    quantizer: Quantizer, cosine: float, seats: pa.RecordBatch
) -> Columns:
    row, clique, copies = columns_to_numpy(seats, "row", "clique", "copies")
    normalised = _to_unit_vectors(seats["vector"])
    list_ids = _to_matrix(seats["lists"])
    link_counter = LinkCounter(row, copies)
    for member, query in _find_candidate_pairs(
        quantizer, sqrt(2 - 2 * cosine), seats, normalised
    ):
        # Deduplicate pairs found in both directions, keeping the one whose query has the lower row key.
        should_count = (row[query] < row[member]) | (
            list_ids[member] != list_ids[query, :1]
        ).all(axis=1)
        should_count &= clique[member] != clique[query]
        member = member[should_count]
        query = query[should_count]
        is_linked = (
            np.einsum("ij,ij->i", normalised[member], normalised[query]) >= cosine
        )
        link_counter.add(member[is_linked], query[is_linked])
    return link_counter.columns()


def _find_candidate_pairs(
    quantizer: Quantizer, radius: float, seats: pa.RecordBatch, normalised: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of each tile's (member, query) pairs that may be within ``radius``."""
    list_ids, is_member, error = columns_to_numpy(seats, "list", "is_member", "error")
    codes = to_bytes(seats["code"])[0].reshape(len(seats), -1)
    for tile in np.split(
        np.arange(len(seats)), run_offsets(seats["tile"].to_numpy())[1:-1]
    ):
        members = tile[is_member[tile]]
        for queries in _iter_chunks(
            tile[~is_member[tile]], 1 + _DISTANCES_PER_BATCH // len(tile)
        ):
            distances = quantizer.distances(
                codes[members], normalised[queries], list_ids[tile[0]]
            )
            for pairs in _iter_chunks(
                np.argwhere(
                    distances <= radius + error[members, None] + _DISTANCE_MARGIN
                ),
                _PAIRS_PER_BATCH,
            ):
                yield members[pairs[:, 0]], queries[pairs[:, 1]]


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return unit_vectors(_to_matrix(vectors))

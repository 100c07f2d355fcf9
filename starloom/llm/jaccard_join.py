"""N-gram Jaccard self-join of a corpus, with Bayesian candidate pruning.

1. Texts with identical shingle sets are deduplicated into a single node.
2. Nodes whose MinHash signatures match in a band share an LSH bucket. Large buckets are split into
   blocks, and each pair of blocks forms a *tile*, which spreads the work across tasks without capping
   bucket size. Nodes close to their consensus form a clique and skip pairwise comparison (see ``tiles``).
3. Candidate pairs in each tile are filtered using signatures only. A pair is assigned to its first
   matching band, and is pruned as soon as its MinHash values make it too unlikely to reach the threshold.
4. Text is joined back only for nodes that still have a candidate, and the remaining pairs are verified exactly.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    split_by_weight,
    list_sums,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from starloom.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    assign_components,
    group_exact_duplicates,
)
from starloom.llm.minhash import Similarity
from starloom.llm.tables import (
    assign_row_keys,
    checkpoint_and_free_shuffle,
    temporary,
    with_texts,
)
from starloom.llm.tasks import Columns, map_groups, map_slices, columns_to_numpy
from starloom.llm.text import to_bytes
from starloom.llm.tiles import assign_visits_to_tiles, compute_clique_counts
from starloom.operators.lookups import prepare_join_side, join_lookup

BLOCK_NODES = 1024

_BLOCK_SHINGLES = 500_000
_SMALL_BLOCK_SHINGLES = _BLOCK_SHINGLES // 8
# Enough near-duplicates for a block's majority vote to match that of the whole group.
_CONSENSUS_NODES = 32
_PAIRS_PER_BATCH = 500_000
_SKETCH_SCHEMA = "row long, id long, digest binary, size long, signature binary"
_CENTRE_SCHEMA = "row long, copies long, centre binary"
_TILE_ENTRY_SCHEMA = "tile long, band int, side int, row long, clique long, copies long, size long, signature binary"


def jaccard_join(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each document.

    ``n_links`` is the number of other rows that match, and ``class_id`` is the minimum id in the
    connected component. Exactly one row per component, one with that id, is marked ``kept``.
    Words are compared exactly. Texts without words match nothing, duplicate rows match each other,
    and null ids sort last. Long texts are not truncated, and the threshold is inclusive. Other
    columns are ignored, and empty input returns no rows.
    """
    groups = _find_duplicate_groups(
        assign_row_keys(documents.select("doc_id", "text"), "doc_id", "text"),
        similarity,
        block_nodes,
    )
    return groups.selectExpr(
        "id AS doc_id", "first_id AS class_id", "n_links", "is_first AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of ``documents`` that ``jaccard_join`` marks as ``kept``, preserving all columns."""
    records = assign_row_keys(documents, "doc_id", "text")
    duplicates = _find_duplicate_groups(records, similarity, BLOCK_NODES).filter(
        "NOT is_first"
    )
    return records.join(
        prepare_join_side(duplicates.select("row")), "row", "left_anti"
    ).select("record.*")


def _find_duplicate_groups(
    records: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    texts = records.selectExpr(
        "row", "bigint(record.doc_id) AS id", "coalesce(record.text, '') AS text"
    )
    with ExitStack() as stack:
        sketches = stack.enter_context(
            temporary(
                map_slices(
                    texts, partial(_compute_sketches, similarity), _SKETCH_SCHEMA
                )
            )
        )
        members = group_exact_duplicates(sketches)
        nodes = sketches.filter("size > 0").join(
            members.filter("row = node").select("row", "copies"), "row"
        )
        bucket_entries = stack.enter_context(
            temporary(_assign_lsh_buckets(nodes, similarity.bands, block_nodes))
        )
        cliques = _find_cliques(bucket_entries, nodes, records, similarity)
        tile_entries = assign_visits_to_tiles(
            bucket_entries, cliques, _BLOCK_SHINGLES, light_weight=_SMALL_BLOCK_SHINGLES
        ).join(nodes, "row")
        tile_entries = tile_entries.select(
            "tile", "band", "side", "row", "clique", "copies", "size", "signature"
        )
        candidates = stack.enter_context(
            temporary(
                map_groups(
                    tile_entries,
                    "tile",
                    partial(_filter_candidates, similarity),
                    _TILE_ENTRY_SCHEMA,
                )
            )
        )
        verified = map_groups(
            with_texts(candidates, records),
            "tile",
            partial(_verify_candidates, similarity),
            LINK_COUNT_SCHEMA,
        )
        return assign_components(members, verified.union(cliques))


def _compute_sketches(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    shingle_sets = similarity.shingle_sets(batch["text"])
    digests = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
    return [
        batch["row"],
        batch["id"],
        digests,
        list(map(len, shingle_sets)),
        list(map(similarity.signature, shingle_sets)),
    ]


def _assign_lsh_buckets(nodes: DataFrame, bands: int, block_nodes: int) -> DataFrame:
    """Return one row per node and non-singleton LSH bucket, with the ``weight`` used to size blocks."""
    band_keys_sql = ", ".join(
        f"xxhash64({band}, substring(signature, {8 * band + 1}, 8))"
        for band in range(bands)
    )
    weight_sql = f"int(least(greatest(size, {_BLOCK_SHINGLES // block_nodes}), {_BLOCK_SHINGLES})) AS weight"
    banded = nodes.selectExpr(
        "row", weight_sql, f"posexplode(array({band_keys_sql})) AS (band, bucket)"
    )
    is_large_bucket = F.expr(f"sum(weight) > {_SMALL_BLOCK_SHINGLES} AS is_crowded")
    bucket_stats = banded.groupBy("bucket").agg(
        F.expr("count(*) AS n_nodes"), is_large_bucket
    )
    return join_lookup(banded, bucket_stats.filter("n_nodes > 1"), ["bucket"], "inner")


def _find_cliques(
    bucket_entries: DataFrame,
    nodes: DataFrame,
    records: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Find cliques in large buckets by comparing each node with the consensus of one block of its largest bucket.

    All blocks of a near-duplicate group produce the same consensus, so they form a single clique.
    """
    largest_bucket = F.expr("max_by(bucket, (n_nodes, bucket)) AS bucket")
    primary_buckets = checkpoint_and_free_shuffle(
        bucket_entries.filter("is_crowded").groupBy("row", "weight").agg(largest_bucket)
    )
    n_blocks_sql = f"ceil(greatest(count(*) / {_CONSENSUS_NODES}, sum(weight) / {_BLOCK_SHINGLES}))"
    block_counts = primary_buckets.groupBy("bucket").agg(
        F.expr(f"{n_blocks_sql} AS blocks")
    )
    assignments = join_lookup(primary_buckets, block_counts, ["bucket"], "inner").join(
        nodes.select("row", "copies"), "row"
    )
    assignments = checkpoint_and_free_shuffle(
        assignments.selectExpr(
            "row", "copies", "xxhash64(bucket, pmod(xxhash64(row), blocks)) AS block"
        )
    )
    return compute_clique_counts(
        map_groups(
            with_texts(assignments, records),
            "block",
            partial(_assign_centres, similarity),
            _CENTRE_SCHEMA,
        )
    )


def _assign_centres(similarity: Similarity, nodes: pa.RecordBatch) -> Columns:
    shingle_sets = similarity.shingle_sets(nodes["text"])
    centres = []
    for start, end in pairwise(run_offsets(nodes["block"].to_numpy())):
        consensus, is_close = similarity.consensus(shingle_sets[start:end])
        digest = xxhash.xxh3_128_digest(consensus)
        centres += [digest if close else None for close in is_close]
    return [nodes["row"], nodes["copies"], centres]


def _filter_candidates(similarity: Similarity, seats: pa.RecordBatch) -> Columns:
    seats = _sort_by_tile_and_side(seats)
    has_candidate = np.zeros(len(seats), bool)
    for left, right in _iter_candidate_pairs(similarity, seats):
        has_candidate[left] = has_candidate[right] = True
    return seats.filter(has_candidate).columns


def _verify_candidates(similarity: Similarity, seats: pa.RecordBatch) -> Columns:
    seats = _sort_by_tile_and_side(seats)
    tile_offsets = run_offsets(seats["tile"].to_numpy())
    shingle_sets = similarity.shingle_sets(seats["text"])
    link_counter = LinkCounter(*columns_to_numpy(seats, "row", "copies"))
    for left, right in _iter_candidate_pairs(similarity, seats):
        is_match = np.zeros(len(left), bool)
        pair_offsets = np.searchsorted(left, tile_offsets)
        for tile in np.flatnonzero(np.diff(pair_offsets)):
            start = tile_offsets[tile]
            pairs = slice(pair_offsets[tile], pair_offsets[tile + 1])
            is_match[pairs] = similarity.verify(
                shingle_sets[start : tile_offsets[tile + 1]],
                left[pairs] - start,
                right[pairs] - start,
            )
        link_counter.add(left[is_match], right[is_match])
    return link_counter.columns()


def _sort_by_tile_and_side(seats: pa.RecordBatch) -> pa.RecordBatch:
    return seats.sort_by([("tile", "ascending"), ("side", "ascending")])


def _iter_candidate_pairs(
    similarity: Similarity, seats: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for the tile entries (``seats``) that need exact verification."""
    tile, band, side, clique, size = columns_to_numpy(
        seats, "tile", "band", "side", "clique", "size"
    )
    signatures = to_bytes(seats["signature"])[0].view(np.uint16).reshape(len(seats), -1)
    band_keys = np.ascontiguousarray(signatures.view(np.uint64).T)
    tile_offsets = run_offsets(tile)
    entry_idx = np.arange(len(seats))
    tile_end = tile_offsets[1:][parent_indices(tile_offsets)]
    n_candidates = np.select(
        [side == 0, side < 0],
        [
            tile_end - entry_idx - 1,
            list_sums(side > 0, tile_offsets)[parent_indices(tile_offsets)],
        ],
    )
    for chunk in split_by_weight(n_candidates, _PAIRS_PER_BATCH):
        left = np.repeat(entry_idx[chunk], n_candidates[chunk])
        right = concat_ranges(
            tile_end[chunk] - n_candidates[chunk], n_candidates[chunk]
        )
        is_cross_clique = clique[left] != clique[right]
        left = left[is_cross_clique]
        right = right[is_cross_clique]
        for earlier_band, keys in enumerate(band_keys[: band[chunk].max()]):
            no_earlier_match = (keys[left] != keys[right]) | (
                band[left] <= earlier_band
            )
            left = left[no_earlier_match]
            right = right[no_earlier_match]
        passes_size_filter = (
            np.minimum(size[left], size[right]) / np.maximum(size[left], size[right])
            >= similarity.threshold
        )
        yield similarity.prune(
            signatures, left[passes_size_filter], right[passes_size_filter]
        )

"""Distribute the pairwise comparisons of a skewed bucket across tasks, skipping pairs known to match.

The nodes of a bucket are hash-partitioned into blocks of bounded weight, and each pair of blocks is a *tile*.

A *clique* is a set of nodes close enough to one centre that every pair is guaranteed to be linked.
Its links are counted by aggregation instead of by comparison. The heaviest clique in a bucket gets
dedicated blocks, which are paired with the other blocks but not with each other. The cost of a group
of near-duplicates is therefore linear in its size rather than quadratic.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import checkpoint_and_free_shuffle
from starloom.operators.lookups import broadcast_if_small, join_lookup
from starloom.operators.staging import shuffle_partitions


def compute_clique_counts(nodes: DataFrame) -> DataFrame:
    """Count links within cliques from each node's ``row``, ``copies`` and nullable ``centre``.

    The result follows ``links.LINK_COUNT_SCHEMA``.
    """
    members = nodes.filter("centre IS NOT NULL").select("row", "copies", "centre")
    cliques = members.groupBy("centre").agg(
        F.expr("min(row) AS root"), F.expr("sum(copies) AS all_copies")
    )
    joined = join_lookup(members, cliques, ["centre"], "inner").filter(
        "all_copies > copies"
    )
    return checkpoint_and_free_shuffle(
        joined.selectExpr("row AS node", "all_copies - copies AS n_links", "root")
    )


def assign_visits_to_tiles(
    visits: DataFrame,
    cliques: DataFrame,
    block_weight: int,
    two_sided: bool = False,
    light_weight: int | None = None,
) -> DataFrame:
    """Replicate each visit (an assignment of a ``row`` to a ``bucket``) to every ``tile`` it belongs to.

    A visit's integer ``weight`` must not exceed ``block_weight``. If ``two_sided`` is set, visits with
    ``is_member`` true are paired only with non-members. ``side`` is -1 or 1 in a tile of two different blocks,
    and 0 within a single block. Rows with the same ``clique`` are already linked and must not be compared.

    A bucket with fewer tiles than shuffle partitions is split into smaller blocks, down to ``light_weight``.
    """
    light_weight = light_weight or block_weight
    roots = broadcast_if_small(cliques.selectExpr("node AS row", "root"))
    visits = visits.join(roots, "row", "left")
    clique_weights = (
        visits.filter("root IS NOT NULL")
        .groupBy("bucket", "root")
        .agg(F.expr("sum(weight) AS weight"))
    )
    heaviest = clique_weights.filter(f"weight > {light_weight}").groupBy("bucket")
    heaviest = checkpoint_and_free_shuffle(
        heaviest.agg(F.expr("max_by(root, (weight, root)) AS heaviest"))
    )

    # A bucket has four kinds of blocks: on each side, one for the heaviest clique and one for all other nodes.
    own_role, other_role = (
        ("int(is_member)", "int(NOT is_member)") if two_sided else ("0", "0")
    )
    classified = join_lookup(
        visits, broadcast_if_small(heaviest), ["bucket"]
    ).selectExpr(
        "*",
        "coalesce(root = heaviest, false) AS is_spared",
        f"2 * {own_role} + int(is_spared) AS kind",
    )
    target_blocks = isqrt(2 * shuffle_partitions(visits.sparkSession))
    weight_exprs = [f"sum(if(kind = {kind}, weight, 0))" for kind in range(4)]
    count_exprs = [
        f"ceil(greatest({total} / {block_weight}, least({total} / {light_weight}, {target_blocks})))"
        for total in weight_exprs
    ]
    block_counts = classified.groupBy("bucket").agg(
        F.expr(f"array({', '.join(count_exprs)}) AS blocks")
    )
    assigned = join_lookup(classified, block_counts, ["bucket"], "inner").selectExpr(
        "*",
        f"if(is_spared, blocks[2 * {own_role}], 0) + pmod(xxhash64(row), blocks[kind]) AS block",
        f"blocks[2 * {other_role}] + if(is_spared, 0, blocks[2 * {other_role} + 1]) AS n_met",
    )
    own_block = f"2 * block + {own_role}"
    other_block = f"2 * other + {other_role}"
    return (
        assigned.filter("n_met > 0")
        .selectExpr("*", "explode(sequence(0, n_met - 1)) AS other")
        .selectExpr(
            *visits.drop("root").columns,
            "coalesce(root, row) AS clique",
            f"xxhash64(bucket, least({own_block}, {other_block}), greatest({own_block}, {other_block})) AS tile",
            f"int(sign({own_block} - ({other_block}))) AS side",
        )
    )

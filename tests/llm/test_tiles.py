from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starloom.llm.tiles import assign_visits_to_tiles, compute_clique_counts


def create_hot_bucket(spark, n_nodes: int, centre_expr: str):
    """Return visits that assign every node to the same bucket, and the nodes' clique counts."""
    nodes = spark.range(n_nodes).selectExpr(
        "id AS row", "1L AS copies", f"{centre_expr} AS centre"
    )
    return nodes.selectExpr(
        "row", "7 AS bucket", "1 AS weight", "row % 3 = 0 AS is_member"
    ), compute_clique_counts(nodes)


@pytest.mark.parametrize(
    "two_sided, light_weight", [(False, None), (True, None), (False, 2)]
)
def test_each_candidate_pair_appears_in_exactly_one_tile(
    spark, two_sided, light_weight
):
    visits, cliques = create_hot_bucket(
        spark, 90, "CASE WHEN id < 50 THEN 0 WHEN id < 70 THEN 1 END"
    )
    tiles = defaultdict(list)
    for assignment in (
        assign_visits_to_tiles(visits, cliques, 8, two_sided, light_weight)
        .orderBy("row")
        .collect()
    ):
        tiles[assignment.tile].append(assignment)
    pair_counts = Counter(
        (a.row, b.row)
        for assignments in tiles.values()
        for a, b in combinations(assignments, 2)
        if a.side == -b.side and a.clique != b.clique
    )
    candidate_pairs = [
        (a, b) for a, b in combinations(range(90), 2) if b >= 70 or a < 50 <= b
    ]
    assert pair_counts == Counter(
        (a, b)
        for a, b in candidate_pairs
        if not two_sided or (a % 3 == 0) != (b % 3 == 0)
    )


def test_tile_assignments_scale_linearly_with_clique_size(spark):
    visits, cliques = create_hot_bucket(spark, 20_005, "if(id < 20000, 0, NULL)")
    assert cliques.groupBy("n_links", "root").count().collect() == [(19_999, 0, 20_000)]
    assert assign_visits_to_tiles(visits, cliques, 100).count() == 20_000 + 5 * 201


@pytest.mark.parametrize("tasks, n_tiles", [(2, 3), (50, 55), (1000, 210)])
def test_tile_count_grows_with_shuffle_partitions_until_light_weight_limit(
    spark, configured, tasks, n_tiles
):
    visits, cliques = create_hot_bucket(spark, 1000, "int(NULL)")
    with configured({"spark.sql.shuffle.partitions": str(tasks)}):
        assignments = assign_visits_to_tiles(visits, cliques, 1000, light_weight=50)
    assert assignments.select("tile").distinct().count() == n_tiles

"""Test the generic operators against brute-force results, using multi-partition input."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom.errors import ConstraintError, WarehouseError
from starloom.model.normalized import CATEGORIES, ORDER_LINES, PRODUCTS, SUPPLIERS
from starloom.model.star import DIM_SHIP_MODE
from starloom.operators.components import connected_components
from starloom.operators.constraints import require_valid, find_violations
from starloom.operators.frames import diff_rows
from starloom.operators.history import chain_versions, join_point_in_time
from starloom.operators.lookups import (
    first_per_key,
    last_per_key,
    join_lookup,
    resolve_surrogate_key,
    split_unresolved,
)
from starloom.operators.ordering import number_rows, running_totals
from starloom.operators.pairs import find_frequent_pairs
from starloom.operators.series import fill_gaps
from starloom.operators.staging import scratch_path, shared_folder
from tests.support import create_df, capture_shuffle_row_counts, collect_sorted

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def day(offset: int) -> date:
    return date(2016, 1, 1) + timedelta(days=offset)


@pytest.mark.parametrize("size", [0, 1, 5, 3000])
def test_rows_are_numbered_consecutively_in_sort_order(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.choice(["hot", "hot", f"k{n}"]), n) for n in rng.sample(range(size), size)
    ]
    numbered_df = number_rows(
        create_df(spark, "key string, n int", rows).repartition(5),
        ["key", "n"],
        "id",
        2**40,
    )
    assert collect_sorted(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted(rows), 2**40 + 1)
    ]


def test_running_totals_accumulate_across_partitions(spark):
    amounts = [
        None if n % 7 == 0 else Decimal(n * 37 % 101 - 30).scaleb(-2)
        for n in range(500)
    ]
    df = create_df(spark, "n int, amount decimal(12,2)", enumerate(amounts))
    totals_df = running_totals(df, [F.desc("n")], place="1", total="amount").select(
        "place", "total"
    )
    assert collect_sorted(totals_df) == list(
        enumerate(accumulate(amount or 0 for amount in reversed(amounts)), 1)
    )


@pytest.mark.parametrize("size", [0, 1, 300])
def test_running_totals_and_row_numbers_with_coalesced_partitions(
    spark, configured, size
):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        numbered_df = number_rows(spark.range(size, numPartitions=3), ["id"], "place")
        totals_df = running_totals(numbered_df, ["id"], total="id", nothing="int(NULL)")
    assert collect_sorted(totals_df) == [
        (n + 1, n, n * (n + 1) // 2, 0) for n in range(size)
    ]


def test_first_and_last_per_key_select_whole_row_including_nulls(spark):
    df = create_df(
        spark,
        "key string, at int, a string, b string",
        [("k", 2, "x", None), ("k", 1, None, "y")],
    )
    assert collect_sorted(first_per_key(df, ["key"], ["at"], ["a", "b"])) == [
        ("k", None, "y")
    ]
    assert collect_sorted(last_per_key(df, ["key"], ["at"], ["a", "b"])) == [
        ("k", "x", None)
    ]


def test_surrogate_key_lookup_selects_max_key_without_fan_out(spark):
    df = create_df(spark, "name string", [("a",), ("a",), ("A",), (None,)])
    dim_df = create_df(spark, "id bigint, name string", [(1, "a"), (7, "a"), (9, None)])
    resolved_df, unresolved_df = split_unresolved(
        resolve_surrogate_key(df, dim_df, ["name"], "id"), ["id"]
    )
    assert collect_sorted(resolved_df) == [("a", 7), ("a", 7)]
    assert collect_sorted(unresolved_df) == [(None, None), ("A", None)]


def test_version_superseded_on_same_day_has_empty_validity_interval(spark):
    versions = [
        ("tie", "B", day(9)),
        ("tie", "A", day(9)),
        ("one", "A", day(9)),
        ("tie", "C", day(60)),
    ]
    history_df = chain_versions(
        create_df(spark, "who string, what string, valid_from date", versions),
        "who",
        ["what"],
        "id",
    )
    assert collect_sorted(history_df) == [
        (1, "one", "A", day(9), None, 1),
        (2, "tie", "A", day(9), day(8), 0),
        (3, "tie", "B", day(9), day(59), 0),
        (4, "tie", "C", day(60), None, 1),
    ]


@pytest.mark.parametrize("origin", [0, -16900])
def test_point_in_time_join_handles_gaps_overlaps_and_inverted_intervals(spark, origin):
    rng = random.Random(origin)
    versions = []
    for key in rng.sample(range(400), 400):
        start = origin + rng.randrange(200)
        end = (
            None
            if rng.random() < 0.02
            else day(start + rng.choice([-3, 0, 0, 1, 2, 70]))
        )
        versions.append(
            (
                key,
                rng.choice([0, rng.randrange(30), rng.randrange(30)]),
                day(start),
                end,
            )
        )
    events = [
        (entity_id, day(origin + n))
        for entity_id in range(32)
        for n in range(-2, 280, 3)
    ]

    def find_version_id(entity_id: int, as_of: date) -> int | None:
        matches = [
            (v[2], v[0])
            for v in versions
            if v[1] == entity_id and v[2] <= as_of <= (v[3] or date.max)
        ]
        return min(matches)[1] if matches else None

    history_df = create_df(
        spark, "id bigint, who int, valid_from date, valid_to date", versions
    )
    joined_df = join_point_in_time(
        create_df(spark, "who int, at date", events), history_df, "who", "at", "id"
    )
    assert collect_sorted(joined_df) == [
        (*event, find_version_id(*event)) for event in events
    ]


def test_point_in_time_join_handles_versions_spanning_full_date_range(spark):
    starts = [
        date.min,
        date(2020, 3, 1),
        date(2020, 3, 2),
        date(2023, 1, 1),
        date(9000, 1, 1),
    ]
    ends = [*(start - timedelta(1) for start in starts[1:]), date.max]
    versions = [
        (5 * entity_id + n, entity_id, *span)
        for entity_id in range(4000)
        for n, span in enumerate(zip(starts, ends))
    ]
    events = [
        (entity_id, as_of)
        for entity_id in range(0, 4000, 7)
        for as_of in (*starts, *ends, date(1066, 10, 14))
    ]
    history_df = create_df(
        spark, "id bigint, who int, valid_from date, valid_to date", versions
    )
    joined_df = join_point_in_time(
        create_df(spark, "who int, at date", events), history_df, "who", "at", "id"
    )
    expected = [
        (entity_id, as_of, 5 * entity_id + sum(start <= as_of for start in starts) - 1)
        for entity_id, as_of in events
    ]
    assert collect_sorted(joined_df) == sorted(expected)


@pytest.mark.parametrize("kind", ["bigint", "double", "decimal(5,1)"])
def test_lookup_coerces_join_key_types_like_regular_join(spark, kind):
    lookup_df = spark.range(3).selectExpr(
        f"CAST(id AS {kind}) AS key", "10 * id AS value"
    )
    assert collect_sorted(
        join_lookup(create_df(spark, "key int", [(1,), (7,)]), lookup_df, ["key"])
    ) == [(1, 10), (7, None)]


def test_fills_leading_trailing_and_interior_gaps(spark):
    df = create_df(
        spark,
        "name string, n int, value int",
        [("a", 2, 20), ("a", 4, 40), ("b", 5, 50)],
    )
    known_values = {("a", 2): 20, ("a", 4): 40, ("b", 5): 50}
    filled_df = fill_gaps(df, "name", "n", range(1, 6), ["value"])
    assert collect_sorted(filled_df) == [
        (name, n, known_values.get((name, n))) for name in "ab" for n in range(1, 6)
    ]


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(450, n) for n in range(400, 500)]
        + [(600, 600), (5, 4)]
    )
    expected = {n: (0, 300) for n in range(300)} | {
        n: (400, 100) for n in range(400, 500)
    }
    expected |= {600: (600, 1), 601: (601, 1)}
    components_df = connected_components(
        create_df(spark, "n int", zip(expected)),
        create_df(spark, "x int, y int", edges),
        "n",
    )
    assert collect_sorted(components_df) == [
        (n, *component) for n, component in expected.items()
    ]


@pytest.mark.parametrize("ordinary_size", [3, 1000])
def test_frequent_pairs_are_exact_regardless_of_basket_size_threshold(
    spark, ordinary_size
):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(60), size)
        for size in [60, 40, 35, 20, *rng.choices(range(1, 7), k=80)]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    items_df = create_df(
        spark,
        "basket int, item int",
        [(b, i) for b, items in enumerate(baskets) for i in items],
    )
    pairs_df = find_frequent_pairs(items_df, ordinary_size)
    assert collect_sorted(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(100).selectExpr("id DIV 2 AS basket", "id AS item")
    assert collect_sorted(
        find_frequent_pairs(large_basket_df.union(small_baskets_df))
    ) == [(n, n + 1, 2) for n in range(0, 100, 2)]


def test_detects_all_constraint_violation_types(spark):
    incoming = {
        PRODUCTS: create_df(
            spark,
            PRODUCTS.schema,
            [
                ("p1", "A", 1, None),
                ("p1", "B", 2, 5),
                ("p2", None, 1, 5),
                ("p3", "é" * 201, 1, 6),
                (None, "C", 1, 5),
            ],
        ),
        SUPPLIERS: create_df(spark, SUPPLIERS.schema, [(5, "é" * 150), (8, "Again")]),
        DIM_SHIP_MODE: create_df(
            spark, DIM_SHIP_MODE.schema, [(1, "a", "b"), (2, "a", "b"), (3, "a ", "b")]
        ),
        ORDER_LINES: create_df(
            spark, "line_id bigint, quantity double", [(1, 3e9), (2, 3.0)]
        ),
    }
    existing = {
        CATEGORIES: create_df(spark, CATEGORIES.schema, [(1, "Garden", "Seats")]),
        SUPPLIERS: create_df(spark, SUPPLIERS.schema, [(8, "First")]),
    }
    assert collect_sorted(find_violations(incoming, existing)) == [
        (
            "dim_ship_mode.ship_mode+order_priority repeats",
            2,
            '{"ship_mode":"a","order_priority":"b"}',
        ),
        ("order_lines.quantity does not fit int", 1, "1"),
        ("products.category_id has no parent", 1, "2"),
        ("products.product_id is null", 1, ""),
        ("products.product_id repeats", 2, "p1"),
        ("products.product_name is null", 1, "p2"),
        ("products.product_name is too long", 1, "p3"),
        ("products.supplier_id has no parent", 1, "6"),
        ("suppliers.supplier_id repeats", 2, "8"),
    ]
    with pytest.raises(ConstraintError, match="supplier_id repeats in 2 rows"):
        require_valid({SUPPLIERS: incoming[SUPPLIERS]}, existing)
    require_valid(existing)


@pytest.mark.parametrize(
    "key, neighbour", [(62, 63), (63, 127), (-1, 63), (1, 33), (-(2**63), 0)]
)
def test_distinct_integer_keys_do_not_collide(spark, key, neighbour):
    def create_categories(*ids: int) -> dict:
        return {
            CATEGORIES: create_df(
                spark, "category_id bigint", [(value,) for value in ids]
            )
        }

    products = {
        PRODUCTS: create_df(
            spark, "product_id string, category_id bigint", [("p1", neighbour)]
        )
    }
    require_valid(create_categories(key, neighbour) | products)
    with pytest.raises(ConstraintError, match="category_id has no parent in 1 rows"):
        require_valid(create_categories(key) | products)
    with pytest.raises(ConstraintError, match="category_id repeats in 2 rows"):
        require_valid(create_categories(key, neighbour), create_categories(neighbour))


def test_dense_keys_are_validated_without_shuffling_every_row(spark):
    ids_df = spark.range(32_000, numPartitions=4).selectExpr("id AS line_id")
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        require_valid({ORDER_LINES: ids_df})
    assert sum(shuffle_row_counts) < 1000


def test_diff_rows_classifies_all_change_types(spark):
    before_df = create_df(
        spark, SUPPLIERS.schema, [(1, "a"), (2, "b"), (3, None), (4, "d")]
    )
    after_df = create_df(
        spark, SUPPLIERS.schema, [(1, "a"), (2, "b "), (3, None), (5, "e")]
    )
    assert collect_sorted(diff_rows(SUPPLIERS, before_df, after_df)) == [
        (1, "a", "unchanged"),
        (2, "b ", "updated"),
        (3, None, "unchanged"),
        (4, "d", "deleted"),
        (5, "e", "inserted"),
    ]


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    folder = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    assert scratch_path(spark, "x").startswith(folder)
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))

"""Test functional dependency discovery against a brute-force reference and check its shuffle volume."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starloom.quality import dependencies
from tests.support import create_df, capture_shuffle_row_counts, collect_sorted

COLUMNS = ("constant", "crowded", "serial", "few", "derived", "absent")
SCHEMA = ", ".join(f"{name} string" for name in COLUMNS)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    skewed_values = [
        "0" if rng.random() < 0.3 else str(rng.randrange(150)) for _ in range(500)
    ]
    distinct_rows = [
        (
            "x",
            value,
            str(index),
            rng.choice(["a", "A", "a ", "", None]),
            value[-1],
            None,
        )
        for index, value in enumerate(skewed_values)
    ]
    return distinct_rows + rng.choices(distinct_rows, k=100)


def brute_force_dependencies(rows: list[tuple]) -> list[tuple]:
    results = []
    for a, b in permutations(range(len(COLUMNS)), 2):
        dependent_counts = defaultdict(Counter)
        for row in rows:
            dependent_counts[row[a]][row[b]] += 1
        n_consistent_rows = sum(
            max(counts.values()) for counts in dependent_counts.values()
        )
        n_conflicting_keys = sum(
            len(counts) > 1 for counts in dependent_counts.values()
        )
        results.append(
            (
                COLUMNS[a],
                COLUMNS[b],
                len(dependent_counts),
                n_conflicting_keys,
                len(rows) - n_consistent_rows,
                n_consistent_rows / len(rows),
            )
        )
    return sorted(results)


@pytest.mark.parametrize("block_rows", [16, 10_000])
def test_dependencies_match_brute_force_on_skewed_data(
    spark, configured, monkeypatch, rows, block_rows
):
    monkeypatch.setattr(dependencies, "BLOCK_ROWS", block_rows)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert collect_sorted(
            dependencies.column_dependencies(create_df(spark, SCHEMA, rows), COLUMNS)
        ) == brute_force_dependencies(rows)


def test_hash_collisions_trigger_rehash(spark, monkeypatch, rows):
    original_code = dependencies._code
    monkeypatch.setattr(
        dependencies,
        "_code",
        lambda cell, seed: original_code(cell, seed) + ("" if seed else " % 7"),
    )
    assert collect_sorted(
        dependencies.column_dependencies(create_df(spark, SCHEMA, rows), COLUMNS)
    ) == brute_force_dependencies(rows)


def test_empty_input_returns_no_dependencies(spark):
    assert (
        dependencies.column_dependencies(
            create_df(spark, SCHEMA, []), COLUMNS
        ).collect()
        == []
    )


def test_rows_are_not_shuffled_once_per_column_pair(spark):
    n_rows, n_columns = 1000, 19
    wide_df = spark.range(n_rows, numPartitions=2).selectExpr(
        *(f"string(id + {i}) AS c{i}" for i in range(n_columns))
    )
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        actual = collect_sorted(
            dependencies.column_dependencies(wide_df, wide_df.columns)
        )
    assert [row[2:] for row in actual] == [(n_rows, 0, 0, 1)] * (
        n_columns * (n_columns - 1)
    )
    assert sum(shuffle_row_counts) < 3 * n_columns * n_rows

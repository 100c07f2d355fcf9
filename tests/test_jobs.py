"""Test batch job guarantees for idempotency, crash recovery and existing rows."""

from dataclasses import replace

import pytest
from starloom.jobs import queries, repair
from starloom.jobs.layers import create_star, create_scratch_layer, import_tables
from starloom.model.normalized import LOCATIONS, ORDERS, PRODUCTS
from starloom.model.star import SKIPPED_LINES, STAR
from starloom.plans import dimensions, facts, normalized
from starloom.sources.data_folder import DataFolder
from starloom.sources.layer import Layer
from tests.support import run_reference_query, collect_sorted

ALL_STAR_TABLES = (*STAR, SKIPPED_LINES)


class SimulatedCrash(Exception):
    pass


def collect_tables(layer, tables) -> dict:
    return {table: collect_sorted(layer[table]) for table in tables}


def inject_crash_before_commit(monkeypatch, table, commit_number: int) -> None:
    """Simulate a crash on the given commit to a table, after its files are written but before they are published."""
    original_commit, table_writes = Layer.commit, []

    def failing_publish(*_):
        monkeypatch.undo()
        raise SimulatedCrash

    def counting_commit(layer, **changes):
        table_writes.extend(
            mode for mode in ("replace", "append") if table in changes.get(mode, {})
        )
        if len(table_writes) == commit_number:
            monkeypatch.setattr(Layer, "_publish", failing_publish)
        return original_commit(layer, **changes)

    monkeypatch.setattr(Layer, "commit", counting_commit)


@pytest.fixture(scope="module")
def source(spark, odd_dir):
    return DataFolder(spark, odd_dir)


def test_deduplicate_lookups_preserves_joined_data_and_is_idempotent(
    spark, odd_dir, source
):
    repaired = import_tables(source, create_scratch_layer(spark))
    assert repair.deduplicate_lookups(repaired, repaired).count() > 0
    assert collect_sorted(facts.flatten_order_lines(repaired)) == collect_sorted(
        facts.flatten_order_lines(source)
    )
    assert collect_sorted(dimensions.product_details(repaired)) == collect_sorted(
        dimensions.product_details(source)
    )
    assert all(
        repaired.row_count(table) == source[table].count()
        for table in (ORDERS, PRODUCTS)
    )
    assert (
        repaired.row_count(LOCATIONS)
        == run_reference_query(odd_dir, "dim_location").num_rows
    )
    assert repair.deduplicate_lookups(repaired, repaired).count() == 0

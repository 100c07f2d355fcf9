"""Test storage layers: atomic commits, upserts, setup and single-table inserts."""

from datetime import date
from decimal import Decimal

import pytest

from starloom.errors import ConstraintError, LayerStateError, MissingInputError
from starloom.jobs import layers
from starloom.jobs.inserts import insert_rows
from starloom.model.normalized import NORMALIZED, ORDER_LINES, SHIPPERS, SUPPLIERS
from starloom.model.star import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT, STAR
from starloom.model.table import group_by_dependency_level
from starloom.sources import layer as layer_module
from starloom.sources.layer import Layer
from tests.support import create_df, collect_sorted


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path))


def create_suppliers_batch(spark, *rows):
    return {SUPPLIERS: create_df(spark, SUPPLIERS.schema, rows)}


def test_reopened_layer_retains_rows_and_metadata(spark, layer):
    layer.commit(append=create_suppliers_batch(spark, (-5, "a")), marks={"step": 1})
    assert layer.highest_id(SUPPLIERS) == -5
    assert layer.commit(append=create_suppliers_batch(spark, (9, "b"), (3, "c"))) == {
        SUPPLIERS: 2
    }
    reopened = Layer(spark, layer.path)
    assert collect_sorted(reopened[SUPPLIERS]) == [(-5, "a"), (3, "c"), (9, "b")]
    assert (
        reopened.row_count(SUPPLIERS),
        reopened.highest_id(SUPPLIERS),
        reopened.marks,
    ) == (3, 9, {"step": 1})
    with pytest.raises(MissingInputError):
        reopened[SHIPPERS]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, layer):
    layer.commit(replace=create_suppliers_batch(spark, (1, "old")))
    snapshot_df = layer[SUPPLIERS]
    layer.commit(replace=create_suppliers_batch(spark, (2, "new")))
    assert (collect_sorted(snapshot_df), collect_sorted(layer[SUPPLIERS])) == (
        [(1, "old")],
        [(2, "new")],
    )
    assert len(layer.unlisted_folders()) == 1


def test_failed_commit_leaves_tables_unchanged(spark, layer):
    layer.commit(append=create_suppliers_batch(spark, (1, "kept")))
    with pytest.raises(ValueError, match="ship_mode is required"):
        layer.commit(
            append={
                **create_suppliers_batch(spark, (2, "lost")),
                SHIPPERS: spark.range(1).toDF("shipper_id"),
            }
        )
    assert collect_sorted(Layer(spark, layer.path)[SUPPLIERS]) == [(1, "kept")]
    assert len(layer.unlisted_folders()) == 1


def test_commit_from_stale_writer_is_rejected(spark, layer):
    Layer(spark, layer.path).commit(append=create_suppliers_batch(spark, (1, "first")))
    with pytest.raises(LayerStateError):
        layer.commit(append=create_suppliers_batch(spark, (1, "second")))
    assert collect_sorted(Layer(spark, layer.path)[SUPPLIERS]) == [(1, "first")]


def test_latest_upsert_wins_before_and_after_compaction(spark, layer, monkeypatch):
    monkeypatch.setattr(layer_module, "MAX_PARTS", 3)
    expected = {}
    for step in range(5):
        changes = {0: f"step {step}", step + 1: "new"}
        expected |= changes
        layer.commit(upsert=create_suppliers_batch(spark, *changes.items()))
        assert dict(collect_sorted(layer[SUPPLIERS])) == expected
    assert layer.row_count(SUPPLIERS) == 6
    assert len(layer.unlisted_folders()) == 4


@pytest.mark.parametrize("change", ["append", "upsert"])
def test_small_parts_are_compacted_without_rewriting_large_part(
    spark, layer, monkeypatch, change
):
    monkeypatch.setattr(layer_module, "MAX_PARTS", 3)
    layer.commit(
        append=create_suppliers_batch(spark, *((key, "old") for key in range(100)))
    )
    large_part_files = set(layer[SUPPLIERS].inputFiles())
    version = layer.version
    for key in range(100, 107):
        layer.commit(**{change: create_suppliers_batch(spark, (key, "new"))})
    files = set(layer[SUPPLIERS].inputFiles())
    assert (
        large_part_files < files
        and len({path.rpartition("/")[0] for path in files}) <= 3
    )
    old_df, new_df = Layer(spark, layer.path).split_at(SUPPLIERS, version)
    assert (old_df.count(), collect_sorted(new_df)) == (
        100,
        [(key, "new") for key in range(100, 107)],
    )


def test_deletes_and_id_high_water_mark_survive_compaction(spark, layer):
    layer.commit(append=create_suppliers_batch(spark, (1, "a"), (2, "b"), (3, "c")))
    layer.commit(
        remove=create_suppliers_batch(spark, (3, "c")),
        upsert=create_suppliers_batch(spark, (2, "d")),
    )
    for _ in range(2):
        assert (collect_sorted(layer[SUPPLIERS]), layer.row_count(SUPPLIERS)) == (
            [(1, "a"), (2, "d")],
            2,
        )
        assert layer.highest_id(SUPPLIERS) == 3
        layer.compact(SUPPLIERS)


def test_dependency_levels_list_parent_tables_first():
    assert [
        [table.name for table in level]
        for level in group_by_dependency_level(NORMALIZED)
    ] == [
        ["customers", "locations", "shippers", "suppliers", "categories"],
        ["products", "orders"],
        ["order_lines"],
    ]


def test_normalized_layer_cannot_be_reset(spark, layer):
    layers.create_normalized(layer)
    layers.import_tables(create_suppliers_batch(spark, (1, "kept")), layer, [SUPPLIERS])
    with pytest.raises(LayerStateError):
        layers.create_normalized(layer)
    with pytest.raises(LayerStateError):
        layers.import_tables(
            create_suppliers_batch(spark, (2, "other")), layer, [SUPPLIERS]
        )
    assert collect_sorted(layer[SUPPLIERS]) == [(1, "kept")]


def test_inserts_apply_defaults_and_star_layer_can_be_reset(spark, layer):
    layers.create_star(layer)
    cases = {
        DIM_PRODUCT: ((1, "p1", "Lamp", "Lights", "Garden"), ("Unknown",)),
        DIM_LOCATION: ((1, "Ulm", "Up", "Norland", "North", "East"), ("N/A",)),
        DIM_CUSTOMER: ((1, "c1", "Bo", "Home", date(2024, 1, 1)), (None, 1)),
    }
    for table, (row, defaults) in cases.items():
        insert_rows(
            layer,
            table,
            create_df(spark, ", ".join(table.schema.split(", ")[: len(row)]), [row]),
        )
        assert collect_sorted(layer[table]) == [row + defaults]
    layers.create_star(layer)
    assert not any(layer.row_count(table) for table in STAR)


def test_schemas_declare_expected_defaults():
    defaults = {
        f"{t.name}.{f.name}": f.default
        for t in NORMALIZED + STAR
        for f in t.fields
        if f.default
    }
    assert defaults == {
        "order_lines.discount": "0",
        "order_lines.shipping_cost": "0",
        "dim_date.is_weekend": "0",
        "dim_product.supplier_name": "'Unknown'",
        "dim_customer.is_current": "1",
        "dim_location.postal_code": "'N/A'",
        "fact_sales.discount": "0",
        "fact_sales.shipping_cost": "0",
        "fact_sales.delivery_days": "0",
    }


def test_insert_with_foreign_key_violation_writes_nothing(spark, layer):
    layer.ensure(NORMALIZED)
    line = (
        1,
        "o1",
        "p1",
        Decimal(1),
        1,
        Decimal(0),
        Decimal(1),
        Decimal(0),
        None,
        None,
        None,
    )
    with pytest.raises(ConstraintError, match="order_id has no parent"):
        insert_rows(layer, ORDER_LINES, create_df(spark, ORDER_LINES.schema, [line]))
    assert layer.row_count(ORDER_LINES) == 0 and not layer.unlisted_folders()

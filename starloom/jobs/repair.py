"""Repair an order database in which reruns inserted duplicate lookup rows with higher ids."""

from pyspark.sql import DataFrame

from starloom.errors import ConstraintError
from starloom.functions.sql_text import to_named_columns
from starloom.jobs.report import log_report
from starloom.model.normalized import LOOKUPS, ORDERS, PRODUCTS
from starloom.model.table import Table, Tables
from starloom.operators.concurrency import map_concurrently
from starloom.operators.constraints import find_dangling_references
from starloom.operators.frames import union_all
from starloom.operators.lookups import (
    broadcast_if_small,
    join_lookup,
    resolve_surrogate_key,
)
from starloom.operators.staging import checkpoint
from starloom.plans.normalized import LOOKUP_MEMBERS
from starloom.sources.data_folder import export_name
from starloom.sources.layer import Layer

# Maps each lookup table to the child table that references it.
_CHILD_BY_PARENT = {
    f.parent: child
    for child in (PRODUCTS, ORDERS)
    for f in child.references
    if f.parent in LOOKUPS
}


def deduplicate_lookups(source: Tables, target: Layer) -> DataFrame:
    """Write deduplicated lookup tables, and products and orders with their foreign keys remapped.

    The highest id is kept, since that is the one lookups resolve to. Null and dangling references
    are left unchanged. Returns each removed id with its kept id and the number of remapped rows.
    """
    spark = target.spark
    original = {table: source[table] for table in (*LOOKUPS, PRODUCTS, ORDERS)}
    id_mappings = map_concurrently(
        spark, lambda table: _build_id_mapping(table, original[table]), LOOKUPS
    )
    repaired = {
        table: original[table].join(id_mappings[table], table.id, "left_anti")
        for table in LOOKUPS
    }
    repaired |= map_concurrently(
        spark,
        lambda child: checkpoint(
            _remap_foreign_keys(child, original[child], id_mappings)
        ),
        (PRODUCTS, ORDERS),
    )
    _require_no_new_orphans(original, repaired)
    log_report("remove copies", target.commit(replace=repaired))
    return union_all(
        _summarize_repair(table, id_mappings[table], original[_CHILD_BY_PARENT[table]])
        for table in LOOKUPS
    )


def _build_id_mapping(table: Table, df: DataFrame) -> DataFrame:
    """Map the id of each duplicate row to the ``kept_id`` that replaces it."""
    members = LOOKUP_MEMBERS[table]
    df = members.comparable(df)
    resolved_df = resolve_surrogate_key(
        df, df.withColumnRenamed(table.id, "kept_id"), members.natural_key, "kept_id"
    )
    return broadcast_if_small(
        checkpoint(
            resolved_df.filter(f"{table.id} != kept_id").select(table.id, "kept_id")
        )
    )


def _remap_foreign_keys(
    child: Table, df: DataFrame, id_mappings: dict[Table, DataFrame]
) -> DataFrame:
    for fk_col, parent in (
        (f.name, f.parent) for f in child.references if f.parent in id_mappings
    ):
        df = join_lookup(df, id_mappings[parent], [fk_col]).selectExpr(
            f"* EXCEPT ({fk_col}, kept_id)", f"coalesce(kept_id, {fk_col}) AS {fk_col}"
        )
    return df


def _require_no_new_orphans(original: Tables, repaired: Tables) -> None:
    new_orphans = union_all(
        find_dangling_references(repaired[child], table.id, repaired[table], table.id)
        .join(original[table], table.id, "left_semi")
        .selectExpr(f"'{table.name}' AS table_name", f"{table.id} AS id")
        for table, child in _CHILD_BY_PARENT.items()
    ).take(1)
    if new_orphans:
        raise ConstraintError(
            f"the repair would leave a reference to a removed row: {new_orphans[0]}"
        )


def _summarize_repair(
    table: Table, id_mapping_df: DataFrame, child_df: DataFrame
) -> DataFrame:
    reference_counts_df = child_df.groupBy(table.id).agg(
        *to_named_columns(uses="count(*)")
    )
    return id_mapping_df.join(reference_counts_df, table.id, "left").selectExpr(
        f"'{export_name(table)}' AS table_name",
        f"{table.id} AS removed_id",
        "kept_id",
        "coalesce(uses, 0) AS repointed_rows",
    )

"""Create, open and audit the warehouse's normalized and star schema layers."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import LayerStateError
from starloom.functions.totals import MONEY, money_sum
from starloom.jobs import progress
from starloom.model.extract import ACCEPTED_ROWS, FILE_LOG, QUARANTINED_ROWS
from starloom.model.naming import SNAKE_CASE, Naming
from starloom.model.normalized import NORMALIZED
from starloom.model.star import SKIPPED_LINES, STAR
from starloom.model.table import Table, Tables
from starloom.operators.frames import union_all
from starloom.operators.staging import scratch_path
from starloom.sources.layer import Layer

LAYER_TABLES = {"normalized": NORMALIZED, "star": STAR}

# Tables that load jobs may store alongside a layer's core tables.
AUXILIARY_TABLES = (ACCEPTED_ROWS, QUARANTINED_ROWS, FILE_LOG, SKIPPED_LINES)


class Warehouse(NamedTuple):
    normalized: Layer
    star: Layer


def open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open both layers under ``path``. They do not need to exist yet."""
    return Warehouse(
        *(Layer(spark, f"{str(path).rstrip('/')}/{name}") for name in LAYER_TABLES)
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in the shared scratch directory for dry runs."""
    return open_warehouse(spark, scratch_path(spark, "warehouse"))


def create_scratch_layer(spark: SparkSession) -> Layer:
    """Create a layer in the shared scratch directory for dry runs."""
    return Layer(spark, scratch_path(spark, "layer"))


def create_normalized(layer: Layer) -> None:
    """Create the eight empty normalized tables. Fails if any exist, because they are the source of truth."""
    if any(table in layer for table in NORMALIZED):
        raise LayerStateError(f"the normalized layer at {layer.path} exists already")
    layer.commit(replace={table: table.empty(layer.spark) for table in NORMALIZED})


def create_star(layer: Layer) -> None:
    """Create the six empty star schema tables. Overwrites existing ones, because they can be rebuilt."""
    empty_dfs = {table: table.empty(layer.spark) for table in (*STAR, SKIPPED_LINES)}
    layer.commit(replace=empty_dfs, marks=progress.full_load_markers(generation=None))


def import_tables(
    source: Tables, layer: Layer, tables: Iterable[Table] = NORMALIZED
) -> Layer:
    """Copy existing tables into a layer unchanged, including any orphaned foreign keys."""
    source_dfs = {table: source[table] for table in tables}
    if any(table in layer and layer.row_count(table) for table in source_dfs):
        raise LayerStateError(f"the tables at {layer.path} hold rows already")
    layer.commit(replace=source_dfs)
    return layer


def register_views(warehouse: Warehouse, naming: Naming = SNAKE_CASE) -> None:
    """Register the current snapshot of each stored table as a temporary view for ``spark.sql``."""
    for layer, tables in zip(warehouse, LAYER_TABLES.values()):
        for table in (*tables, *AUXILIARY_TABLES):
            if table in layer:
                naming.apply(layer[table]).createOrReplaceTempView(
                    naming.table(table.name)
                )


def audit(warehouse: Warehouse) -> DataFrame:
    """Scan all 14 tables and return their row and column counts, maximum keys and monetary totals."""

    def compute_table_stats(layer_name: str, table: Table) -> DataFrame:
        df = getattr(warehouse, layer_name)[table]
        max_key = f"max({table.id})" if table.has_integer_id else "NULL"
        totals = {
            m: money_sum(m) if m in table.columns else "NULL"
            for m in ("sales", "profit")
        }
        return df.selectExpr(
            f"'{layer_name}' AS layer",
            f"'{table.name}' AS table_name",
            f"{len(df.columns) - len(table.bookkeeping)} AS column_count",
            "count(*) AS row_count",
            f"bigint({max_key}) AS max_key",
            *(
                f"CAST({value} AS {MONEY}) AS total_{column}"
                for column, value in totals.items()
            ),
        )

    return union_all(
        compute_table_stats(name, table)
        for name, tables in LAYER_TABLES.items()
        for table in tables
    )

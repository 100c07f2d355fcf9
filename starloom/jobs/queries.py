"""Dry runs of the batch jobs against a data directory.

Each function writes a job's output to a new scratch layer, then reads it back and returns it.
The data directory is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import LayerStateError
from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import to_money, money_sum
from starloom.jobs import (
    dimension_merges,
    layers,
    repair,
    resumable,
    trial_lookups,
    warehouse,
)
from starloom.jobs.inserts import insert_missing
from starloom.jobs.layers import (
    create_scratch_layer,
    create_scratch_warehouse,
    import_tables,
)
from starloom.jobs.report import log, log_report
from starloom.model.extract import EXTRACT_ROWS, FILE_LOG, QUARANTINED_ROWS
from starloom.model.normalized import (
    CATEGORIES,
    LOCATIONS,
    MEASURES,
    NORMALIZED,
    ORDER_LINES,
    ORDERS,
    LOCATION_COLUMNS,
    SHIPPERS,
    SUPPLIERS,
)
from starloom.model.star import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    FACT_SALES,
    SKIPPED_LINES,
    STAR,
)
from starloom.model.table import Frames, Table
from starloom.operators.frames import diff_rows, union_all
from starloom.operators.staging import checkpoint
from starloom.plans import dimensions, facts
from starloom.plans import customer_history as history
from starloom.plans.normalized import LOOKUP_MEMBERS, build_lookups
from starloom.plans.queries import loadable_extract
from starloom.sources.csv_extract import CsvExtract
from starloom.sources.data_folder import DataFolder
from starloom.sources.layer import Layer


def build_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipper, supplier and category lookup tables from the extract and return their union."""
    display_columns = {
        SHIPPERS: ("ship_mode", "NULL"),
        SUPPLIERS: ("supplier_name", "NULL"),
        CATEGORIES: ("category_name", "sub_category"),
    }
    extract_df = loadable_extract(spark, data_dir)
    distinct_df = checkpoint(
        extract_df.select(
            "ship_mode", "supplier_name", "category", "sub_category"
        ).distinct()
    )
    layer = create_scratch_layer(spark)
    layer.commit(replace=build_lookups(distinct_df, display_columns))
    return union_all(
        layer[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS id",
            f"{name_column} AS name",
            f"string({sub_category_expr}) AS sub_category",
        )
        for table, (name_column, sub_category_expr) in display_columns.items()
    )


def _resolve_order_lines(source: DataFolder) -> DataFrame:
    dimension_dfs = dimensions.build_dimensions(source, dimensions.DIMENSION_MEMBERS)
    return facts.resolve_lines(source[ORDER_LINES], source, dimension_dfs)


def skipped_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines excluded from the fact table, each with all its skip reasons."""
    skipped_df = _resolve_order_lines(DataFolder(spark, data_dir)).filter(
        "reason IS NOT NULL"
    )
    return skipped_df.select("line_id", "order_id", "sales", "reason")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from the order database. Skipped lines are stored separately and counted."""
    fact_load = facts.number_facts(_resolve_order_lines(DataFolder(spark, data_dir)))
    log_report(
        "build facts",
        create_scratch_layer(spark).commit(replace={SKIPPED_LINES: fact_load.skipped}),
    )
    return fact_load.facts.selectExpr(FACT_SALES.columns)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both layers from the archived CSV files and return an audit of all 14 tables."""
    target = create_scratch_warehouse(spark)
    warehouse.build_warehouse(DataFolder(spark, data_dir).restore_csv_files(), target)
    return layers.audit(target).drop("column_count")


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both layers, import the order database, and show that rerunning setup is safe."""
    target = create_scratch_warehouse(spark)
    layers.create_normalized(target.normalized)
    layers.create_star(target.star)
    import_tables(DataFolder(spark, data_dir), target.normalized)
    try:
        layers.create_normalized(target.normalized)
    except LayerStateError as exc:
        log.info("%s", exc)
    layers.create_star(target.star)
    return layers.audit(target).select(
        "layer", "table_name", "column_count", "row_count"
    )


def resume_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a star schema load after one fact batch, resume it, and aggregate the facts by order date."""
    source = DataFolder(spark, data_dir)
    partial_star = create_scratch_layer(spark)
    resumable.load_star_in_stages(source, partial_star, batches=2, max_batches=1)
    star = Layer(spark, partial_star.path)
    resumable.load_star_in_stages(source, star, batches=2)
    aggregations = to_named_columns(
        fact_count="count(*)",
        first_sales_key="min(sales_key)",
        last_sales_key="max(sales_key)",
        customers="count(DISTINCT customer_key)",
        total_sales=money_sum("sales"),
        total_profit=money_sum("profit"),
    )
    return star[FACT_SALES].groupBy("order_date_key").agg(*aggregations)


def insert_new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new locations from the extract and return the updated table."""
    layer = import_tables(
        DataFolder(spark, data_dir), create_scratch_layer(spark), [LOCATIONS]
    )
    previous_max_id = layer.highest_id(LOCATIONS)
    insert_missing(layer, LOOKUP_MEMBERS[LOCATIONS], loadable_extract(spark, data_dir))
    return layer[LOCATIONS].selectExpr(
        "*", f"location_id > {previous_max_id} AS is_new"
    )


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract into the product dimension and return each row with its change type."""
    star = create_scratch_layer(spark)
    star.commit(
        replace=dimensions.build_dimensions(DataFolder(spark, data_dir), [DIM_PRODUCT])
    )
    before_df = star[DIM_PRODUCT]
    dimension_merges.upsert_products(loadable_extract(spark, data_dir), star)
    return diff_rows(DIM_PRODUCT, before_df, star[DIM_PRODUCT])


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history from the extract, with one version per distinct attribute set."""
    layer = create_scratch_layer(spark)
    versions_df = history.build_history(loadable_extract(spark, data_dir))
    row_counts = layer.commit(replace={DIM_CUSTOMER: versions_df})
    log_report(
        "build history",
        row_counts,
        figures=history.count_versions_and_customers(layer[DIM_CUSTOMER]),
    )
    return layer[DIM_CUSTOMER]


def merge_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into the customer history and return each version with its change type."""
    star = import_tables(
        DataFolder(spark, data_dir), create_scratch_layer(spark), [DIM_CUSTOMER]
    )
    before_df = star[DIM_CUSTOMER]
    dimension_merges.merge_customer_history(loadable_extract(spark, data_dir), star)
    return diff_rows(DIM_CUSTOMER, before_df, star[DIM_CUSTOMER])


def resolve_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the category and supplier IDs for each product in the extract."""
    extract_df = loadable_extract(spark, data_dir)
    stored_tables = DataFolder(spark, data_dir)
    return trial_lookups.resolve_products(
        extract_df, stored_tables, create_scratch_layer(spark)
    ).selectExpr(
        "product_id",
        "category",
        "sub_category",
        "supplier_name",
        "category_id",
        "supplier_id",
        "accepted",
    )


def unresolved_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing category/subcategory pairs and the number of extract products rejected for each."""
    reject_layer = create_scratch_layer(spark)
    trial_lookups.resolve_products(
        loadable_extract(spark, data_dir), DataFolder(spark, data_dir), reject_layer
    )
    return trial_lookups.missing_categories(
        reject_layer[trial_lookups.UNRESOLVED_PRODUCTS]
    )


def resolve_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the location and shipper IDs for each order in the extract."""
    extract_df = loadable_extract(spark, data_dir)
    stored_tables = DataFolder(spark, data_dir)
    orders_df = trial_lookups.resolve_orders(
        extract_df, stored_tables, create_scratch_layer(spark)
    )
    return orders_df.select("order_id", "location_id", "shipper_id", "accepted")


def build_stored_dimensions(source: DataFolder, tables: list[Table]) -> Frames:
    """Build and store the given dimensions, and return them with the source's existing customer history."""
    star = create_scratch_layer(source.spark)
    star.commit(replace=dimensions.build_dimensions(source, tables))
    return {table: star[table] for table in tables} | {
        DIM_CUSTOMER: source[DIM_CUSTOMER]
    }


def _run_dimension_lookups(spark: SparkSession, data_dir: str) -> Layer:
    dimension_dfs = build_stored_dimensions(
        DataFolder(spark, data_dir), [DIM_PRODUCT, DIM_LOCATION, DIM_SHIP_MODE]
    )
    layer = create_scratch_layer(spark)
    trial_lookups.resolve_and_store_rows(
        loadable_extract(spark, data_dir), dimension_dfs, layer
    )
    return layer


def unresolved_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows with unresolved dimension keys, each with all its failed lookups."""
    unresolved_df = _run_dimension_lookups(spark, data_dir)[
        trial_lookups.UNRESOLVED_ROWS
    ]
    return unresolved_df.select("row_pos", "reason", "failed_lookups")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected row count and first occurrence in the extract for each failed lookup."""
    return _run_dimension_lookups(spark, data_dir)[trial_lookups.REJECT_REASONS]


def repair_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lookup tables and return the removed rows with their survivors and remapped references."""
    return repair.deduplicate_lookups(
        DataFolder(spark, data_dir), create_scratch_layer(spark)
    )

"""Dry-run an extract's lookups against stored tables, without modifying them, to find unresolved rows."""

from dataclasses import replace

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.jobs.report import LoadReport, log_report
from starloom.model.extract import ACCEPTED_ROWS, ROW_POS
from starloom.model.normalized import MEASURES, ORDER_LINES, LOCATION_COLUMNS
from starloom.model.star import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT, DIM_SHIP_MODE
from starloom.model.table import Field, Frames, Table, Tables, foreign_key, text
from starloom.operators.lookups import split_unresolved
from starloom.operators.staging import checkpoint
from starloom.plans import facts, normalized
from starloom.sources.layer import Layer


def _extract_fields(*names: str) -> tuple[Field, ...]:
    return tuple(ACCEPTED_ROWS[name] for name in names)


UNRESOLVED_PRODUCTS = Table(
    "unresolved_products",
    _extract_fields("product_id", "product_name", "category", "sub_category"),
)
UNRESOLVED_ORDERS = Table(
    "unresolved_orders", _extract_fields("order_id", *LOCATION_COLUMNS, "ship_mode")
)

# Extract rows with a fact-like schema. A foreign key is null if its lookup failed or was skipped.
RESOLVED_ROWS = Table(
    "resolved_rows",
    (
        ROW_POS,
        *_extract_fields("order_id"),
        *(
            foreign_key(d, nullable=True)
            for d in (DIM_PRODUCT, DIM_CUSTOMER, DIM_LOCATION, DIM_SHIP_MODE)
        ),
        *(
            Field(name, "int")
            for name in ("order_date_key", "ship_date_key", "delivery_days")
        ),
        *(ORDER_LINES[measure] for measure in MEASURES),
    ),
    key=("row_pos",),
)
UNRESOLVED_ROWS = replace(
    RESOLVED_ROWS,
    name="unresolved_rows",
    fields=(
        *RESOLVED_ROWS.fields,
        text("reason"),
        Field("misses", "array<string>"),
        Field("failed_lookups", "int"),
    ),
)
REJECT_REASONS = Table(
    "reject_reasons",
    (text("reason"), Field("skipped_rows", "bigint"), Field("first_row_pos", "bigint")),
    key=("reason",),
)


def resolve_products(
    extract_df: DataFrame, tables: Tables, reject_layer: Layer
) -> DataFrame:
    """Resolve foreign keys for the extract's products. ``accepted`` is false if the category is unresolved."""
    products_df = checkpoint(normalized.resolve_products(extract_df, tables))
    _, unresolved_df = split_unresolved(products_df, ["category_id"])
    written = reject_layer.commit(replace={UNRESOLVED_PRODUCTS: unresolved_df})
    missing_pair_count = missing_categories(unresolved_df).count()
    log_report(
        "try products",
        written,
        figures={"unresolved category pairs": missing_pair_count},
    )
    return products_df.selectExpr("*", "category_id IS NOT NULL AS accepted")


def missing_categories(unresolved_df: DataFrame) -> DataFrame:
    """Count unresolved products per category and sub-category."""
    return unresolved_df.groupBy("category", "sub_category").agg(
        *to_named_columns(products="count(*)")
    )


def resolve_orders(
    extract_df: DataFrame, tables: Tables, reject_layer: Layer
) -> DataFrame:
    """Resolve foreign keys for the extract's orders. ``accepted`` is false if location or shipper is unresolved."""
    orders_df = checkpoint(normalized.resolve_orders(extract_df, tables))
    _, unresolved_df = split_unresolved(orders_df, ["location_id", "shipper_id"])
    written = reject_layer.commit(replace={UNRESOLVED_ORDERS: unresolved_df})
    log_report(
        "try orders", written, figures={"skipped orders": written[UNRESOLVED_ORDERS]}
    )
    return orders_df.selectExpr(
        "*", "location_id IS NOT NULL AND shipper_id IS NOT NULL AS accepted"
    )


def resolve_dimension_keys(extract_df: DataFrame, dimensions: Frames) -> Frames:
    """Split the extract into rows that match every given dimension and unresolved rows with reject reasons."""
    keyed_df = facts.resolve_rows(extract_df, dimensions).selectExpr(
        "*", *facts.DATE_COLUMNS
    )
    conformed_df = checkpoint(UNRESOLVED_ROWS.conform(keyed_df))
    resolved_df, unresolved_df = split_unresolved(
        conformed_df, [table.id for table in dimensions]
    )
    return {RESOLVED_ROWS: resolved_df, UNRESOLVED_ROWS: unresolved_df}


def resolve_and_store_rows(
    extract_df: DataFrame, dimensions: Frames, target: Layer
) -> LoadReport:
    """Write resolved and unresolved rows to separate tables, along with row counts per reject reason."""
    frames = resolve_dimension_keys(extract_df, dimensions)
    failures_df = frames[UNRESOLVED_ROWS].selectExpr(
        "row_pos", "explode(misses) AS reason"
    )
    summary_df = facts.summarize_rejects(failures_df, ("row_pos",))
    reasons_df = summary_df.selectExpr(
        "reason", "skipped AS skipped_rows", "first_met.row_pos AS first_row_pos"
    )
    return log_report(
        "try rows", target.commit(replace={**frames, REJECT_REASONS: reasons_df})
    )

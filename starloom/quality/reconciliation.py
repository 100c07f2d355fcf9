"""Reconciliation of order lines that are not loaded into the fact table."""

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import money_sum
from starloom.model.normalized import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
)
from starloom.model.star import DIM_CUSTOMER, DIM_PRODUCT
from starloom.model.table import Tables
from starloom.operators.lookups import with_parents
from starloom.operators.staging import checkpoint
from starloom.plans import facts
from starloom.plans.dimensions import categorized_products

# A parent's required column is null only when the left join finds no parent row.
_LINE_OUTCOME_SQL = """CASE WHEN market IS NULL OR ship_mode IS NULL THEN 'unjoined'
                WHEN segment IS NULL OR uncategorized THEN 'skipped'
                ELSE 'fact' END"""


def reconcile_by_month(tables: Tables) -> DataFrame:
    """Return line counts and sales per order month, split by outcome: fact, skipped or unjoined.

    A line is unjoined if its order, location or shipper is missing, and skipped if its customer,
    product or category is missing. Lines without an order are grouped under a null month.
    """
    orders = with_parents(
        tables[ORDERS], tables, [SHIPPERS, LOCATIONS, CUSTOMERS], "left"
    )
    line_totals = (
        with_parents(tables[ORDER_LINES], tables, [PRODUCTS, CATEGORIES], "left")
        .groupBy("order_id", *to_named_columns(uncategorized="sub_category IS NULL"))
        .agg(*to_named_columns(lines="count(*)", sales="sum(sales)"))
    )
    classified = line_totals.join(orders, "order_id", "left").selectExpr(
        "trunc(order_date, 'month') AS order_month",
        f"{_LINE_OUTCOME_SQL} AS fate",
        "lines",
        "sales",
    )
    conditions = {"source": "true"} | {
        outcome: f"fate = '{outcome}'" for outcome in ("fact", "skipped", "unjoined")
    }
    agg_exprs = {
        f"{name}_lines": f"sum(if({condition}, lines, 0))"
        for name, condition in conditions.items()
    }
    agg_exprs |= {
        f"{name}_sales": money_sum(f"if({condition}, sales, 0)")
        for name, condition in conditions.items()
    }
    return classified.groupBy("order_month").agg(*to_named_columns(**agg_exprs))


def first_skip_reasons(
    tables: Tables, history: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` reasons lines would be skipped in a fact load against ``history``."""
    # Only the existence of a product key matters here, so skip surrogate key generation.
    products = categorized_products(tables).selectExpr("product_id", "0 AS product_key")
    lines = facts.flatten_order_lines(tables)
    resolved = facts.resolve_rows(lines, {DIM_PRODUCT: products, DIM_CUSTOMER: history})
    summary = facts.summarize_rejects(
        resolved.filter("failed_lookups > 0"), ("order_date", "line_id")
    )
    return facts.get_first_reasons(checkpoint(summary), limit).selectExpr(
        "met_no",
        "reason",
        "skipped AS skipped_lines",
        "first_met.line_id AS first_line_id",
        "total_skipped",
    )

"""Shared sales views for reports, covering lines whose order, product and all their parents exist.

These are the fact table's rows, derived without its surrogate keys. Each report uses the coarsest
grain it can, so lines are pre-aggregated before being shuffled for a join.
"""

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
from starloom.model.table import Tables
from starloom.operators.lookups import join_lookup, with_parents
from starloom.operators.staging import checkpoint

MONEY_TOTALS = {"total_sales": money_sum("sales"), "total_profit": money_sum("profit")}


def join_order_details(tables: Tables) -> DataFrame:
    """Inner join orders to their customer, location and shipper."""
    return with_parents(tables[ORDERS], tables, [SHIPPERS, LOCATIONS, CUSTOMERS])


def categorized_lines(tables: Tables) -> DataFrame:
    """Inner join order lines to their product and category."""
    lines = with_parents(tables[ORDER_LINES], tables, [PRODUCTS, CATEGORIES])
    return lines.withColumnRenamed("category_name", "category")


def sold_lines(tables: Tables) -> DataFrame:
    """Return one denormalized row per fact."""
    return join_lookup(
        categorized_lines(tables), join_order_details(tables), ["order_id"], "inner"
    )


def denormalize_sales_orders(tables: Tables) -> DataFrame:
    """Return one denormalized row per order with facts, with a ``lines`` count and summed measures."""
    sum_exprs = {
        name: f"sum({name})"
        for name in ("sales", "quantity", "profit", "shipping_cost")
    }
    totals = (
        categorized_lines(tables)
        .groupBy("order_id")
        .agg(*to_named_columns(lines="count(*)", **sum_exprs))
    )
    return totals.join(join_order_details(tables), "order_id")


def customer_activity(tables: Tables) -> DataFrame:
    """Return recency, order count and total sales for each customer with facts.

    Recency is the number of days from the customer's latest order to the latest order overall.
    """
    agg_exprs = to_named_columns(
        last_order="max(order_date)",
        order_count="count(*)",
        total_sales=money_sum("sales"),
    )
    customers = checkpoint(
        denormalize_sales_orders(tables).groupBy("customer_id").agg(*agg_exprs)
    )
    ((last_day,),) = customers.selectExpr(
        "coalesce(unix_date(max(last_order)), 0)"
    ).collect()
    return customers.selectExpr(
        "customer_id",
        f"{last_day} - unix_date(last_order) AS recency_days",
        "order_count",
        "total_sales",
    )

"""Market reports: an exact sales cube, plus approximate customer counts and order value quantiles."""

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import distinct_sketch, money_sum, ratio
from starloom.model.normalized import LOCATIONS, ORDER_LINES, ORDERS
from starloom.model.table import Field, Table, Tables, text
from starloom.operators.lookups import with_parents
from starloom.reports.sales import MONEY_TOTALS, categorized_lines, join_order_details

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

MARKET_MONTHS = Table(
    "market_months",
    (
        text("market"),
        text("month"),
        Field("order_count", "bigint"),
        Field("customers", "binary"),
    ),
    key=("market", "month"),
)


def _with_subtotal(df: DataFrame, column: str) -> DataFrame:
    """Emit each row twice: once unchanged, and once with a null ``column`` for the subtotal."""
    return df.selectExpr(
        f"* EXCEPT ({column})", f"explode(array({column}, NULL)) AS {column}"
    )


def sales_cube(tables: Tables) -> DataFrame:
    """Aggregate sales, orders and customers by market, segment and category, with all subtotals.

    A plain cube with two distinct counts would expand every line 24 times. Instead, each subtotal
    is added only at the grain where counts become non-additive: an order spans categories, a
    customer also spans markets, and nothing spans segments. Each step doubles already reduced rows.
    """
    sum_exprs = {"sales": "sum(sales)", "profit": "sum(profit)"}
    per_order = (
        _with_subtotal(categorized_lines(tables), "category")
        .groupBy("order_id", "category")
        .agg(*to_named_columns(lines="count(*)", **sum_exprs))
        .join(join_order_details(tables), "order_id")
    )
    per_customer = (
        _with_subtotal(per_order, "market")
        .groupBy("customer_id", "market", "segment", "category")
        .agg(*to_named_columns(lines="sum(lines)", orders="count(*)", **sum_exprs))
    )
    count_exprs = {
        "line_count": "sum(lines)",
        "order_count": "sum(orders)",
        "customers": "count(*)",
    }
    return (
        _with_subtotal(per_customer, "segment")
        .groupBy("market", "segment", "category")
        .agg(*to_named_columns(**count_exprs, **MONEY_TOTALS))
        .selectExpr("*", f"{ratio('total_profit', 'total_sales')} AS margin")
    )


def monthly_summaries(tables: Tables) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog sketch of customers per market and month."""
    return (
        with_parents(tables[ORDERS], tables, [LOCATIONS])
        .groupBy("market", *to_named_columns(first_day="trunc(order_date, 'month')"))
        .agg(
            *to_named_columns(
                order_count="count(*)", customers=distinct_sketch("customer_id")
            )
        )
        .selectExpr(
            "market", "left(string(first_day), 7) AS month", "order_count", "customers"
        )
    )


def active_customers(summaries: DataFrame) -> DataFrame:
    """Roll up orders and approximate customer counts by month, year and all time, per market and overall."""
    periods = summaries.selectExpr(
        "*", "explode(array(month, left(month, 4), 'all')) AS period"
    )
    agg_exprs = to_named_columns(
        order_count="sum(order_count)",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
    )
    return _with_subtotal(periods, "market").groupBy("market", "period").agg(*agg_exprs)


def order_value_quantiles(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order values per market and year."""
    order_values = (
        tables[ORDER_LINES]
        .groupBy("order_id")
        .agg(*to_named_columns(value=money_sum("sales")))
    )
    quantiles_expr = (
        f"percentile_approx(value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        order_values.join(with_parents(tables[ORDERS], tables, [LOCATIONS]), "order_id")
        .groupBy("market", *to_named_columns(order_year="year(order_date)"))
        .agg(*to_named_columns(order_count="count(*)", at=quantiles_expr))
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )

"""Shipping reports: delivery times and open order backlog."""

from pyspark.sql import DataFrame

from starloom.functions.dates import delivery_days
from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import to_money, money_sum
from starloom.model.normalized import ORDERS
from starloom.model.table import Tables
from starloom.operators.series import fill_gaps
from starloom.plans.dimensions import order_day_span
from starloom.reports.sales import denormalize_sales_orders


def delivery_times(tables: Tables) -> DataFrame:
    """Summarize delivery days and shipping cost per ship mode and priority, counting each order once.

    The percentiles are exact, computed from a histogram with one row per number of delivery days.
    """
    partition_clause = "PARTITION BY ship_mode, order_priority"
    histogram = (
        denormalize_sales_orders(tables)
        .groupBy(
            "ship_mode",
            "order_priority",
            *to_named_columns(days=delivery_days("order_date", "ship_date")),
        )
        .agg(
            *to_named_columns(
                orders="count(*)",
                early="count_if(ship_date < order_date)",
                cost="sum(shipping_cost)",
            )
        )
        .selectExpr(
            "*",
            f"sum(orders) OVER ({partition_clause} ORDER BY days) AS delivered",
            f"sum(orders) OVER ({partition_clause}) AS all_orders",
        )
    )
    agg_exprs = to_named_columns(
        order_count="sum(orders)",
        shipped_early="sum(early)",
        mean_days="sum(days * orders) / sum(orders)",
        median_days="min(if(delivered * 2 >= all_orders, days, NULL))",
        p90_days="min(if(delivered * 10 >= all_orders * 9, days, NULL))",
        max_days="max(days)",
        total_shipping_cost=money_sum("cost"),
    )
    return histogram.groupBy("ship_mode", "order_priority").agg(*agg_exprs)


def order_backlog(tables: Tables) -> DataFrame:
    """Return the count and value of placed but unshipped orders per ship mode and calendar day.

    To avoid exploding orders into one row per open day, each is added to a running total on its
    order date and subtracted on its ship date. The oldest open order on a given day is the
    earliest order that ships after that day.
    """
    ships_later = "ship_date > order_date"
    deltas = denormalize_sales_orders(tables).selectExpr(
        "ship_mode",
        "sales",
        f"""stack(2, unix_date(order_date), int({ships_later}), CAST(NULL AS date),
                     unix_date(ship_date), -int({ships_later}), if({ships_later}, order_date, NULL))
            AS (day, change, leaving_since)""",
    )
    daily = deltas.groupBy("ship_mode", "day").agg(
        *to_named_columns(
            orders="sum(change)",
            sales="sum(sales * change)",
            oldest="min(leaving_since)",
        )
    )
    day_range = order_day_span(tables[ORDERS])
    cumulative_window = "OVER (PARTITION BY ship_mode ORDER BY day)"
    future_window = """OVER (PARTITION BY ship_mode ORDER BY day DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        fill_gaps(daily, "ship_mode", "day", day_range, ["orders", "sales", "oldest"])
        .selectExpr(
            "ship_mode",
            "date_from_unix_date(day) AS full_date",
            f"coalesce(sum(orders) {cumulative_window}, 0) AS open_orders",
            f"{to_money(f'sum(sales) {cumulative_window}')} AS open_sales",
            f"min(oldest) {future_window} AS oldest",
        )
        .selectExpr(
            "* EXCEPT (oldest)",
            "if(open_orders > 0, oldest, NULL) AS oldest_order_date",
        )
    )

"""Sales time series. Window partitions hold one row per day or month, so the date range bounds their size."""

from pyspark.sql import DataFrame

from starloom.functions.dates import month_number, month_start
from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import MONEY, to_money, ratio
from starloom.model.normalized import ORDERS
from starloom.model.table import Tables
from starloom.operators.series import fill_gaps
from starloom.operators.staging import checkpoint
from starloom.plans.dimensions import order_day_span
from starloom.reports.sales import MONEY_TOTALS, denormalize_sales_orders


def calendar_rollup(tables: Tables) -> DataFrame:
    """Return monthly, quarterly, yearly and grand totals, for both order date and ship date."""
    unpivoted = denormalize_sales_orders(tables).selectExpr(
        "*", "stack(2, 'order', order_date, 'ship', ship_date) AS (date_role, day)"
    )
    levels = ["date_role", "year", "quarter", "month"]
    agg_exprs = dict(
        line_count="sum(lines)", order_count="count(*)", total_quantity="sum(quantity)"
    )
    totals = (
        unpivoted.selectExpr(
            "*", "year(day) AS year", "quarter(day) AS quarter", "month(day) AS month"
        )
        .groupingSets([levels[:depth] for depth in (1, 2, 3, 4)], *levels)
        .agg(*to_named_columns(**agg_exprs, **MONEY_TOTALS))
    )
    grain = """CASE WHEN year IS NULL THEN 'all' WHEN quarter IS NULL THEN 'year'
                    WHEN month IS NULL THEN 'quarter' ELSE 'month' END"""
    return totals.selectExpr("date_role", f"{grain} AS grain", "* EXCEPT (date_role)")


def monthly_growth(tables: Tables) -> DataFrame:
    """Return gap-filled monthly sales per country with year-to-date totals and year-over-year growth."""
    monthly = checkpoint(
        denormalize_sales_orders(tables)
        .groupBy("country", *to_named_columns(month_no=month_number("order_date")))
        .agg(*to_named_columns(sales="sum(sales)"))
    )
    ((min_month, max_month),) = monthly.selectExpr(
        "min(month_no)", "max(month_no)"
    ).collect()
    month_range = range(0) if min_month is None else range(min_month, max_month + 1)
    series = fill_gaps(
        monthly, "country", "month_no", month_range, ["sales"]
    ).selectExpr(
        "country",
        f"{month_start('month_no')} AS order_month",
        f"{to_money('sales')} AS total_sales",
    )
    ytd_window = "OVER (PARTITION BY country, year(order_month) ORDER BY order_month)"
    comparison = series.selectExpr(
        "*",
        f"CAST(sum(total_sales) {ytd_window} AS {MONEY}) AS year_to_date",
        "lag(total_sales, 12) OVER (PARTITION BY country ORDER BY order_month) AS prior_year_sales",
    )
    growth = ratio("total_sales - prior_year_sales", "abs(prior_year_sales)")
    return comparison.selectExpr("*", f"{growth} AS growth")


def moving_sales(tables: Tables, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Return gap-filled daily sales per market with a trailing total for each window length."""
    daily = (
        denormalize_sales_orders(tables)
        .groupBy("market", *to_named_columns(day="unix_date(order_date)"))
        .agg(*to_named_columns(sales="sum(sales)"))
    )
    trailing_sum = (
        "sum(sales) OVER (PARTITION BY market ORDER BY day ROWS {} PRECEDING)"
    )
    return fill_gaps(
        daily, "market", "day", order_day_span(tables[ORDERS]), ["sales"]
    ).selectExpr(
        "market",
        "date_from_unix_date(day) AS full_date",
        f"{to_money('sales')} AS total_sales",
        *(
            f"{to_money(trailing_sum.format(days - 1))} AS sales_{days}d"
            for days in lengths
        ),
    )

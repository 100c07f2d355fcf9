"""Customer reports: cohort retention, RFM scores, and sales by historical and current segment."""

from pyspark.sql import DataFrame

from starloom.functions.dates import month_number, month_start
from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import MONEY
from starloom.model.normalized import CUSTOMERS, ORDER_LINES, ORDERS
from starloom.model.table import Tables
from starloom.operators.lookups import last_per_key, join_lookup
from starloom.operators.ordering import running_totals
from starloom.plans.customer_history import join_version_at_order_date
from starloom.reports.sales import MONEY_TOTALS, customer_activity

# Metric expression for each score column; higher is better.
RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "money_score": "total_sales",
}


def cohort_retention(tables: Tables) -> DataFrame:
    """Compute customer retention by cohort (first order month) and months since the first order."""
    cohort_activity = (
        tables[ORDERS]
        .groupBy("customer_id", *to_named_columns(month_no=month_number("order_date")))
        .agg(*to_named_columns(orders="count(*)"))
        .join(tables[CUSTOMERS], "customer_id", "left_semi")
        .selectExpr("*", "min(month_no) OVER (PARTITION BY customer_id) AS cohort")
        .groupBy("cohort", "month_no")
        .agg(*to_named_columns(active_customers="count(*)", order_count="sum(orders)"))
    )
    return cohort_activity.selectExpr(
        f"{month_start('cohort')} AS cohort_month",
        "month_no - cohort AS months_since",
        "max(active_customers) OVER (PARTITION BY cohort) AS cohort_size",
        "active_customers",
        "order_count",
    ).selectExpr("*", "active_customers / cohort_size AS retention")


def rfm_scores(tables: Tables, grades: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value by the share of customers ranked strictly lower.

    Ranking the distinct metric values gives the minimum value for each grade. Those few thresholds
    are collected and inlined as literals, which avoids sorting or joining the customer rows.
    """
    customers = customer_activity(tables)
    customer_count = max(customers.count(), 1)
    metrics_sql = ", ".join(f"CAST({expr} AS {MONEY})" for expr in RFM_METRICS.values())
    metric_values = customers.selectExpr(
        f"posexplode(array({metrics_sql})) AS (scale, value)"
    )
    ranked = running_totals(
        metric_values.groupBy("scale", "value").count(),
        ["scale", "value"],
        through="count",
    )
    count_below = f"(through - count - scale * {customer_count}L)"
    thresholds = (
        ranked.groupBy(
            "scale",
            *to_named_columns(
                grade=f"1 + {grades} * {count_below} DIV {customer_count}"
            ),
        )
        .agg(*to_named_columns(lowest="min(value)"))
        .collect()
    )

    def build_score_expr(metric_index: int, expr: str) -> str:
        grade_exprs = (
            f"if({expr} >= {t.lowest}BD, {t.grade}, 1)"
            for t in thresholds
            if t.scale == metric_index
        )
        return f"array_max(array({', '.join(['1', *grade_exprs])}))"

    score_exprs = (
        f"{build_score_expr(i, expr)} AS {name}"
        for i, (name, expr) in enumerate(RFM_METRICS.items())
    )
    return customers.selectExpr("*", *score_exprs)


def sales_by_historical_and_current_segment(
    tables: Tables, history: DataFrame
) -> DataFrame:
    """Aggregate yearly sales by the customer's segment as of the order date and current segment."""
    sum_exprs = to_named_columns(
        lines="count(*)", sales="sum(sales)", profit="sum(profit)"
    )
    orders = tables[ORDERS].join(
        tables[ORDER_LINES].groupBy("order_id").agg(*sum_exprs), "order_id"
    )
    current_versions = history.filter("is_current = 1").withColumnRenamed(
        "segment", "segment_now"
    )
    current_segments = last_per_key(
        current_versions,
        ["customer_id"],
        ["valid_from", "customer_key"],
        ["segment_now"],
    )
    per_customer = (
        join_version_at_order_date(orders, history)
        .groupBy(
            "customer_id",
            *to_named_columns(order_year="year(order_date)", segment_then="segment"),
        )
        .agg(
            *to_named_columns(
                lines="sum(lines)", sales="sum(sales)", profit="sum(profit)"
            )
        )
    )
    return (
        join_lookup(per_customer, current_segments, ["customer_id"])
        .groupBy("order_year", "segment_then", "segment_now")
        .agg(
            *to_named_columns(
                line_count="sum(lines)", customers="count(*)", **MONEY_TOTALS
            )
        )
    )

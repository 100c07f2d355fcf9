"""Registry of reports and queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import queries as jobs
from starloom.learning import queries as learning
from starloom.matching import identities
from starloom.matching import queries as matching
from starloom.model.table import Tables
from starloom.plans import queries as plans
from starloom.quality import reconciliation, stored_checks
from starloom.quality import queries as quality
from starloom.reports import (
    baskets,
    bridge,
    customers,
    markets,
    products,
    shipping,
    trends,
)
from starloom.reports import queries as reports
from starloom.streaming import queries as streaming

# Reports read only the normalized tables, regardless of where they are stored.
REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    report.__name__: report
    for report in (
        trends.calendar_rollup,
        trends.monthly_growth,
        trends.moving_sales,
        bridge.yearly_bridge,
        markets.sales_cube,
        markets.order_value_quantiles,
        products.best_sellers,
        products.supplier_scores,
        products.discount_margins,
        products.abc_classes,
        shipping.delivery_times,
        shipping.order_backlog,
        customers.cohort_retention,
        customers.rfm_scores,
        baskets.product_pairs,
        baskets.category_sets,
        identities.customer_groups,
        reconciliation.reconcile_by_month,
        stored_checks.ambiguous_places,
    )
}

# Queries are public functions with the signature (spark, data_dir).
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, jobs, quality, matching, reports, streaming, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}

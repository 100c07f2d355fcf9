"""Entry points for running sales reports on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.layers import create_scratch_layer
from starloom.model.star import DIM_CUSTOMER
from starloom.reports import (
    baskets,
    bridge,
    customers,
    markets,
    products,
    shipping,
    trends,
)
from starloom.sources.data_folder import DataFolder


def calendar_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by calendar period, for both order date and ship date."""
    return trends.calendar_rollup(DataFolder(spark, data_dir))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per country with year-to-date totals and year-over-year growth."""
    return trends.monthly_growth(DataFolder(spark, data_dir))


def daily_moving_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per market with trailing 7-day and 28-day totals."""
    return trends.moving_sales(DataFolder(spark, data_dir))


def sales_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly sales change into volume, price, new, lost and other effects."""
    return bridge.yearly_bridge(DataFolder(spark, data_dir))


def market_segment_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, margin and customer counts by market, segment and category, with all subtotals."""
    return markets.sales_cube(DataFolder(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per market and period using only stored monthly summaries."""
    layer = create_scratch_layer(spark)
    summaries = markets.monthly_summaries(DataFolder(spark, data_dir))
    layer.commit(replace={markets.MARKET_MONTHS: summaries})
    return markets.active_customers(layer[markets.MARKET_MONTHS])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per market and year."""
    return markets.order_value_quantiles(DataFolder(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each country and year."""
    return products.best_sellers(DataFolder(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's sales, share of sales and unprofitable product count per category."""
    return products.supplier_scores(DataFolder(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the profitability of each sub-category at each discount level."""
    return products.discount_margins(DataFolder(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and classify them as A, B or C."""
    return products.abc_classes(DataFolder(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time and shipping cost per ship mode and priority."""
    return shipping.delivery_times(DataFolder(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily snapshot of unshipped orders per ship mode."""
    return shipping.order_backlog(DataFolder(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.cohort_retention(DataFolder(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(DataFolder(spark, data_dir))


def sales_by_segment_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by the customer's segment as of the order date and current segment."""
    tables = DataFolder(spark, data_dir)
    return customers.sales_by_historical_and_current_segment(
        tables, tables[DIM_CUSTOMER]
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with their lift."""
    return baskets.product_pairs(DataFolder(spark, data_dir))


def frequent_category_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of sub-categories that are frequently ordered together."""
    return baskets.category_sets(DataFolder(spark, data_dir))

"""Entry points that run the single-table builders on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model.extract import EXTRACT_ROWS
from starloom.model.normalized import (
    CATEGORIES,
    LOCATIONS,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starloom.model.star import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT, DIM_SHIP_MODE
from starloom.operators.staging import checkpoint
from starloom.plans import cleaning, customer_history, dimensions, facts, normalized
from starloom.plans.normalized import FIRST_SEEN_ATTRIBUTES, LOOKUP_MEMBERS
from starloom.sources.data_folder import DataFolder


def loadable_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows that pass validation, with measures rounded for storage."""
    return cleaning.loadable_rows(DataFolder(spark, data_dir)[EXTRACT_ROWS])


def clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the extract's columns, fill in defaults and drop rows with a missing date."""
    return cleaning.clean_extract(DataFolder(spark, data_dir)[EXTRACT_ROWS]).drop(
        "arrived_at"
    )


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customers table from each customer's first extract row."""
    return normalized.build_customers(loadable_extract(spark, data_dir))


def build_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's distinct locations, numbered by country, city and first occurrence."""
    return LOOKUP_MEMBERS[LOCATIONS].build(loadable_extract(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the products table from each product's first extract row, with category and supplier ids."""
    columns = ["product_id", *FIRST_SEEN_ATTRIBUTES[PRODUCTS], "supplier_name"]
    rows = checkpoint(
        normalized.get_first_occurrences(loadable_extract(spark, data_dir), columns)
    )
    return normalized.build_products(
        rows, normalized.build_lookups(rows, [CATEGORIES, SUPPLIERS])
    )


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders table from each order's first extract row, with location and shipper ids."""
    columns = ["order_id", *FIRST_SEEN_ATTRIBUTES[ORDERS], "postal_code", "region"]
    rows = checkpoint(
        normalized.get_first_occurrences(loadable_extract(spark, data_dir), columns)
    )
    return normalized.build_orders(
        rows, normalized.build_lookups(rows, [LOCATIONS, SHIPPERS])
    )


def build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one order line per valid extract row, numbered in file order."""
    rows = checkpoint(
        loadable_extract(spark, data_dir).selectExpr(normalized.LINE_COLUMNS)
    )
    return normalized.build_order_lines(rows).drop("row_pos")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension spanning the stored orders. Raises ``MissingInputError`` if there are none."""
    source = DataFolder(spark, data_dir)
    dimensions.require_orders(source)
    return dimensions.build_date_dimension(source)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension by joining stored products to their categories and suppliers."""
    return dimensions.build_dimension(DataFolder(spark, data_dir), DIM_PRODUCT)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with one current version per stored customer with orders."""
    return dimensions.build_dimension(DataFolder(spark, data_dir), DIM_CUSTOMER)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the distinct stored locations."""
    return dimensions.build_dimension(DataFolder(spark, data_dir), DIM_LOCATION)


def dim_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ship mode dimension from the (ship mode, priority) pairs in stored orders."""
    return dimensions.build_dimension(DataFolder(spark, data_dir), DIM_SHIP_MODE)


def order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored order lines to their order, location and ship mode."""
    return facts.flatten_order_lines(DataFolder(spark, data_dir))


def customer_history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer history from the extract, including changes that revert to an earlier state."""
    return customer_history.build_runs(loadable_extract(spark, data_dir))


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored order to the customer version that was valid on its order date."""
    source = DataFolder(spark, data_dir)
    orders = source[ORDERS].select("order_id", "customer_id", "order_date")
    return customer_history.join_version_at_order_date(orders, source[DIM_CUSTOMER])

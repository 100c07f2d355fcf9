"""Build the five dimensions from the normalized tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starloom.errors import MissingInputError
from starloom.functions.dates import calendar_attributes
from starloom.functions.sql_text import to_named_columns, quoted
from starloom.model.normalized import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    NOT_AVAILABLE,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starloom.model.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    DIMENSIONS,
    UNKNOWN_SUPPLIER,
)
from starloom.model.table import Table, Tables
from starloom.operators.concurrency import map_concurrently
from starloom.operators.history import first_seen
from starloom.operators.lookups import last_per_key, join_lookup
from starloom.operators.members import MemberSpec
from starloom.operators.ordering import number_rows
from starloom.operators.staging import checkpoint


def order_day_span(orders: DataFrame) -> range:
    """Return the range of epoch days spanned by the order and ship dates, empty if there are no orders.

    Both bounds consider both columns, since a ship date can precede its order date.
    """
    ((min_day, max_day),) = orders.selectExpr(
        "unix_date(min(least(order_date, ship_date)))",
        "unix_date(max(greatest(order_date, ship_date)))",
    ).collect()
    return range(0) if min_day is None else range(min_day, max_day + 1)


def require_orders(source: Tables) -> None:
    if source[ORDERS].isEmpty():
        raise MissingInputError("there are no orders; load the normalized tables first")


def build_date_dimension(source: Tables) -> DataFrame:
    """Build the date dimension with one row per day in the orders' date range."""
    orders = source[ORDERS]
    day_range = order_day_span(orders)
    days = orders.sparkSession.range(
        day_range.start, day_range.stop, numPartitions=1 + len(day_range) // 100_000
    )
    return days.selectExpr("date_from_unix_date(int(id)) AS day").select(
        *to_named_columns(**calendar_attributes("day"))
    )


def categorized_products(source: Tables) -> DataFrame:
    """Join products to their category names, dropping products with no matching category."""
    categories = source[CATEGORIES].withColumnRenamed("category_name", "category")
    return join_lookup(source[PRODUCTS], categories, ["category_id"], "inner")


def product_details(source: Tables) -> DataFrame:
    """Return categorized products with their supplier name, defaulting to ``UNKNOWN_SUPPLIER``."""
    with_suppliers = join_lookup(
        categorized_products(source), source[SUPPLIERS], ["supplier_id"]
    )
    return with_suppliers.selectExpr(DIM_PRODUCT.attributes).fillna(
        {"supplier_name": UNKNOWN_SUPPLIER}
    )


def ordering_customers(source: Tables) -> DataFrame:
    """Return customers with orders. The source holds one version of each, valid from the first order date."""
    first_orders = first_seen(source[ORDERS], ["customer_id"], "order_date")
    return source[CUSTOMERS].join(first_orders, "customer_id")


def distinct_places(source: Tables) -> DataFrame:
    """Deduplicate the stored locations, keeping the lowest id of each."""
    locations = source[LOCATIONS].fillna({"postal_code": NOT_AVAILABLE})
    return locations.groupBy(*DIM_LOCATION.attributes).agg(
        *to_named_columns(first_id="min(location_id)")
    )


def used_ship_modes(source: Tables) -> DataFrame:
    """Return the distinct (ship mode, priority) pairs that occur in orders."""
    shipper_priorities = (
        source[ORDERS].select("shipper_id", "order_priority").distinct()
    )
    ship_modes = join_lookup(
        shipper_priorities, source[SHIPPERS], ["shipper_id"], "inner"
    )
    return ship_modes.select(*DIM_SHIP_MODE.unique).distinct()


DIMENSION_MEMBERS = {
    DIM_PRODUCT: MemberSpec(
        DIM_PRODUCT,
        product_details,
        natural_key=DIM_PRODUCT.unique,
        key_order=("category", "sub_category", "product_name", "product_id"),
    ),
    DIM_CUSTOMER: MemberSpec(
        DIM_CUSTOMER, ordering_customers, ("customer_id",), ("customer_id",)
    ),
    DIM_LOCATION: MemberSpec(
        DIM_LOCATION,
        distinct_places,
        natural_key=tuple(DIM_LOCATION.attributes),
        key_order=("market", "country", "state", "city", "first_id"),
    ),
    DIM_SHIP_MODE: MemberSpec(
        DIM_SHIP_MODE, used_ship_modes, DIM_SHIP_MODE.unique, DIM_SHIP_MODE.unique
    ),
}


def build_dimension(source: Tables, table: Table) -> DataFrame:
    """Build one dimension, with surrogate keys starting at 1."""
    return (
        build_date_dimension(source)
        if table is DIM_DATE
        else DIMENSION_MEMBERS[table].build(source)
    )


def build_dimensions(
    source: Tables, tables: Iterable[Table] = DIMENSIONS
) -> dict[Table, DataFrame]:
    """Build the given dimensions concurrently."""
    spark = source[ORDERS].sparkSession
    return map_concurrently(spark, lambda table: build_dimension(source, table), tables)


def build_product_upserts(
    rows: DataFrame, stored: DataFrame, max_key: int
) -> DataFrame:
    """Return the new and changed product dimension rows, based on each product's latest extract row."""
    attributes = ["product_name", "sub_category", "category", "supplier_name"]
    latest = last_per_key(
        rows, ["product_id"], ["order_date", "row_pos"], attributes
    ).selectExpr(
        "* EXCEPT (supplier_name)",
        f"coalesce(supplier_name, {quoted(UNKNOWN_SUPPLIER)}) AS supplier_name",
    )
    attributes_sql = f"struct({', '.join(attributes)})"
    existing = stored.selectExpr(
        "product_id", "product_key", f"{attributes_sql} AS stored"
    )
    upserts = checkpoint(
        latest.join(existing, "product_id", "left")
        .filter(f"NOT stored <=> {attributes_sql}")
        .drop("stored")
    )
    inserts = upserts.filter("product_key IS NULL").drop("product_key")
    keyed_inserts = number_rows(
        inserts, DIMENSION_MEMBERS[DIM_PRODUCT].key_order, "product_key", max_key
    )
    return keyed_inserts.unionByName(upserts.filter("product_key IS NOT NULL"))

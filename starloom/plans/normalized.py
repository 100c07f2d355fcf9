"""Build the eight normalized tables from loadable extract rows.

When the rows of a customer, product or order conflict, the first by ``row_pos`` is kept. The four
lookup tables are built from all rows, so some of their members may be unreferenced.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.model.normalized import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    NOT_AVAILABLE,
    ORDER_LINES,
    ORDERS,
    LOCATION_COLUMNS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
from starloom.model.table import Table, Tables
from starloom.operators.concurrency import run_concurrently, map_concurrently
from starloom.operators.lookups import first_per_key, resolve_surrogate_key
from starloom.operators.members import MemberSpec
from starloom.operators.ordering import number_rows
from starloom.operators.staging import checkpoint

FILE_ORDER = ("row_pos",)
CATEGORY_PAIR = ("category_name", "sub_category")
LINE_COLUMNS = [*ORDER_LINES.attributes, *FILE_ORDER]

# Attributes taken from each entity's first row.
FIRST_SEEN_ATTRIBUTES = {
    CUSTOMERS: ("customer_name", "segment"),
    PRODUCTS: ("product_name", "category", "sub_category"),
    ORDERS: (
        "customer_id",
        *LOCATION_COLUMNS,
        "ship_mode",
        "order_priority",
        "order_date",
        "ship_date",
    ),
}


def get_first_occurrences(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its lowest ``row_pos``.

    For every table except order lines, building from these gives the same result as using all rows.
    """
    return rows.groupBy(*columns).agg(*to_named_columns(row_pos="min(row_pos)"))


def deduplicate_per_table(rows: DataFrame) -> dict[Table, DataFrame]:
    """Materialize ``get_first_occurrences`` as equivalent input for each table except orders and order lines.

    Two scans cover all six tables. With a single scan, each task would hold products in memory
    alongside customers and locations.
    """
    product_columns = [PRODUCTS.id, *FIRST_SEEN_ATTRIBUTES[PRODUCTS], "supplier_name"]
    order_parent_columns = {
        CUSTOMERS: [CUSTOMERS.id, *FIRST_SEEN_ATTRIBUTES[CUSTOMERS]],
        LOCATIONS: LOCATIONS.attributes,
        SHIPPERS: SHIPPERS.attributes,
    }
    products, order_parents = run_concurrently(
        rows.sparkSession,
        lambda: checkpoint(get_first_occurrences(rows, product_columns)),
        lambda: _get_first_occurrences_per_table(rows, order_parent_columns),
    )
    return dict.fromkeys((PRODUCTS, SUPPLIERS, CATEGORIES), products) | order_parents


def _get_first_occurrences_per_table(
    rows: DataFrame, column_sets: dict[Table, list[str]]
) -> dict[Table, DataFrame]:
    """Compute ``get_first_occurrences`` for several disjoint column sets in one scan."""
    columns = [name for names in column_sets.values() for name in names]
    cases = " ".join(
        f"WHEN grouping({names[0]}) = 0 THEN '{table.name}'"
        for table, names in column_sets.items()
    )
    aggregates = to_named_columns(
        row_pos="min(row_pos)", table_name=f"CASE {cases} END"
    )
    first_occurrences = checkpoint(
        rows.groupingSets(list(column_sets.values()), *columns).agg(*aggregates)
    )
    return {
        table: first_occurrences.filter(f"table_name = '{table.name}'").select(
            *names, "row_pos"
        )
        for table, names in column_sets.items()
    }


def _distinct_locations(rows: DataFrame) -> DataFrame:
    return get_first_occurrences(rows, LOCATIONS.attributes)


def _distinct_ship_modes(rows: DataFrame) -> DataFrame:
    return rows.select("ship_mode").distinct()


def _distinct_supplier_names(rows: DataFrame) -> DataFrame:
    # Drop nulls with explode: a filter would be pushed down below the parsing and recompute the name.
    return rows.selectExpr(
        "explode(array_compact(array(supplier_name))) AS supplier_name"
    ).distinct()


def _distinct_category_pairs(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("category AS category_name", "sub_category").distinct()


LOOKUP_MEMBERS = {
    LOCATIONS: MemberSpec(
        LOCATIONS,
        _distinct_locations,
        natural_key=tuple(LOCATIONS.attributes),
        key_order=("country", "city", "row_pos"),
        null_means={"postal_code": NOT_AVAILABLE},
    ),
    SHIPPERS: MemberSpec(
        SHIPPERS, _distinct_ship_modes, ("ship_mode",), ("ship_mode",)
    ),
    SUPPLIERS: MemberSpec(
        SUPPLIERS, _distinct_supplier_names, ("supplier_name",), ("supplier_name",)
    ),
    CATEGORIES: MemberSpec(
        CATEGORIES, _distinct_category_pairs, CATEGORY_PAIR, CATEGORY_PAIR
    ),
}


def build_lookups(rows: DataFrame, tables: Iterable[Table]) -> dict[Table, DataFrame]:
    """Build the given lookup tables concurrently, with ids starting at 1."""
    return map_concurrently(
        rows.sparkSession, lambda table: LOOKUP_MEMBERS[table].build(rows), tables
    )


def build_customers(rows: DataFrame) -> DataFrame:
    """Return the name and segment from each customer's first row."""
    return first_per_key(
        rows, CUSTOMERS.key, FILE_ORDER, FIRST_SEEN_ATTRIBUTES[CUSTOMERS]
    )


def resolve_products(rows: DataFrame, lookups: Tables) -> DataFrame:
    """Return each product's first row with its category and supplier ids, null if unmatched."""
    columns = [*FIRST_SEEN_ATTRIBUTES[PRODUCTS], "supplier_name"]
    products = first_per_key(rows, PRODUCTS.key, FILE_ORDER, columns)
    categories = lookups[CATEGORIES].withColumnRenamed("category_name", "category")
    products = resolve_surrogate_key(
        products, categories, ["category", "sub_category"], "category_id"
    )
    return resolve_surrogate_key(
        products, lookups[SUPPLIERS], ["supplier_name"], "supplier_id"
    )


def resolve_orders(rows: DataFrame, lookups: Tables) -> DataFrame:
    """Return each order's first row with its location and shipper ids, null if unmatched."""
    orders = first_per_key(rows, ORDERS.key, FILE_ORDER, FIRST_SEEN_ATTRIBUTES[ORDERS])
    orders = resolve_surrogate_key(
        orders, lookups[LOCATIONS], LOCATION_COLUMNS, "location_id"
    )
    return resolve_surrogate_key(orders, lookups[SHIPPERS], ["ship_mode"], "shipper_id")


def build_products(rows: DataFrame, lookups: Tables) -> DataFrame:
    """Build the products table. The lookup tables must cover all input rows."""
    return PRODUCTS.conform(resolve_products(rows, lookups))


def build_orders(rows: DataFrame, lookups: Tables) -> DataFrame:
    """Build the orders table. The lookup tables must cover all input rows."""
    return ORDERS.conform(resolve_orders(rows, lookups))


def build_order_lines(rows: DataFrame, offset: int = 0) -> DataFrame:
    """Build one order line per row, numbered in file order, keeping duplicates and any lineage columns."""
    lineage_columns = [
        field.name for field in ORDER_LINES.bookkeeping if field.name in rows.columns
    ]
    lines = rows.selectExpr(*ORDER_LINES.attributes, *lineage_columns)
    return number_rows(lines, FILE_ORDER, ORDER_LINES.id, offset)

"""Checks on stored tables for duplicate keys, orphaned rows, invalid history and ambiguous locations."""

from pyspark.sql import DataFrame

from starloom.functions.cells import null_if_missing
from starloom.functions.sql_text import collect_violations, to_named_columns, quoted
from starloom.model.extract import EXTRACT_ROWS, MISSING_TOKENS
from starloom.model.normalized import (
    CUSTOMERS,
    LOCATIONS,
    NORMALIZED,
    ORDER_LINES,
    ORDERS,
    LOCATION_COLUMNS,
)
from starloom.model.star import DIM_CUSTOMER
from starloom.model.table import Tables
from starloom.operators.constraints import find_dangling_references, find_duplicate_keys
from starloom.operators.frames import union_all
from starloom.operators.ordering import number_rows, with_next
from starloom.plans.normalized import LOOKUP_MEMBERS
from starloom.sources.data_folder import export_name

HISTORY_PROBLEMS = {
    "inverted": "valid_to < valid_from",
    "overlap": "coalesce(valid_to, next_valid_from) >= next_valid_from",
    "gap": "datediff(next_valid_from, valid_to) > 1",
    "wrong_flag": "is_current != int(next_valid_from IS NULL)",
}


def find_duplicate_natural_keys(tables: Tables) -> DataFrame:
    """Find the natural keys in each table that were duplicated by reruns or resent data."""
    has_row_id = f"{null_if_missing('row_id', MISSING_TOKENS)} IS NOT NULL"
    checks = [
        *(
            (t, members.comparable(tables[t]), t.attributes)
            for t, members in LOOKUP_MEMBERS.items()
        ),
        (ORDER_LINES, tables[ORDER_LINES], ORDER_LINES.attributes),
        (DIM_CUSTOMER, tables[DIM_CUSTOMER], ["customer_id", "valid_from"]),
        (EXTRACT_ROWS, tables[EXTRACT_ROWS].filter(has_row_id), ["row_id"]),
    ]
    return union_all(
        find_duplicate_keys(df, key_columns, table.id).selectExpr(
            f"'{export_name(table)}' AS table_name", "lowest_id", "highest_id", "copies"
        )
        for table, df, key_columns in checks
    )


def find_missing_parents(tables: Tables) -> DataFrame:
    """Find foreign key values with no parent row in the normalized tables and the customer history."""
    foreign_keys = [
        (child, field.name, field.parent)
        for child in NORMALIZED
        for field in child.references
    ]
    return union_all(
        find_dangling_references(
            tables[child], column, tables[parent], parent.id
        ).selectExpr(
            f"'{export_name(child)}' AS child_table",
            f"'{column}' AS child_column",
            f"string({column}) AS missing_value",
            "child_rows",
        )
        for child, column, parent in [
            *foreign_keys,
            (DIM_CUSTOMER, "customer_id", CUSTOMERS),
        ]
    )


def find_history_problems(versions: DataFrame) -> DataFrame:
    """Validate each SCD Type 2 customer version against the next, returning one row per violation."""
    intervals = versions.drop("customer_name", "segment")
    ordered = number_rows(
        intervals, ["customer_id", "valid_from", "customer_key"], "place"
    )
    violations = collect_violations(
        {quoted(name): condition for name, condition in HISTORY_PROBLEMS.items()}
    )
    return with_next(
        ordered, "place", "customer_id", ["customer_key", "valid_from"]
    ).selectExpr(
        "customer_key",
        f"explode({violations}) AS problem",
        "customer_id",
        "next_customer_key",
    )


def ambiguous_places(tables: Tables) -> DataFrame:
    """Find locations with multiple postal codes or regions.

    Reports the variant used for facts and the number of orders reassigned to it.
    """
    order_counts = (
        tables[ORDERS].groupBy("location_id").agg(*to_named_columns(orders="count(*)"))
    )
    agg_exprs = to_named_columns(
        variants="count(*)",
        chosen_postal_code="max_by(postal_code, first_id)",
        chosen_region="max_by(region, first_id)",
        order_count="sum(orders)",
        moved_orders="sum(orders) - max_by(orders, first_id)",
    )
    return (
        LOOKUP_MEMBERS[LOCATIONS]
        .comparable(tables[LOCATIONS])
        .join(order_counts, "location_id", "left")
        .groupBy(*LOCATIONS.attributes)
        .agg(
            *to_named_columns(
                first_id="min(location_id)", orders="sum(coalesce(orders, 0))"
            )
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(*agg_exprs)
        .filter("variants > 1")
    )

"""Build facts from order lines: resolve natural keys to surrogate keys and report failed lookups."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, delivery_days
from starloom.functions.sql_text import to_named_columns
from starloom.model.normalized import (
    LOCATIONS,
    MEASURES,
    ORDER_LINES,
    ORDERS,
    LOCATION_COLUMNS,
    SHIPPERS,
)
from starloom.model.star import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    FACT_SALES,
    SKIPPED_LINES,
)
from starloom.model.table import Frames, Table, Tables
from starloom.operators.history import join_point_in_time
from starloom.operators.lookups import join_lookup, resolve_surrogate_key, with_parents
from starloom.operators.ordering import number_rows

# SQL for the reject reason when a dimension member is missing. Reasons are reported in this order.
MISSING_MEMBER_REASONS = {
    DIM_PRODUCT: "concat('ProductID=', product_id)",
    DIM_CUSTOMER: "concat('CustomerID=', customer_id)",
    DIM_LOCATION: "concat('Loc=(', city, ',', country, ',', market, ')')",
    DIM_SHIP_MODE: "concat('Ship=(', ship_mode, ',', order_priority, ')')",
}

# The discount column has a narrower type in the fact table than in the order lines.
_FACT_DISCOUNT = f"try_cast(discount AS {FACT_SALES['discount'].type})"
_DISCOUNT_OVERFLOW_PREFIX = "Discount="
IS_DISCOUNT_OVERFLOW = f"startswith(reason, '{_DISCOUNT_OVERFLOW_PREFIX}')"

DATE_COLUMNS = (
    f"{date_key('order_date')} AS order_date_key",
    f"{date_key('ship_date')} AS ship_date_key",
    f"{delivery_days('order_date', 'ship_date')} AS delivery_days",
)


class FactLoad(NamedTuple):
    """Result of a fact load. Every order line is in exactly one of ``facts`` and ``skipped``."""

    facts: DataFrame
    skipped: DataFrame


def flatten_order_lines(source: Tables) -> DataFrame:
    """Inner join order lines to their order, location and shipper, selecting the columns a fact needs."""
    orders = with_parents(source[ORDERS], source, [LOCATIONS, SHIPPERS])
    return join_lookup(source[ORDER_LINES], orders, ["order_id"], "inner").selectExpr(
        "line_id",
        "order_id",
        "product_id",
        "customer_id",
        *LOCATION_COLUMNS,
        "ship_mode",
        "order_priority",
        "order_date",
        "ship_date",
        *MEASURES,
    )


def with_dimension_key(
    rows: DataFrame, table: Table, dimension: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key to each row, or null if unmatched. The join never duplicates rows."""
    if table is DIM_CUSTOMER:
        return join_point_in_time(
            rows, dimension, "customer_id", "order_date", table.id
        )
    if table is DIM_LOCATION:
        return resolve_surrogate_key(rows, dimension, LOCATION_COLUMNS, table.id)
    return join_lookup(
        rows, dimension.selectExpr(*table.unique, table.id), table.unique
    )


def reject_reason_sql(reason_exprs: Iterable[str]) -> str:
    """Return SQL that concatenates the non-null ``reason_exprs``, or yields null if there are none."""
    return f"nullif(concat_ws(', ', {', '.join(reason_exprs)}), '')"


def _missing_member_sql(table: Table) -> str:
    return f"if({table.id} IS NULL, {MISSING_MEMBER_REASONS[table]}, NULL)"


def resolve_rows(rows: DataFrame, dimensions: Frames) -> DataFrame:
    """Look up denormalized rows in the given dimensions, using each row's own values.

    Adds the surrogate keys, a ``misses`` array describing the failed lookups, their count as
    ``failed_lookups`` and a combined ``reason``, which is null if every lookup succeeded.
    """
    tables = [table for table in MISSING_MEMBER_REASONS if table in dimensions]
    for table in tables:
        rows = with_dimension_key(rows, table, dimensions[table])
    return rows.selectExpr(
        "*",
        f"array_compact(array({', '.join(map(_missing_member_sql, tables))})) AS misses",
        f"{reject_reason_sql(['misses'])} AS reason",
        "size(misses) AS failed_lookups",
    )


def _resolve_orders(source: Tables, dimensions: Tables) -> DataFrame:
    """Resolve each order's customer, location and ship mode keys, listing failed lookups in ``misses``.

    Resolving these per location and per order, rather than per line, keeps their string join keys
    out of the large shuffle.
    """
    locations = with_dimension_key(
        source[LOCATIONS], DIM_LOCATION, dimensions[DIM_LOCATION]
    )
    locations = locations.selectExpr(
        "location_id",
        "location_key",
        f"{_missing_member_sql(DIM_LOCATION)} AS no_place",
    )
    orders = with_dimension_key(source[ORDERS], DIM_CUSTOMER, dimensions[DIM_CUSTOMER])
    orders = join_lookup(
        join_lookup(orders, locations, ["location_id"]),
        source[SHIPPERS],
        ["shipper_id"],
    )
    reason_exprs = [
        _missing_member_sql(DIM_CUSTOMER),
        "if(location_key IS NULL, coalesce(no_place, concat('LocationID=', location_id)), NULL)",
        f"if(ship_mode IS NULL, concat('ShipperID=', shipper_id), {_missing_member_sql(DIM_SHIP_MODE)})",
    ]
    return with_dimension_key(
        orders, DIM_SHIP_MODE, dimensions[DIM_SHIP_MODE]
    ).selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "ship_date",
        "customer_key",
        "location_key",
        "ship_mode_key",
        f"{reject_reason_sql(reason_exprs)} AS misses",
    )


def resolve_lines(lines: DataFrame, source: Tables, dimensions: Tables) -> DataFrame:
    """Add dimension keys to order lines, with a reject ``reason`` for lines that cannot become facts.

    Products are joined last so that Spark already has their size statistics, and shuffles the lines
    a second time only if the product dimension is too large to broadcast.
    """
    with_orders = join_lookup(lines, _resolve_orders(source, dimensions), ["order_id"])
    reason_exprs = [
        _missing_member_sql(DIM_PRODUCT),
        "if(order_date IS NULL, concat('OrderID=', order_id), misses)",
    ]
    return with_dimension_key(
        with_orders, DIM_PRODUCT, dimensions[DIM_PRODUCT]
    ).selectExpr(
        "line_id",
        "order_id",
        "order_date",
        "ship_date",
        *MEASURES,
        "product_key",
        "customer_key",
        "location_key",
        "ship_mode_key",
        f"{reject_reason_sql(reason_exprs)} AS reason",
        "if(reason IS NULL, NULL, product_id) AS product_id",
        "if(reason IS NULL, NULL, customer_id) AS customer_id",
    )


def flag_discount_overflow(resolved: DataFrame) -> DataFrame:
    """Set a reject reason on lines whose discount overflows the fact column, so they do not fail the job."""
    overflow_reason = (
        f"if({_FACT_DISCOUNT} IS NULL, '{_DISCOUNT_OVERFLOW_PREFIX}' || discount, NULL)"
    )
    return resolved.withColumn("reason", F.expr(f"coalesce(reason, {overflow_reason})"))


def number_facts(resolved: DataFrame, offset: int = 0) -> FactLoad:
    """Assign fact keys by order date, then line id, and split off the skipped lines.

    Skipped lines sort after all facts, so both outputs share one sort and one checkpoint. Reading
    a fact whose discount overflows fails the job.
    """
    date_order = F.expr("if(reason IS NULL, order_date, NULL)").asc_nulls_last()
    numbered = number_rows(resolved, [date_order, "line_id"], FACT_SALES.id, offset)
    discount_type = FACT_SALES["discount"].type
    overflow_error = f"raise_error(concat('the discount of line ', line_id, ' exceeds {discount_type}'))"
    facts = numbered.filter("reason IS NULL").selectExpr(
        "* EXCEPT (discount)",
        f"coalesce({_FACT_DISCOUNT}, {overflow_error}) AS discount",
        *DATE_COLUMNS,
    )
    skipped = numbered.filter("reason IS NOT NULL")
    return FactLoad(FACT_SALES.conform(facts), SKIPPED_LINES.conform(skipped))


def build_facts(source: Tables, dimensions: Tables) -> FactLoad:
    """Build the sales fact table from all order lines."""
    return number_facts(resolve_lines(source[ORDER_LINES], source, dimensions))


def summarize_rejects(rejects: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """Count rejected rows per reason, with each reason's lowest ``order_by`` values as ``first_met``."""
    first_seen_sql = f"min(struct({', '.join(order_by)}))"
    return rejects.groupBy("reason").agg(
        *to_named_columns(skipped="count(*)", first_met=first_seen_sql)
    )


def get_first_reasons(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest reject reasons (not the most frequent), each with the total across all reasons."""
    earliest = summary.orderBy("first_met").limit(limit)
    sorted_reasons = earliest.selectExpr(
        "sort_array(collect_list((first_met, reason, skipped))) AS reasons"
    )
    total_skipped = summary.selectExpr("sum(skipped)").scalar().alias("total_skipped")
    return (
        sorted_reasons.selectExpr("posexplode(reasons) AS (place, met)")
        .selectExpr("place + 1 AS met_no", "met.*")
        .select("*", total_skipped)
    )

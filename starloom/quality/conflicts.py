"""Detect loadable rows that conflict with each other or with stored data."""

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_sql_list, to_named_columns
from starloom.functions.totals import money_sum
from starloom.model.normalized import MEASURES, ORDER_LINES, ORDERS
from starloom.model.table import Tables
from starloom.operators.lookups import first_per_key, join_lookup
from starloom.operators.staging import checkpoint
from starloom.plans.normalized import FILE_ORDER, FIRST_SEEN_ATTRIBUTES

_HEADER_COLUMNS = ("customer_id", "order_date", "ship_date", "order_priority")
_LINE_COLUMNS = ("order_id", "product_id", *MEASURES)


def find_conflicting_values(rows: DataFrame) -> DataFrame:
    """Find attributes that differ across an entity's rows, where keeping the first row discards values.

    Whole rows are compared first, so only the few entities with multiple variants are exploded
    by attribute.
    """
    entities = {
        table.id.removesuffix("_id"): names
        for table, names in FIRST_SEEN_ATTRIBUTES.items()
    }
    stack_args = ", ".join(
        f"'{entity}', {entity}_id, array({', '.join(f'string({name})' for name in names)})"
        for entity, names in entities.items()
    )
    entity_key = ["entity", "entity_id"]
    variants = checkpoint(
        rows.selectExpr(
            "row_pos",
            f"stack({len(entities)}, {stack_args}) AS (entity, entity_id, variant)",
        )
        .groupBy(*entity_key, "variant")
        .agg(*to_named_columns(rows="count(*)", row_pos="min(row_pos)"))
    )
    conflicting_entities = variants.groupBy(*entity_key).count().filter("count > 1")
    map_args = ", ".join(
        f"'{entity}', array({to_sql_list(names)})" for entity, names in entities.items()
    )
    aggregates = to_named_columns(
        kept_value="min_by(value, row_pos)",
        distinct_values="count(*)",
        overruled_rows="sum(rows) - min_by(rows, row_pos)",
    )
    return (
        join_lookup(variants, conflicting_entities, entity_key, "left_semi")
        .selectExpr("*", "posexplode(variant) AS (place, value)")
        .groupBy(
            *entity_key,
            *to_named_columns(attribute=f"map({map_args})[entity][place]"),
            "value",
        )
        .agg(*to_named_columns(rows="sum(rows)", row_pos="min(row_pos)"))
        .groupBy(*entity_key, "attribute")
        .agg(*aggregates)
        .filter("distinct_values > 1")
    )


def compare_resent_orders(rows: DataFrame, stored: Tables) -> DataFrame:
    """Compare the header and lines of each resent order with the stored version.

    Identical lines are counted on each side and matched one to one, so duplicates never fan out.
    """
    header_sql = f"struct({', '.join(_HEADER_COLUMNS)})"
    stored_headers = stored[ORDERS].selectExpr(
        "order_id", f"{header_sql} AS stored_header"
    )
    resent_lines = checkpoint(
        join_lookup(rows, stored_headers, ["order_id"], "inner").selectExpr(
            "row_pos",
            *_LINE_COLUMNS,
            f"{header_sql} != stored_header AS header_changed",
        )
    )
    orders = first_per_key(resent_lines, ["order_id"], FILE_ORDER, ["header_changed"])
    stored_lines = join_lookup(
        stored[ORDER_LINES], orders.select("order_id"), ["order_id"], "left_semi"
    )
    aggregates = to_named_columns(
        stored_lines="sum(times_stored)",
        sent_lines="sum(times_sent)",
        matched_lines="sum(least(times_stored, times_sent))",
        sales_difference=money_sum("sales * (times_sent - times_stored)"),
    )
    line_stats = (
        resent_lines.selectExpr(*_LINE_COLUMNS, "true AS is_sent")
        .union(stored_lines.selectExpr(*_LINE_COLUMNS, "false"))
        .groupBy(*_LINE_COLUMNS)
        .agg(
            *to_named_columns(
                times_sent="count_if(is_sent)", times_stored="count_if(NOT is_sent)"
            )
        )
        .groupBy("order_id")
        .agg(*aggregates)
    )
    return orders.join(line_stats, "order_id")

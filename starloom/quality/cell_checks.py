"""Cell-level checks on how cleaning affects a raw extract. Each check scans the rows once."""

from pyspark.sql import DataFrame

from starloom.functions.cells import null_if_missing
from starloom.functions.sql_text import collect_violations, to_named_columns
from starloom.functions.totals import ratio
from starloom.model.extract import (
    DEFAULT_FORMAT,
    REQUIRED_TEXT,
    TEXT_LIMITS,
    ExtractFormat,
)
from starloom.model.normalized import MEASURES
from starloom.plans.cleaning import (
    HAS_DATES,
    OUT_OF_RANGE,
    TOO_LONG,
    validate_rows,
    filter_parsed,
    parse_cells,
)


def invalid_dates(raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT) -> DataFrame:
    """Return a one-row summary of invalid dates, dropped rows and the remaining date range."""
    dates = parse_cells(raw, form).selectExpr(
        "order_date", "ship_date", f"{HAS_DATES} AS kept"
    )
    return dates.selectExpr(
        "count(*) AS rows_read",
        "count_if(order_date IS NULL) AS bad_order_dates",
        "count_if(ship_date IS NULL) AS bad_ship_dates",
        "count_if(order_date IS NULL) + count_if(ship_date IS NULL) AS bad_cells",
        "count_if(NOT kept) AS rows_dropped",
        "count_if(kept) AS rows_kept",
        "min(order_date) FILTER (WHERE kept) AS first_order_date",
        "max(order_date) FILTER (WHERE kept) AS last_order_date",
        "max(ship_date) FILTER (WHERE kept) AS last_ship_date",
        "count_if(ship_date < order_date) AS shipped_early",
    )


def missing_required_text(
    raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return each required text column's null count and first null position, among rows with valid dates."""
    column_stats_sql = ", ".join(
        f"""struct('{column}' AS column_name,
                   count(*) AS rows_checked,
                   count(*) - count({column}) AS violations,
                   min(if({column} IS NULL, row_pos, NULL)) AS first_row_pos)"""
        for column in REQUIRED_TEXT
    )
    rows_with_dates = filter_parsed(parse_cells(raw, form), HAS_DATES)
    return rows_with_dates.selectExpr(
        f"array({column_stats_sql}) AS columns"
    ).selectExpr("inline(columns)")


def values_over_limit(
    raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return values that exceed their warehouse column's length or range, among rows with valid dates."""

    def violation_sql(column: str, problem: str, cell: str, limit: int | str) -> str:
        return f"('{column}' AS column_name, '{problem}' AS problem, {cell} AS cell, {limit} AS max_length)"

    checks = {
        violation_sql(c, "too_long", c, TEXT_LIMITS[c]): predicate
        for c, predicate in TOO_LONG.items()
    }
    checks |= {
        violation_sql(c, "out_of_range", f"raw.{c}", "NULL"): predicate
        for c, predicate in OUT_OF_RANGE.items()
    }
    return parse_cells(raw, form).selectExpr(
        "row_pos", f"inline(if({HAS_DATES}, {collect_violations(checks)}, NULL))"
    )


def defaulted_measures(
    raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Count the values in loadable rows that fall back to the default, per market and measure."""

    def parse_status_sql(measure: str) -> str:
        is_missing = f"{null_if_missing(f'raw.{measure}', form.missing_tokens)} IS NULL"
        is_unparseable = f"{measure} IS NULL AND NOT {is_missing}"
        return f"""struct('{measure}' AS measure,
                          {measure} IS NULL AND {is_missing} AS missing,
                          if({is_unparseable}, raw.{measure}, NULL) AS unreadable)"""

    loadable = filter_parsed(validate_rows(raw, form), "reason IS NULL")
    cells = loadable.selectExpr(
        "market",
        "row_pos",
        f"inline(array({', '.join(map(parse_status_sql, MEASURES))}))",
    )
    status_counts = cells.groupBy("market", "measure", "missing", "unreadable").agg(
        *to_named_columns(cells="count(*)", first_row_pos="min(row_pos)")
    )
    summary = status_counts.groupBy("market", "measure").agg(
        *to_named_columns(
            row_count="sum(cells)",
            missing_cells="sum(if(missing, cells, 0))",
            unreadable_cells="sum(if(unreadable IS NULL, 0, cells))",
            first_unreadable="min_by(unreadable, if(unreadable IS NULL, NULL, first_row_pos))",
        )
    )
    return summary.selectExpr(
        "* EXCEPT (first_unreadable)",
        f"{ratio('missing_cells + unreadable_cells', 'row_count')} AS defaulted_share",
        "first_unreadable",
    )

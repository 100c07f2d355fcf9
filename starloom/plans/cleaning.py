"""Parsing of raw text cells into typed rows, and validation of those rows for loading.

All transformations are narrow, use no Python UDFs, and also work on streaming DataFrames. Columns
other than the 24 extract columns pass through unchanged.
"""

from pyspark.sql import DataFrame

from starloom.functions import cells, measures
from starloom.functions.sql_text import collect_violations, to_sql_list, quoted
from starloom.model.extract import (
    RAW_COLUMNS,
    CLEAN_COLUMNS,
    EXTRACT_DATE_COLUMNS,
    DEFAULT_FORMAT,
    MEASURE_DEFAULTS,
    REQUIRED_TEXT,
    ROUNDING_PLACES,
    TEXT_LIMITS,
    ExtractFormat,
)
from starloom.model.normalized import MEASURES, NOT_AVAILABLE, ORDER_LINES


def _fits_decimal_sql(measure: str) -> str:
    if measure not in ROUNDING_PLACES:
        return measures.fits_int(measure)
    return measures.fits_decimal(
        measure, ROUNDING_PLACES[measure], ORDER_LINES[measure].type
    )


HAS_DATES = "order_date IS NOT NULL AND ship_date IS NOT NULL"
TOO_LONG = {
    column: cells.longer_than(column, limit) for column, limit in TEXT_LIMITS.items()
}
OUT_OF_RANGE = {measure: f"NOT {_fits_decimal_sql(measure)}" for measure in MEASURES}

# Reasons for rejecting a parsed row, most severe first, with a SQL condition for each column.
REJECTION_RULES = {
    "bad_date": {column: f"{column} IS NULL" for column in EXTRACT_DATE_COLUMNS},
    "missing_value": {column: f"{column} IS NULL" for column in REQUIRED_TEXT},
    "over_limit": TOO_LONG | OUT_OF_RANGE,
}

_STORED_DECIMALS = {
    measure: measures.round_to_decimal(measure, places, ORDER_LINES[measure].type)
    for measure, places in ROUNDING_PLACES.items()
}


def parse_cells(raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT) -> DataFrame:
    """Parse the raw columns and derive the supplier name. Missing or unparseable values become null.

    No rows are dropped, and the original values are preserved in the ``raw`` struct.
    """
    parse_exprs = {
        column: cells.null_if_missing(column, form.missing_tokens)
        for column in RAW_COLUMNS
    }
    parse_exprs |= {
        column: cells.parse_date(column, form.date_patterns)
        for column in EXTRACT_DATE_COLUMNS
    }
    parse_exprs |= {column: cells.parse_number(column) for column in MEASURES}
    parse_exprs["raw"] = f"struct({', '.join(RAW_COLUMNS)})"
    derived_exprs = {measure: cells.null_if_infinite(measure) for measure in MEASURES}
    derived_exprs["supplier_name"] = cells.first_word("product_name")
    return _replace(_replace(raw, parse_exprs), derived_exprs)


def filter_parsed(parsed: DataFrame, condition: str) -> DataFrame:
    """Filter parsed rows without re-evaluating the parsing expressions.

    Spark would push a plain filter below the projection and re-evaluate a column's regex for
    each reference to it. Exploding a single-element or null array avoids this predicate pushdown.
    """
    filtered = parsed.selectExpr(
        "*", f"explode(if({condition}, array(0), NULL)) AS _kept"
    )
    return filtered.drop("_kept")


def clean_extract(raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT) -> DataFrame:
    """Return the parsed rows that have both dates, with defaults filled in. Measures are not rounded."""
    return _fill_defaults(filter_parsed(parse_cells(raw, form), HAS_DATES)).drop("raw")


def validate_rows(raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT) -> DataFrame:
    """Parse rows and add a rejection reason, which is null for valid rows.

    ``reason`` is the row's most severe violation and ``bad_columns`` lists every invalid column.
    """
    checks = {
        f"({severity_rank} AS gravity, '{column}' AS name)": conditions[column]
        for column in CLEAN_COLUMNS
        for severity_rank, conditions in enumerate(REJECTION_RULES.values())
        if column in conditions
    }
    # Collecting the violations forces a separate codegen stage. This is required: if fused with the
    # parsing, the generated method would be too large for the JVM to compile.
    validated = parse_cells(raw, form).selectExpr(
        "*", f"{collect_violations(checks)} AS faults"
    )
    return validated.selectExpr(
        "* EXCEPT (faults)",
        # Avoid array[index]: the optimizer treats it as non-nullable even when the index is null.
        f"get(array({to_sql_list(REJECTION_RULES)}), array_min(faults.gravity)) AS reason",
        "array_join(faults.name, ',') AS bad_columns",
    )


def loadable_rows(raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT) -> DataFrame:
    """Return the valid rows, with parsed dates, cleaned text and measures in their storage types."""
    valid_df = filter_parsed(validate_rows(raw, form), "reason IS NULL")
    return _replace(
        _fill_defaults(valid_df.drop("reason", "bad_columns", "raw")), _STORED_DECIMALS
    )


def screen_rows(raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT) -> DataFrame:
    """Validate every row and prepare it for loading or quarantine. Values are never truncated to fit.

    Materialize the result, then split it with ``select_accepted`` and ``select_quarantined``.
    """
    output_exprs = {
        name: f"if(reason IS NULL, {expr}, NULL)"
        for name, expr in _STORED_DECIMALS.items()
    }
    output_exprs["raw"] = "if(reason IS NULL, NULL, raw)"
    return _replace(_fill_defaults(validate_rows(raw, form)), output_exprs)


def select_accepted(screened: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``screen_rows``."""
    return screened.filter("reason IS NULL").drop("reason", "bad_columns", "raw")


def select_quarantined(screened: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of ``screen_rows``, with their raw values."""
    return screened.filter("reason IS NOT NULL").selectExpr(
        f"* EXCEPT (raw, {', '.join(CLEAN_COLUMNS)})", "raw.*"
    )


def _fill_defaults(parsed: DataFrame) -> DataFrame:
    fill_exprs = {
        name: f"coalesce({name}, {default}D)"
        for name, default in MEASURE_DEFAULTS.items()
    }
    fill_exprs["quantity"] = (
        f"if({OUT_OF_RANGE['quantity']}, NULL, int({fill_exprs['quantity']}))"
    )
    fill_exprs["postal_code"] = f"coalesce(postal_code, {quoted(NOT_AVAILABLE)})"
    return _replace(parsed, fill_exprs)


def _replace(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order and appending any new columns."""
    columns = dict.fromkeys([*df.columns, *exprs])
    return df.selectExpr(
        [f"{exprs[c]} AS {c}" if c in exprs else f"`{c}`" for c in columns]
    )

"""Profile a large raw extract in bounded memory using sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cells import null_if_missing
from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import distinct_sketch
from starloom.model.extract import RAW_COLUMNS, DEFAULT_FORMAT, ExtractFormat

JOIN_KEYS = ("customer_id", "product_id", "order_id", "city")


def _nullify_missing(
    raw: DataFrame, columns: Sequence[str], form: ExtractFormat
) -> DataFrame:
    return raw.selectExpr(
        [f"{null_if_missing(c, form.missing_tokens)} AS {c}" for c in columns]
    )


def column_profile(raw: DataFrame, form: ExtractFormat = DEFAULT_FORMAT) -> DataFrame:
    """Return each raw column's exact missing and non-missing counts, length range and approximate distinct count."""
    column_stats_sql = ", ".join(
        f"""struct('{column}' AS column_name,
                   count(*) - count({column}) AS missing_cells,
                   count({column}) AS filled_cells,
                   min(length({column})) AS min_length,
                   max(length({column})) AS max_length,
                   hll_sketch_estimate({distinct_sketch(column)}) AS approx_distinct)"""
        for column in RAW_COLUMNS
    )
    profile = _nullify_missing(raw, RAW_COLUMNS, form).selectExpr(
        f"array({column_stats_sql}) AS columns"
    )
    return profile.selectExpr("inline(columns)")


def find_skewed_keys(
    raw: DataFrame,
    columns: Sequence[str] = JOIN_KEYS,
    min_percent: int = 1,
    form: ExtractFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Find values that make up at least ``min_percent`` of a column and would skew a join on it.

    A frequent-items sketch selects at most ``200 / min_percent`` candidates per column, which makes
    them safe to broadcast. A second pass counts only those, so the input is never shuffled by key.
    """
    keys = _nullify_missing(raw, columns, form)
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    sketch = keys.freqItems(list(columns), support=min_percent / 200).toDF(*columns)
    candidates = sketch.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, items)"
    )
    candidates = candidates.selectExpr("column_name", "explode(items) AS key_value")
    cells = keys.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, key_value)"
    )
    return (
        cells.join(F.broadcast(candidates), ["column_name", "key_value"], "left_semi")
        .groupBy("column_name", "key_value")
        .agg(*to_named_columns(approx_rows="count(*)"))
        .withColumn("total_rows", raw.selectExpr("count(*)").scalar())
        .filter(f"approx_rows * 100 >= total_rows * {min_percent}")
    )

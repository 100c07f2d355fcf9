"""Gap filling for sparse time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def fill_gaps(
    df: DataFrame,
    group_column: str,
    period_column: str,
    periods: range,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return a row for each group and period number in ``periods``; added rows have null ``value_columns``.

    The input must have at most one row per group and period, all within ``periods``, which bounds each
    window partition. Every row is exploded into the periods up to the next row, avoiding a calendar join.
    """
    window = f"OVER (PARTITION BY {group_column} ORDER BY {period_column})"
    with_bounds = df.selectExpr(
        group_column,
        *value_columns,
        f"{period_column} AS _own",
        f"if(lag({period_column}) {window} IS NULL, {periods.start}, {period_column}) AS _first",
        f"coalesce(lead({period_column}) {window}, {periods.stop}) - 1 AS _last",
    )
    return with_bounds.selectExpr(
        "*", f"explode(sequence(_first, _last)) AS {period_column}"
    ).selectExpr(
        group_column,
        period_column,
        *(
            f"if({period_column} = _own, {column}, NULL) AS {column}"
            for column in value_columns
        ),
    )

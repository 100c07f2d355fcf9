"""Measure distribution drift between new and stored rows."""

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_sql_list, to_named_columns
from starloom.model.normalized import MEASURES
from starloom.operators.ordering import running_totals
from starloom.operators.staging import checkpoint

CATEGORICAL_COLUMNS = (
    "ship_mode",
    "order_priority",
    "segment",
    "market",
    "country",
    "category",
    "sub_category",
)
_COLUMNS = (*MEASURES, *CATEGORICAL_COLUMNS)


def distribution_drift(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the exact ``distance`` between the two distributions and the ``unseen_rows`` per column.

    Categorical columns use the total variation distance and count new rows with a value never stored.
    Measures use the Kolmogorov-Smirnov distance and count new rows outside the stored range. Both
    metrics are null if either input is empty. Each input is scanned once and reduced to value counts.
    """
    cells = _unpivot_columns(stored, is_new=False).union(
        _unpivot_columns(new, is_new=True)
    )
    counts = checkpoint(
        cells.groupBy("place", "number", "label").agg(
            *to_named_columns(old="count_if(NOT is_new)", new="count_if(is_new)")
        )
    )
    ((n_old, n_new),) = (
        counts.filter("place = 0").selectExpr("sum(old)", "sum(new)").collect()
    )
    column_name_sql = f"array({to_sql_list(_COLUMNS)})[place] AS column_name"
    if not (n_old and n_new):
        column_indices = stored.sparkSession.range(len(_COLUMNS)).toDF("place")
        return column_indices.selectExpr(
            column_name_sql, "double(NULL) AS distance", "bigint(NULL) AS unseen_rows"
        )

    categorical_drift = (
        counts.filter(f"place >= {len(MEASURES)}")
        .groupBy("place")
        .agg(
            *to_named_columns(
                distance=f"sum(abs(old / {n_old} - new / {n_new})) / 2",
                unseen_rows="sum(if(old = 0, new, 0))",
            )
        )
    )
    # The running totals span all measures, so subtract the full row count for each preceding measure.
    cumulative = running_totals(
        counts.filter(f"place < {len(MEASURES)}"),
        ["place", "number"],
        all_old="old",
        all_new="new",
    )
    cumulative = cumulative.selectExpr(
        "*",
        f"all_old - place * {n_old}L AS old_so_far",
        f"all_new - place * {n_new}L AS new_so_far",
    )
    measure_drift = cumulative.groupBy("place").agg(
        *to_named_columns(
            distance=f"max(abs(old_so_far / {n_old} - new_so_far / {n_new}))",
            unseen_rows=f"sum(if(old = 0 AND old_so_far IN (0, {n_old}), new, 0))",
        )
    )
    return categorical_drift.union(measure_drift).selectExpr(
        column_name_sql, "distance", "unseen_rows"
    )


def _unpivot_columns(rows: DataFrame, is_new: bool) -> DataFrame:
    value_exprs = [f"CAST({name} AS decimal(12,2)), NULL" for name in MEASURES] + [
        f"NULL, {name}" for name in CATEGORICAL_COLUMNS
    ]
    stack_args = ", ".join(f"{index}, {expr}" for index, expr in enumerate(value_exprs))
    return rows.selectExpr(
        f"stack({len(value_exprs)}, {stack_args}) AS (place, number, label)",
        f"{is_new} AS is_new",
    )

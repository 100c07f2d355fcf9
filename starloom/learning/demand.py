"""Forecast monthly demand using a linear trend per category and shared multiplicative seasonality."""

from pyspark.sql import DataFrame

from starloom.functions.dates import month_number, month_start
from starloom.functions.sql_text import to_named_columns
from starloom.operators.series import fill_gaps
from starloom.operators.staging import checkpoint


def forecast_year(lines_df: DataFrame, year: int) -> DataFrame:
    """Return forecast and actual monthly demand per category for ``year``, fitting on earlier sales."""
    forecast_start = year * 12
    demand_df = checkpoint(
        lines_df.groupBy(
            "category", *to_named_columns(month_no=month_number("order_date"))
        ).agg(*to_named_columns(quantity="sum(quantity)"))
    )
    train_df = demand_df.filter(f"month_no < {forecast_start}")
    ((history_start,),) = train_df.selectExpr(
        f"coalesce(min(month_no), {forecast_start})"
    ).collect()
    history_df = fill_gaps(
        train_df,
        "category",
        "month_no",
        range(history_start, forecast_start),
        ["quantity"],
    )
    history_df = history_df.fillna(0).selectExpr("*", "month_no % 12 AS season")

    trends_df = _fit_trends(history_df)
    trend_expr = f"greatest(level + slope * (month_no - {(history_start + forecast_start - 1) / 2}D), 0)"
    seasonality_df = (
        history_df.join(trends_df, "category")
        .groupBy("season")
        .agg(
            *to_named_columns(
                factor=f"greatest(coalesce(try_divide(sum(quantity), sum({trend_expr})), 1), 0)"
            )
        )
    )
    horizon_df = trends_df.selectExpr(
        "*",
        f"posexplode(sequence({forecast_start}, {forecast_start + 11})) AS (season, month_no)",
    )
    return (
        horizon_df.join(seasonality_df, "season", "left")
        .join(demand_df, ["category", "month_no"], "left")
        .selectExpr(
            "category",
            f"{month_start('month_no')} AS order_month",
            "coalesce(quantity, 0) AS actual_quantity",
            f"{trend_expr} * coalesce(factor, 1) AS forecast_quantity",
        )
    )


def _fit_trends(history_df: DataFrame) -> DataFrame:
    """Estimate each category's mean demand (``level``) and monthly growth (``slope``).

    The slope is pooled from year-over-year changes within each calendar month. A single regression
    over all months would mistake the seasonal rise toward December for growth.
    """
    season_stats_df = history_df.groupBy("category", "season").agg(
        *to_named_columns(
            months="count(*)",
            quantity="sum(quantity)",
            rise="regr_sxy(quantity, month_no)",
            run="regr_sxx(quantity, month_no)",
        )
    )
    return season_stats_df.groupBy("category").agg(
        *to_named_columns(
            level="sum(quantity) / sum(months)",
            slope="coalesce(try_divide(sum(rise), sum(run)), 0)",
        )
    )

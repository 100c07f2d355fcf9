"""Test that approximate aggregates stay within error bounds and models beat baselines on holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.catalog import QUERIES
from starloom.learning import categories, clusters, demand, losses, shipping_costs
from starloom.model.normalized import NORMALIZED
from starloom.operators.staging import checkpoint, checkpoint_with_count
from starloom.plans.cleaning import loadable_rows
from starloom.reports.sales import sold_lines
from starloom.sources.data_folder import DataFolder
from tests.support import (
    assert_tables_equal,
    run_reference_query,
    create_extract_df,
    create_df,
    collect_sorted,
)

CUTOFF = date(2023, 1, 1)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_profile_is_exact_except_distinct_counts_within_five_percent(spark, large_dir):
    profile_df = QUERIES["approx_extract_profile"](spark, large_dir).transform(
        checkpoint
    )
    exact = run_reference_query(large_dir, "exact_extract_profile")
    assert_tables_equal(
        profile_df.drop("approx_distinct"), exact.drop_columns("distinct_cells")
    )
    estimates = dict(
        collect_sorted(profile_df.select("column_name", "approx_distinct"))
    )
    for row in exact.to_pylist():
        assert estimates[row["column_name"]] == pytest.approx(
            row["distinct_cells"], rel=0.05, abs=2
        )


def test_merged_sketches_count_each_customer_once(spark, large_dir):
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(QUERIES["approx_active_customers"](spark, large_dir))
    }
    assert estimates == {
        (row["market"], row["period"]): (
            row["order_count"],
            pytest.approx(row["customers"], rel=0.05, abs=2),
        )
        for row in run_reference_query(large_dir, "exact_active_customers").to_pylist()
    }


@pytest.mark.parametrize("data", ["large_dir", "odd_dir"])
def test_approx_quantiles_are_order_values_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(
            QUERIES["approx_order_value_quantiles"](spark, data_dir)
        )
    }
    groups = run_reference_query(data_dir, "sorted_order_values").to_pylist()
    assert len(estimates) == len(groups)
    for market, year, values in (group.values() for group in groups):
        count, *quantiles = estimates[market, year]
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_loss_probabilities_beat_base_rate(spark, medium_dir):
    assert (
        checkpoint_with_count(spark.range(3))[1] == 3
    ), "counting rows first must leave the session fit for models"
    lines = run_reference_query(medium_dir, "sold_lines").to_pandas()
    train = lines[lines.order_date < CUTOFF]
    holdout = lines[lines.order_date >= CUTOFF]
    scored = QUERIES["predict_loss_lines"](spark, medium_dir).toPandas()
    assert sorted(zip(scored.line_id, scored.is_loss)) == sorted(
        zip(holdout.line_id, holdout.profit < 0)
    )
    assert scored.loss_probability.between(0, 1).all()
    brier_score = ((scored.loss_probability - scored.is_loss) ** 2).mean()
    assert (
        brier_score <= 0.6 * (((train.profit < 0).mean() - scored.is_loss) ** 2).mean()
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir):
    lines_df = sold_lines(DataFolder(spark, odd_dir)).transform(checkpoint)
    for predict, measure, label_col in (
        (lambda df: losses.predict_loss_probabilities(df, CUTOFF), "profit", "is_loss"),
        (
            lambda df: demand.forecast_year(df, CUTOFF.year),
            "quantity",
            "actual_quantity",
        ),
    ):
        altered_df = lines_df.withColumn(
            measure, F.expr(f"if(order_date < '{CUTOFF}', {measure}, 1 - {measure})")
        )
        before, after = (
            [row[-1] for row in collect_sorted(predict(df).drop(label_col))]
            for df in (lines_df, altered_df)
        )
        assert before and before == pytest.approx(after, abs=1e-6)


@pytest.mark.parametrize(
    ("history", "probability"), [("false", 0), ("profit < 0", 1), ("profit >= 0", 0)]
)
def test_loss_model_falls_back_to_base_rate_without_both_classes(
    spark, odd_dir, history, probability
):
    lines_df = sold_lines(DataFolder(spark, odd_dir)).where(
        f"order_date >= '{CUTOFF}' OR {history}"
    )
    assert {
        row.loss_probability
        for row in losses.predict_loss_probabilities(lines_df, CUTOFF).collect()
    } == {probability}


def test_shipping_estimates_beat_median_baseline(spark, medium_dir):
    historical_costs = (
        run_reference_query(medium_dir, "order_line_join")
        .to_pandas()
        .shipping_cost.astype(float)
    )
    costs = (
        QUERIES["estimate_shipping_cost"](spark, medium_dir)
        .toPandas()
        .astype({"stated_cost": float})
    )
    loadable = run_reference_query(medium_dir, "loadable_rows").to_pandas()
    assert dict(zip(costs.row_pos, costs.stated_cost.fillna(0))) == dict(
        zip(loadable.row_pos, loadable.shipping_cost.astype(float))
    )
    assert (
        costs.stated_cost.isna().any()
        and costs.estimated_cost.between(0, np.inf, "left").all()
    )
    labelled = costs[costs.stated_cost > 0]
    mae = (labelled.estimated_cost - labelled.stated_cost).abs().mean()
    assert (
        mae
        <= 0.7
        * (historical_costs[historical_costs > 0].median() - labelled.stated_cost)
        .abs()
        .mean()
    )


def test_shipping_estimates_ignore_stated_cost_and_handle_outliers(spark, odd_dir):
    outlier = {
        "ship_mode": "Rocket",
        "sales": "-9e9",
        "quantity": "-2147483648",
        "discount": "999",
    }
    raw_df = create_extract_df(
        spark,
        {"shipping_cost": "0"},
        {"shipping_cost": "free"},
        {"shipping_cost": "5e7"},
        outlier,
    )
    _, stated, estimated = zip(
        *collect_sorted(
            shipping_costs.estimate_costs(raw_df, DataFolder(spark, odd_dir))
        )
    )
    assert stated == (0, None, 5e7, 0.75)
    assert len(set(estimated[:3])) == 1 and 0 <= estimated[3] < np.inf


def test_shipping_estimates_increase_with_sales_beyond_training_range(
    spark, medium_dir
):
    raw_df = create_extract_df(
        spark, {"sales": "1e7"}, {"sales": "1e8"}, {"sales": "1e9"}
    )
    _, _, estimated = zip(
        *collect_sorted(
            shipping_costs.estimate_costs(raw_df, DataFolder(spark, medium_dir))
        )
    )
    assert estimated[0] < estimated[1] < estimated[2]


@pytest.mark.parametrize(
    ("data", "accuracy"), [("medium_dir", 0.4), ("large_dir", 0.75)]
)
def test_category_suggestions_meet_accuracy_threshold(spark, request, data, accuracy):
    data_dir = request.getfixturevalue(data)
    existing_products = run_reference_query(data_dir, "dim_product").to_pandas()
    known_categories = set(
        zip(existing_products.category, existing_products.sub_category)
    )
    suggestions = collect_sorted(QUERIES["classify_new_products"](spark, data_dir))
    assert all(row[3:] in known_categories for row in suggestions)
    assert not {row[0] for row in suggestions} & set(existing_products.product_id)
    assert (
        np.mean(
            [row[1:3] == row[3:] for row in suggestions if row[1:3] in known_categories]
        )
        >= accuracy
    )


def test_blank_product_name_gets_suggestion_unless_training_data_is_empty(
    spark, odd_dir
):
    raw_df = create_extract_df(spark, {"product_id": "new", "product_name": " "})
    (row,) = collect_sorted(
        categories.suggest_categories(loadable_rows(raw_df), DataFolder(spark, odd_dir))
    )
    assert None not in row
    empty_tables = {table: table.empty(spark) for table in NORMALIZED}
    assert collect_sorted(
        categories.suggest_categories(loadable_rows(raw_df), empty_tables)
    ) == [(*row[:3], None, None)]
    assert collect_sorted(shipping_costs.estimate_costs(raw_df, empty_tables)) == [
        (10, 0.75, 0.0)
    ]


def test_clusters_are_compact_and_converged(spark, medium_dir):
    clustered_df = QUERIES["cluster_customers"](spark, medium_dir)
    assert_tables_equal(
        clustered_df.drop("cluster_no"),
        run_reference_query(medium_dir, "customer_activity"),
    )
    rows = np.array([row[1:] for row in collect_sorted(clustered_df)], dtype=float)
    points, labels = np.log1p(rows[:, :3].clip(0)), rows[:, 3].astype(int)
    points = (points - points.mean(0)) / points.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("orders", [[], [1], [1, 1, 9]])
def test_fewer_customers_than_clusters(spark, orders):
    schema = "recency_days int, order_count bigint, total_sales double"
    clustered_df = clusters.assign_behaviour_clusters(
        create_df(spark, schema, [(0, count, -5.0) for count in orders])
    )
    assert len({row.cluster_no for row in clustered_df.collect()}) == len(set(orders))


@pytest.mark.parametrize(("data", "factor"), [("medium_dir", 0.95), ("large_dir", 0.6)])
def test_forecast_beats_mean_baseline(spark, request, data, factor):
    data_dir = request.getfixturevalue(data)
    lines = (
        run_reference_query(data_dir, "sold_lines")
        .select(["category", "order_date", "quantity"])
        .to_pandas()
    )
    train = lines[lines.order_date < CUTOFF]
    start = train.order_date.min()
    monthly_mean = train.groupby("category").quantity.sum() / (
        (CUTOFF.year - start.year) * 12 - start.month + 1
    )
    actual = lines.groupby(
        ["category", lines.order_date.map(lambda day: day.replace(day=1))]
    ).quantity.sum()

    forecast = collect_sorted(QUERIES["forecast_category_demand"](spark, data_dir))
    keys = [
        (category, date(CUTOFF.year, month, 1))
        for category in monthly_mean.index
        for month in range(1, 13)
    ]
    assert [row[:3] for row in forecast] == [(*key, actual.get(key, 0)) for key in keys]
    error = sum(abs(observed - predicted) for _, _, observed, predicted in forecast)
    assert error <= factor * sum(
        abs(observed - monthly_mean[category]) for category, _, observed, _ in forecast
    )

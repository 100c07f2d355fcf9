"""Test the query plan properties that determine scalability on a cluster."""

import re

import pytest

from starloom.catalog import QUERIES
from starloom.model.extract import EXTRACT_ROWS
from starloom.model.normalized import ORDER_LINES
from starloom.operators.lookups import first_per_key, resolve_surrogate_key
from starloom.operators.ordering import number_rows
from starloom.plans import cleaning, dimensions, facts
from starloom.plans.customer_history import build_history
from starloom.quality import cell_checks
from starloom.sources.data_folder import DataFolder

ROWS = 90_000


def get_query_plan(df, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def get_max_partition_share(df) -> float:
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where one customer has a third of the rows, each with a different name."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id AS row_pos",
        "string(if(id % 3 = 0, 0, id)) AS customer_id",
        "md5(string(id)) AS customer_name",
        "'Home' AS segment",
        "date_from_unix_date(int(id % 400)) AS order_date",
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_row_numbering_and_history_spread_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_share(number_rows(skewed, ["customer_id", "row_pos"], "id"))
        < 0.2
    )
    assert get_max_partition_share(build_history(skewed)) < 0.2


@pytest.mark.usefixtures("like_a_cluster")
def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    configured, skewed, capsys
):
    dim_df = skewed.selectExpr("customer_id", "row_pos AS customer_key")
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(settings):
        resolved_df = resolve_surrogate_key(
            skewed, dim_df, ["customer_id"], "customer_key"
        )
        totals_df = resolved_df.groupBy("customer_id").agg(
            {"customer_key": "sum", "customer_name": "max"}
        )
        totals_df.collect()
    assert "skew=true" in get_query_plan(totals_df, capsys)


def test_first_per_key_uses_partial_aggregation_before_shuffle(skewed, capsys):
    plan = get_query_plan(
        first_per_key(skewed, ["customer_id"], ["row_pos"], ["segment"]), capsys
    )
    assert plan.index("Exchange") < plan.index("partial_min_by")


@pytest.mark.parametrize(
    "step",
    [
        cleaning.clean_extract,
        cleaning.loadable_rows,
        cleaning.screen_rows,
        cell_checks.defaulted_measures,
        cell_checks.missing_required_text,
        cell_checks.values_over_limit,
    ],
)
def test_cleaning_parses_once_and_stays_under_jit_method_size_limit(
    spark, configured, sample_dir, capsys, step
):
    with configured(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.debug.maxToStringFields": "500",
        }
    ):
        df = step(DataFolder(spark, sample_dir)[EXTRACT_ROWS])
        assert get_query_plan(df, capsys).count("regexp_replace(order_date") == 1
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, capsys, "codegen")
        )
    assert max(map(int, method_sizes)) < 8000


def test_reports_prune_unused_columns(spark, sample_dir, capsys):
    plan = get_query_plan(
        QUERIES["daily_moving_sales"](spark, sample_dir), capsys, "formatted"
    )
    assert (
        "ReadSchema: struct<order_id:string,product_id:string,sales:decimal(12,2)>"
        in plan
    )
    assert "ReadSchema: struct<customer_id:string>" in plan


@pytest.mark.usefixtures("like_a_cluster")
def test_fact_resolution_avoids_broadcast_single_partition_and_python_udfs(
    spark, sample_dir, capsys
):
    source = DataFolder(spark, sample_dir)
    plan = get_query_plan(
        facts.resolve_lines(
            source[ORDER_LINES], source, dimensions.build_dimensions(source)
        ),
        capsys,
    )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)

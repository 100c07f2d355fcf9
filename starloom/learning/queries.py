"""Entry points that train and apply each model on a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.learning import categories, clusters, demand, losses, shipping_costs
from starloom.model.extract import EXTRACT_ROWS
from starloom.plans.queries import loadable_extract
from starloom.reports.sales import customer_activity, sold_lines
from starloom.sources.data_folder import DataFolder

# Models are trained on orders before this year and evaluated on orders from this year onward.
HOLDOUT_YEAR = 2023


def predict_loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted loss probability and actual outcome for each holdout line."""
    return losses.predict_loss_probabilities(
        sold_lines(DataFolder(spark, data_dir)), date(HOLDOUT_YEAR, 1, 1)
    )


def estimate_shipping_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stated and estimated shipping cost for each loadable extract row."""
    tables = DataFolder(spark, data_dir)
    return shipping_costs.estimate_costs(tables[EXTRACT_ROWS], tables)


def classify_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each new product in the extract based on its name."""
    return categories.suggest_categories(
        loadable_extract(spark, data_dir), DataFolder(spark, data_dir)
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by buying behaviour."""
    return clusters.assign_behaviour_clusters(
        customer_activity(DataFolder(spark, data_dir))
    )


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly demand per category for the holdout year."""
    return demand.forecast_year(sold_lines(DataFolder(spark, data_dir)), HOLDOUT_YEAR)

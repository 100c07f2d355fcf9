"""Entry points for running data quality checks on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model.extract import EXTRACT_ROWS
from starloom.model.star import DIM_CUSTOMER
from starloom.plans.queries import loadable_extract
from starloom.quality import (
    cell_checks,
    conflicts,
    dependencies,
    drift,
    profiles,
    reconciliation,
    stored_checks,
)
from starloom.reports.sales import sold_lines
from starloom.sources.csv_extract import header_report
from starloom.sources.data_folder import DataFolder


def extract_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived CSV file's found, renamed and defaulted columns, and whether it is loadable."""
    return header_report(DataFolder(spark, data_dir).csv_headers())


def invalid_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date values and rows dropped during cleaning, and report the remaining date range."""
    return cell_checks.invalid_dates(DataFolder(spark, data_dir)[EXTRACT_ROWS])


def defaulted_measure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per market, the measure values that the load silently replaces with defaults."""
    return cell_checks.defaulted_measures(DataFolder(spark, data_dir)[EXTRACT_ROWS])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming values that would violate each required column's NOT NULL constraint."""
    return cell_checks.missing_required_text(DataFolder(spark, data_dir)[EXTRACT_ROWS])


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that exceed their column's length or numeric limit."""
    return cell_checks.values_over_limit(DataFolder(spark, data_dir)[EXTRACT_ROWS])


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, value lengths and approximate distinct count of each extract column."""
    return profiles.column_profile(DataFolder(spark, data_dir)[EXTRACT_ROWS])


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed keys: customers, products, orders and cities with at least 1% of the extract rows."""
    return profiles.find_skewed_keys(DataFolder(spark, data_dir)[EXTRACT_ROWS])


def first_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and orders with conflicting values across extract rows."""
    return conflicts.find_conflicting_values(loadable_extract(spark, data_dir))


def resent_order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders resent in the extract with their stored headers and lines."""
    return conflicts.compare_resent_orders(
        loadable_extract(spark, data_dir), DataFolder(spark, data_dir)
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies between the extract's text and date columns."""
    return dependencies.column_dependencies(loadable_extract(spark, data_dir))


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the extract and the stored facts."""
    return drift.distribution_drift(
        sold_lines(DataFolder(spark, data_dir)), loadable_extract(spark, data_dir)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the stored tables and the extract."""
    return stored_checks.find_duplicate_natural_keys(DataFolder(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the stored tables that have no parent row."""
    return stored_checks.find_missing_parents(DataFolder(spark, data_dir))


def check_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps, inverted intervals and wrong current flags in the stored customer history."""
    return stored_checks.find_history_problems(
        DataFolder(spark, data_dir)[DIM_CUSTOMER]
    )


def ambiguous_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with multiple lookup matches and count the orders reassigned as a result."""
    return stored_checks.ambiguous_places(DataFolder(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order line counts and sales between the normalized and star layers."""
    return reconciliation.reconcile_by_month(DataFolder(spark, data_dir))


def first_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten reject reasons for lines resolved against the stored customer history."""
    tables = DataFolder(spark, data_dir)
    return reconciliation.first_skip_reasons(tables, tables[DIM_CUSTOMER])

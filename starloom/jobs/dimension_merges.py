"""Slowly changing dimension (SCD) merges of product and customer data from a new extract."""

from pyspark.sql import DataFrame

from starloom.jobs.report import LoadReport, log_report
from starloom.model.star import DIM_CUSTOMER, DIM_PRODUCT
from starloom.plans import customer_history, dimensions
from starloom.sources.layer import Layer


def upsert_products(extract_df: DataFrame, star: Layer) -> LoadReport:
    """Upsert each product's latest name, category and supplier, preserving its surrogate key (SCD Type 1)."""
    max_key = star.highest_id(DIM_PRODUCT)
    changes_df = dimensions.build_product_upserts(
        extract_df, star[DIM_PRODUCT], max_key
    )
    row_counts = star.commit(upsert={DIM_PRODUCT: changes_df})
    inserted_count = star.highest_id(DIM_PRODUCT) - max_key
    metrics = {
        "inserted": inserted_count,
        "updated": row_counts[DIM_PRODUCT] - inserted_count,
    }
    return log_report("upsert products", row_counts, figures=metrics)


def merge_customer_history(extract_df: DataFrame, star: Layer) -> LoadReport:
    """Insert new customer versions and close the versions they supersede (SCD Type 2)."""
    existing_df = star[DIM_CUSTOMER]
    max_key = star.highest_id(DIM_CUSTOMER)
    new_versions_df = customer_history.build_new_versions(
        extract_df, existing_df, max_key
    )
    changes_df = new_versions_df.unionByName(
        customer_history.close_superseded_versions(existing_df, new_versions_df)
    )
    row_counts = star.commit(upsert={DIM_CUSTOMER: changes_df})
    inserted_count = star.highest_id(DIM_CUSTOMER) - max_key
    metrics = {
        "inserted": inserted_count,
        "closed": row_counts[DIM_CUSTOMER] - inserted_count,
    }
    return log_report("merge customer history", row_counts, figures=metrics)

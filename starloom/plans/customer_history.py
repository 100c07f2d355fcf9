"""SCD Type 2 customer history, derived from the customer names and segments in the extract."""

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.model.star import DIM_CUSTOMER
from starloom.operators.history import chain_versions, first_seen, join_point_in_time
from starloom.operators.lookups import anti_join, first_per_key, join_lookup

TRACKED_COLUMNS = ("customer_name", "segment")
STATE_COLUMNS = ("customer_id", *TRACKED_COLUMNS)


def chain_customer_versions(
    version_starts: DataFrame, key_offset: int = 0
) -> DataFrame:
    """Convert customer states with a ``valid_from`` into consecutive versions with surrogate keys."""
    return chain_versions(
        version_starts, "customer_id", TRACKED_COLUMNS, DIM_CUSTOMER.id, key_offset
    )


def build_history(df: DataFrame) -> DataFrame:
    """Build one version per distinct state, valid from its earliest order date. A, B, A yields A, then B."""
    return chain_customer_versions(first_seen(df, STATE_COLUMNS, "order_date"))


def build_runs(df: DataFrame) -> DataFrame:
    """Build one version per run of successive order dates with the same state. A, B, A yields three versions.

    Each day's state comes from its first row. With one row per customer and day, the date range
    bounds each window partition, however many rows the customer has.
    """
    daily_states = first_per_key(
        df, ["customer_id", "order_date"], ["row_pos"], TRACKED_COLUMNS
    )
    window = "OVER (PARTITION BY customer_id ORDER BY order_date)"
    state = f"struct({', '.join(TRACKED_COLUMNS)})"
    run_starts = daily_states.selectExpr(
        "*",
        f"NOT {state} <=> lag({state}) {window} AS starts_run",
        f"row_number() {window} AS day_no",
        "count(*) OVER (PARTITION BY customer_id) AS all_days",
    ).filter("starts_run")
    return run_starts.selectExpr(
        *STATE_COLUMNS,
        "order_date AS valid_from",
        f"date_sub(lead(order_date) {window}, 1) AS valid_to",
        f"int(lead(order_date) {window} IS NULL) AS is_current",
        f"row_number() {window} AS version_no",
        f"coalesce(lead(day_no) {window}, all_days + 1) - day_no AS order_days",
    )


def build_new_versions(df: DataFrame, existing: DataFrame, max_key: int) -> DataFrame:
    """Build versions for new states observed after the start of the customer's latest existing version."""
    latest_starts = existing.groupBy("customer_id").agg(
        *to_named_columns(latest_start="max(valid_from)")
    )
    observed_states = df.select(*STATE_COLUMNS, "order_date").distinct()
    newer_states = join_lookup(observed_states, latest_starts, ["customer_id"]).filter(
        "latest_start IS NULL OR order_date > latest_start"
    )
    return chain_customer_versions(
        anti_join(
            first_seen(newer_states, STATE_COLUMNS, "order_date"),
            existing,
            STATE_COLUMNS,
        ),
        max_key,
    )


def close_superseded_versions(
    existing: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Close the open versions superseded by ``new_versions``, returning only the updated rows."""
    first_new_starts = new_versions.groupBy("customer_id").agg(
        *to_named_columns(first_new="min(valid_from)")
    )
    open_versions = existing.filter("valid_to IS NULL OR is_current != 0")
    return join_lookup(
        open_versions, first_new_starts, ["customer_id"], "inner"
    ).selectExpr(
        "customer_key",
        *STATE_COLUMNS,
        "valid_from",
        "coalesce(valid_to, date_sub(first_new, 1)) AS valid_to",
        "0 AS is_current",
    )


def backdate_first_versions(existing: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Backdate and return the first version of each customer with an earlier ``valid_from`` in ``start_dates``."""
    other_columns = [
        column for column in DIM_CUSTOMER.columns if column != "customer_id"
    ]
    first_versions = first_per_key(
        existing, ["customer_id"], ["valid_from", "customer_key"], other_columns
    )
    joined = first_versions.withColumnRenamed("valid_from", "stored_from").join(
        start_dates.select("customer_id", "valid_from"), "customer_id"
    )
    return DIM_CUSTOMER.conform(joined.filter("valid_from < stored_from"))


def repair_versions(existing: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate versions by customer and start date, and remove gaps and overlaps from the first order onward.

    Among duplicates, a version that does not end before it starts is preferred, then the lowest
    key. With one version per customer and day, the date range bounds each window partition.
    """
    tie_breakers = ["coalesce(valid_to < valid_from, false)", "customer_key"]
    deduplicated = first_per_key(
        existing,
        ["customer_id", "valid_from"],
        tie_breakers,
        ["customer_key", *TRACKED_COLUMNS],
    )
    first_orders = orders.groupBy("customer_id").agg(
        *to_named_columns(first_order="min(order_date)")
    )
    window = "OVER (PARTITION BY customer_id ORDER BY valid_from)"
    return join_lookup(deduplicated, first_orders, ["customer_id"]).selectExpr(
        "customer_key",
        *STATE_COLUMNS,
        f"if(row_number() {window} = 1, least(valid_from, first_order), valid_from) AS valid_from",
        f"date_sub(lead(valid_from) {window}, 1) AS valid_to",
        f"int(lead(valid_from) {window} IS NULL) AS is_current",
    )


def join_version_at_order_date(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the customer's surrogate key, name and segment as of each order's date."""
    return join_point_in_time(
        orders, versions, "customer_id", "order_date", DIM_CUSTOMER.id, TRACKED_COLUMNS
    )


def count_versions_and_customers(versions: DataFrame) -> dict[str, int]:
    """Count the versions and distinct customers in a history."""
    counts = versions.selectExpr(
        "count(*) AS versions", "count(DISTINCT customer_id) AS customers"
    )
    return counts.collect()[0].asDict()

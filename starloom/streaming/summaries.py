"""Streaming jobs that maintain summary tables, updating existing rows when late data arrives.

These jobs set no watermark because late rows must never be dropped. Each micro-batch
upserts only the affected keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import MONEY
from starloom.model.normalized import ORDERS
from starloom.model.star import DIM_CUSTOMER
from starloom.model.table import Field, Table, text
from starloom.operators.history import first_seen
from starloom.operators.lookups import anti_join, join_lookup
from starloom.operators.staging import checkpoint
from starloom.plans import customer_history
from starloom.plans.cleaning import validate_rows, loadable_rows
from starloom.sources.layer import Layer
from starloom.streaming.sink import CommitMetadata, layer_sink

# A row is late if it arrives more than this many days after its order date.
LATE_AFTER_DAYS = 30
MONITOR_DAYS = 7

_HEADER_COLUMNS = (
    "customer_id",
    "ship_mode",
    "order_priority",
    "order_date",
    "ship_date",
)


def _build_count_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "bigint") for name in names)


ORDER_HEADERS = Table(
    "order_headers",
    (
        ORDERS["order_id"],
        Field("first_row_pos", "bigint"),
        *(
            Field(name, "date" if name.endswith("_date") else "string")
            for name in _HEADER_COLUMNS
        ),
        Field("line_count", "bigint"),
        Field("total_sales", MONEY),
        Field("last_arrived_at", "timestamp_ntz"),
    ),
    key=("order_id",),
)

DAILY_SALES = Table(
    "daily_sales",
    (
        Field("order_date", "date"),
        text("market"),
        text("category"),
        *_build_count_fields("line_count", "total_quantity"),
        Field("total_sales", MONEY),
        Field("total_profit", MONEY),
        Field("late_lines", "bigint"),
    ),
    key=("order_date", "market", "category"),
)

CUSTOMER_STATES = Table(
    "customer_states", DIM_CUSTOMER.fields[1:], key=customer_history.STATE_COLUMNS
)

DELIVERIES = Table(
    "deliveries",
    (
        Field("arrived_at", "timestamp_ntz"),
        *_build_count_fields("rows_received", "bad_date_rows", "other_rejects"),
    ),
    key=("arrived_at",),
)

ARRIVAL_WINDOWS = Table(
    "arrival_windows",
    (
        Field("window_start", "date"),
        *_build_count_fields(
            "rows_received", "deliveries", "bad_date_rows", "other_rejects"
        ),
        Field("reject_share", "double"),
    ),
    key=("window_start",),
)


def _build_upsert_writer(
    aggregated_df: DataFrame, table: Table, layer: Layer
) -> DataStreamWriter:
    layer.ensure([table])
    return layer_sink(
        aggregated_df,
        layer,
        lambda batch_df, metadata: layer.commit(
            upsert={table: batch_df}, marks=metadata
        ),
        output_mode="update",
    )


def order_headers(feed: DataFrame, layer: Layer) -> DataStreamWriter:
    """Upsert each order's totals and header, taken from its lowest ``row_pos`` regardless of arrival order."""
    aggregations = to_named_columns(
        first=f"min((row_pos AS first_row_pos, {', '.join(_HEADER_COLUMNS)}))",
        line_count="count(*)",
        total_sales="sum(sales)",
        last_arrived_at="max(arrived_at)",
    )
    orders = (
        loadable_rows(feed)
        .groupBy("order_id")
        .agg(*aggregations)
        .selectExpr("*", "first.*")
    )
    return _build_upsert_writer(orders, ORDER_HEADERS, layer)


def daily_sales(feed: DataFrame, layer: Layer) -> DataStreamWriter:
    """Aggregate sales by order date, market and category, with a count of late-arriving lines."""
    aggregations = to_named_columns(
        line_count="count(*)",
        total_quantity="sum(quantity)",
        total_sales="sum(sales)",
        total_profit="sum(profit)",
        late_lines=f"count_if(datediff(date(arrived_at), order_date) > {LATE_AFTER_DAYS})",
    )
    daily_totals = loadable_rows(feed).groupBy(*DAILY_SALES.key).agg(*aggregations)
    return _build_upsert_writer(daily_totals, DAILY_SALES, layer)


def customer_states(feed: DataFrame, layer: Layer) -> DataStreamWriter:
    """Maintain SCD Type 2 customer history, rebuilding the versions of each customer in a micro-batch.

    The target table is the only state needed, as it holds each version's earliest order date.
    """
    layer.ensure([CUSTOMER_STATES])
    state_columns = customer_history.STATE_COLUMNS

    def commit_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        incoming_df = checkpoint(first_seen(batch_df, state_columns, "order_date"))
        customer_ids = incoming_df.select("customer_id").distinct()
        existing_df = join_lookup(
            layer[CUSTOMER_STATES], customer_ids, ["customer_id"], "left_semi"
        )
        version_starts = first_seen(
            incoming_df.union(existing_df.select(*incoming_df.columns)),
            state_columns,
            "valid_from",
        )
        changes_df = CUSTOMER_STATES.conform(
            customer_history.chain_customer_versions(version_starts)
        ).subtract(existing_df)
        layer.commit(upsert={CUSTOMER_STATES: changes_df}, marks=metadata)

    return layer_sink(
        loadable_rows(feed).select(*state_columns, "order_date"), layer, commit_batch
    )


def arrival_monitor(feed: DataFrame, layer: Layer) -> DataStreamWriter:
    """Track volume and reject rate over sliding arrival-time windows that start every midnight.

    The stream pre-aggregates by delivery, so only deliveries, not rows, are exploded into windows,
    and counting them needs no distinct count of arrival times.
    """
    layer.ensure([DELIVERIES, ARRIVAL_WINDOWS])
    count_exprs = {
        "rows_received": "count(*)",
        "bad_date_rows": "count_if(reason = 'bad_date')",
        "other_rejects": "count_if(reason != 'bad_date')",
    }

    def assign_windows(deliveries: DataFrame) -> DataFrame:
        windowed_df = deliveries.selectExpr(
            "*", f"window(arrived_at, '{MONITOR_DAYS} days', '1 day')"
        )
        return windowed_df.selectExpr(
            "date(window.start) AS window_start", *count_exprs
        )

    def commit_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        batch_df = checkpoint(batch_df)
        deliveries = anti_join(layer[DELIVERIES], batch_df, DELIVERIES.key).unionByName(
            batch_df
        )
        windows = (
            assign_windows(deliveries)
            .groupBy("window_start")
            .agg(
                *to_named_columns(
                    deliveries="count(*)",
                    **{name: f"sum({name})" for name in count_exprs},
                )
            )
            .join(
                assign_windows(batch_df).select("window_start").distinct(),
                "window_start",
            )
            .selectExpr(
                "*", "(bad_date_rows + other_rejects) / rows_received AS reject_share"
            )
        )
        layer.commit(
            upsert={DELIVERIES: batch_df, ARRIVAL_WINDOWS: windows}, marks=metadata
        )

    delivery_counts = (
        validate_rows(feed).groupBy("arrived_at").agg(*to_named_columns(**count_exprs))
    )
    return layer_sink(delivery_counts, layer, commit_batch, output_mode="update")

"""Run the streaming jobs by replaying a data folder.

The folder's feed is written to a scratch landing directory in batches. After each batch, the job
restarts from its checkpoint and stops once it has caught up, as it would under a scheduler. Each
query reads back and returns the resulting table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.sql_text import to_named_columns
from starloom.jobs.layers import (
    create_scratch_layer,
    create_scratch_warehouse,
    import_tables,
)
from starloom.jobs.queries import build_stored_dimensions
from starloom.jobs.trial_lookups import RESOLVED_ROWS, UNRESOLVED_ROWS
from starloom.model.extract import (
    ACCEPTED_ROWS,
    EXTRACT_CSV,
    EXTRACT_ROWS,
    QUARANTINED_ROWS,
)
from starloom.model.normalized import MEASURES, ORDER_LINES, SUPPLIERS
from starloom.model.star import DIM_LOCATION, DIM_PRODUCT
from starloom.operators.staging import scratch_path
from starloom.sources.csv_records import restore_files
from starloom.sources.data_folder import DataFolder
from starloom.sources.layer import Layer
from starloom.streaming import summaries
from starloom.streaming.sink import run_available_now, read_extract_stream


def replay_feed(
    source: DataFolder, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Run a job over the extract rows in two consecutive batches, split at the approximate median ``row_pos``."""
    spark = source.spark
    extract_df = source[EXTRACT_ROWS]
    landing_dir = scratch_path(spark, "inbox")
    ((median_pos,),) = extract_df.selectExpr(
        "coalesce(percentile_approx(row_pos, 0.5, 100), 0)"
    ).collect()
    for batch_filter in (f"row_pos <= {median_pos}", f"row_pos > {median_pos}"):
        extract_df.filter(batch_filter).write.mode("append").parquet(landing_dir)
        run_available_now(spark, job(read_extract_stream(spark, landing_dir)))


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Layer], DataStreamWriter],
) -> Layer:
    layer = create_scratch_layer(spark)
    replay_feed(DataFolder(spark, data_dir), lambda feed: job(feed, layer))
    return layer


def stream_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order headers maintained incrementally from streamed order lines."""
    return _replay_stream(spark, data_dir, summaries.order_headers)[
        summaries.ORDER_HEADERS
    ]


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by market and category, updated for late-arriving rows."""
    return _replay_stream(spark, data_dir, summaries.daily_sales)[summaries.DAILY_SALES]


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, corrected for late-arriving orders."""
    return _replay_stream(spark, data_dir, summaries.customer_states)[
        summaries.CUSTOMER_STATES
    ]


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's volume and reject rate over sliding seven-day windows."""
    return _replay_stream(spark, data_dir, summaries.arrival_monitor)[
        summaries.ARRIVAL_WINDOWS
    ]

"""Read the feed as a stream and commit micro-batches to a layer exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.model.extract import EXTRACT_ROWS
from starloom.sources.layer import Layer

CommitMetadata = Mapping[str, object]

_LAST_BATCH_KEY = "stream: last batch"

# Late rows are always accepted, so state is never evicted and must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_extract_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream extract rows from the Parquet files arriving in ``landing_dir``."""
    return spark.readStream.schema(EXTRACT_ROWS.schema).parquet(landing_dir)


def layer_sink(
    stream: DataFrame,
    layer: Layer,
    commit_batch: Callable[[DataFrame, CommitMetadata], object],
    output_mode: str = "append",
    after_batch: Callable[[], object] = lambda: None,
) -> DataStreamWriter:
    """Pass each micro-batch to ``commit_batch``, which must commit it to the layer with the given metadata.

    This saves the batch ID in the same commit as the rows, so a batch that Spark replays after a
    crash is detected and skipped. ``after_batch`` also runs for skipped batches. The streaming
    checkpoint is stored inside the layer, so only one stream can write to a layer.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > layer.marks.get(_LAST_BATCH_KEY, -1):
            commit_batch(batch_df, {_LAST_BATCH_KEY: batch_id})
        else:
            # Spark commits its state store only if the batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
        after_batch()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{layer.path}/_stream")


def start(
    spark: SparkSession, writer: DataStreamWriter, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if no interval is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _temporary_defaults(spark, STATE_SETTINGS):
        return writer.trigger(**trigger).start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    start(spark, writer).awaitTermination()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set in the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)

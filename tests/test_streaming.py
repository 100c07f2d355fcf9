"""Test that streaming jobs produce the same tables regardless of batching, input order or crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.jobs.layers import create_scratch_layer
from starloom.sources.data_folder import DataFolder
from starloom.sources.layer import Layer
from starloom.streaming import queries, summaries
from starloom.streaming.sink import (
    STATE_SETTINGS,
    run_available_now,
    read_extract_stream,
)
from tests.support import assert_tables_equal, run_reference_query


@pytest.fixture
def rough_replay(spark, tmp_path, monkeypatch):
    """Patch `replay_feed` to deliver rows in random order and crash once after and once before a commit."""
    original_publish = Layer._publish

    def run_with_crash(job, after_commit: bool) -> None:
        writer = job(read_extract_stream(spark, str(tmp_path)))

        def failing_publish(layer, *args):
            if after_commit:
                original_publish(layer, *args)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Layer, "_publish", failing_publish)
            run_available_now(spark, writer)

    def replay_with_crashes(source, job):
        rows = pq.read_table(f"{source.path}/extract_rows.parquet")
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
        for batch_number, batch_indices in enumerate(
            [shuffled_indices[:100], shuffled_indices[100:]]
        ):
            pq.write_table(
                rows.take(batch_indices), tmp_path / f"{batch_number}.parquet"
            )
            run_with_crash(job, after_commit=batch_number == 0)
        run_available_now(spark, job(read_extract_stream(spark, str(tmp_path))))

    monkeypatch.setattr(queries, "replay_feed", replay_with_crashes)


@pytest.mark.usefixtures("rough_replay")
@pytest.mark.parametrize(
    "name",
    [
        "stream_order_headers",
        "stream_daily_sales",
        "stream_customer_history",
        "stream_arrival_monitor",
    ],
)
def test_out_of_order_input_and_crashes_do_not_change_results(spark, odd_dir, name):
    assert_tables_equal(
        getattr(queries, name)(spark, odd_dir), run_reference_query(odd_dir, name)
    )


def test_uses_rocksdb_state_store_without_changing_session_config(spark, odd_dir):
    layer = create_scratch_layer(spark)
    queries.replay_feed(
        DataFolder(spark, odd_dir),
        lambda stream_df: summaries.daily_sales(stream_df, layer),
    )
    assert "RocksDB" in "".join(
        row.value
        for row in spark.read.text(f"{layer.path}/_stream/offsets/1").collect()
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)

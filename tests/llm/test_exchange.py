import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    Exchange,
    deserialize_blocks,
    pack,
    unpack,
)
from starloom.llm.tables import assign_row_keys, temporary
from starloom.llm.tasks import map_groups, map_slices, columns_to_numpy
from starloom.sources.filesystem import Folder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_pack_unpack_round_trip(values):
    columns = [values, sorted(values), []]
    assert [
        column.tolist()
        for column in unpack(pack([np.array(c, np.int64) for c in columns]))
    ] == columns


def test_deserialization_is_independent_of_block_order():
    blocks = [pack([np.array(values)]) for values in ([3, 1], [2], [9, 9])]
    (first,), (second,) = (
        deserialize_blocks(pa.table({"parcel": order}))
        for order in (blocks, blocks[::-1])
    )
    assert first.tolist() == second.tolist()


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_routes_records_to_shards_with_or_without_intermediate_shuffle(spark, fan_out):
    exchange = Exchange(20, fan_out)

    def send_batch(batch):
        (values,) = columns_to_numpy(batch, "id")
        return exchange.send(values % 20, values)

    blocks_df = map_slices(
        spark.range(1000, numPartitions=4), send_batch, SHUFFLE_BLOCK_SCHEMA
    )
    assert blocks_df.count() <= 4 * fan_out
    shards_df = exchange.receive(
        blocks_df,
        lambda shard, values: [[shard], [np.sort(values)]],
        "shard long, got array<long>",
    )
    assert sort_rows(shards_df.collect()) == [
        (shard, list(range(shard, 1000, 20))) for shard in range(20)
    ]


def test_groups_are_not_split_across_arrow_batches(spark, configured):
    def count_by_key(batch):
        return np.unique(batch["key"].to_numpy(), return_counts=True)

    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = map_groups(
            spark.range(600).selectExpr("id % 30 AS key"),
            "key",
            count_by_key,
            "key long, n long",
            100,
        )
        assert sort_rows(counts_df.collect()) == [(key, 20) for key in range(30)]


def test_assigns_unique_row_keys_in_id_order_with_nulls_last(spark):
    rows = sorted(
        assign_row_keys(documents(spark, EDGE_CASE_ROWS))
        .select("row", "record.doc_id")
        .collect()
    )
    assert len({row.row for row in rows}) == len(EDGE_CASE_ROWS)
    assert [row.doc_id for row in rows] == [
        *sorted(n for n, _ in EDGE_CASE_ROWS if n is not None),
        None,
        None,
    ]


def test_temporary_table_is_deleted_on_exit(spark):
    with temporary(spark.range(5)) as temp_df:
        folder = Folder(spark, temp_df.inputFiles()[0].rpartition("/")[0])
        assert temp_df.count() == 5 and folder.exists()
    assert not folder.exists()

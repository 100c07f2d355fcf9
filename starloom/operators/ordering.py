"""Row numbers, running totals and lead values over a total order, without a global window.

A window without a partition key runs in one task, and one partitioned by a hot key is little better.
These operators use range partitioning instead, which spreads even a single key over many tasks, and
offset each partition by the total of those before it. Only per-partition totals reach the driver.

Range bounds are sampled and differ between evaluations, so the sorted rows are
checkpointed first. The operators are therefore eager, and their results are cheap to reuse.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.staging import checkpoint_with_metric

Order = Sequence[str | Column]

# monotonically_increasing_id() stores a row counter in the lower 33 bits and the partition id above them.
_PARTITION_ID_SQL = "int(shiftright(_slot, 33))"
_PARTITION_POSITION_SQL = f"(_slot & {2**33 - 1})"


class _PartitionOffset(NamedTuple):
    sql: str
    type: str


def _range_partition_with_offsets(
    df: DataFrame, order_by: Order, amounts: Sequence[str]
) -> tuple[DataFrame, list[_PartitionOffset]]:
    """Return the sorted rows with a ``_slot`` id and, for each amount, SQL for its sum over preceding partitions."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = sorted_df.selectExpr("*", "monotonically_increasing_id() AS _slot")
    sorted_df, max_partition_id = checkpoint_with_metric(
        with_ids, f"max({_PARTITION_ID_SQL})"
    )
    sums_df = sorted_df.groupBy(F.expr(_PARTITION_ID_SQL)).agg(
        *(F.expr(f"coalesce(sum({amount}), 0)") for amount in amounts)
    )
    totals = (
        {partition_id: sums for partition_id, *sums in sums_df.collect()}
        if max_partition_id
        else {}
    )
    partition_offsets = []
    for amount_index, (_, total_type) in enumerate(sums_df.dtypes[1:]):
        ordered_totals = (
            totals[partition_id][amount_index] if partition_id in totals else 0
            for partition_id in range(max_partition_id)
        )
        offsets_csv = ",".join(map(str, accumulate(ordered_totals, initial=0)))
        offset_sql = (
            f"CAST(split('{offsets_csv}', ',') AS array<{total_type}>)[{_PARTITION_ID_SQL}]"
            if max_partition_id
            else "0"
        )
        partition_offsets.append(_PartitionOffset(offset_sql, total_type))
    return sorted_df, partition_offsets


def number_rows(
    df: DataFrame, order_by: Order, output_column: str, after: int = 0
) -> DataFrame:
    """Prepend ``output_column`` with consecutive row numbers from ``after + 1``, ordered by ``order_by``.

    The numbering is deterministic as long as ``order_by`` has no ties.
    """
    sorted_df, (offset,) = _range_partition_with_offsets(df, order_by, ["1"])
    row_number_sql = f"{after}L + {offset.sql} + {_PARTITION_POSITION_SQL} + 1"
    return sorted_df.selectExpr(
        f"{row_number_sql} AS {output_column}", "* EXCEPT (_slot)"
    )


def running_totals(df: DataFrame, order_by: Order, **amounts: str) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named SQL expression in ``amounts``."""
    sorted_df, offsets = _range_partition_with_offsets(
        df, order_by, list(amounts.values())
    )
    cumulative_window = f"OVER (PARTITION BY {_PARTITION_ID_SQL} ORDER BY _slot ROWS UNBOUNDED PRECEDING)"
    totals = [
        f"CAST({offset.sql} + coalesce(sum({amount}) {cumulative_window}, 0) AS {offset.type}) AS {name}"
        for (name, amount), offset in zip(amounts.items(), offsets, strict=True)
    ]
    return sorted_df.selectExpr("* EXCEPT (_slot)", *totals)


def with_next(
    df: DataFrame, row_number_column: str, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>`` from the next row in the same group, or null for a group's last row.

    ``row_number_column`` must number the rows consecutively, group by group. This implements ``lead``
    as a self-join on a unique integer, so large groups do not cause skew.
    """
    next_rows = df.selectExpr(
        f"{row_number_column} - 1 AS {row_number_column}",
        group_column,
        *(f"{column} AS next_{column}" for column in columns),
    )
    return df.join(next_rows, [row_number_column, group_column], "left")

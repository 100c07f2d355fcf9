"""Run vectorized functions inside Spark tasks on batch slices of bounded byte size.

Spark sizes Arrow batches by row count, so a batch of long texts can be large, and the arrays derived
from it many times larger. Functions applied here receive a few megabytes at a time, or one oversized row.
"""

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starloom.llm.arrays import split_by_weight, list_sums, run_offsets
from starloom.operators.staging import is_local

SLICE_BYTES = 4 << 20

Columns = Sequence[np.ndarray | pa.Array | list]
BatchFunction = Callable[[pa.RecordBatch], Columns]


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks can use to convert columns to a record batch with ``schema``."""
    _add_library_to_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            _to_arrow_array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def map_slices(
    df: DataFrame, func: BatchFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return its output columns as a DataFrame."""
    build_batch = batch_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_by_weight(_row_bytes(batch.columns), slice_bytes):
                yield build_batch(func(batch[part]))
            _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Like ``map_slices``, but one row at a time. Intended for rows that each hold an entire packed table."""
    return map_slices(df, func, schema, slice_bytes=1)


def map_groups(
    df: DataFrame,
    key: str,
    func: BatchFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but rows with the same integer ``key`` are contiguous and never split across slices.

    One call to ``func`` can process many small groups. The caller must bound the group size.
    """
    build_batch = batch_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            group_offsets = run_offsets(batch[key].to_numpy())
            for part in split_by_weight(
                list_sums(_row_bytes(batch.columns), group_offsets), slice_bytes
            ):
                yield build_batch(
                    func(batch[group_offsets[part.start] : group_offsets[part.stop]])
                )
            _release_unused_memory()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, *extra_columns: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and any ``extra_columns``. Null texts are passed as empty strings."""
    _add_library_to_worker_path()
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(*columns: pa.Array) -> pa.Array:
        parts = split_by_weight(_row_bytes(columns), SLICE_BYTES)
        results = [
            _to_arrow_array(func(*(column[part] for column in columns)), arrow_type)
            for part in parts
        ]
        _release_unused_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(run, result_type)(F.expr("coalesce(text, '')"), *extra_columns)


def columns_to_numpy(
    batch: pa.RecordBatch | pa.StructArray, *names: str
) -> list[np.ndarray]:
    """Convert the named columns or struct fields to NumPy arrays. They must not contain nulls."""
    get_column = batch.field if isinstance(batch, pa.StructArray) else batch.column
    return [get_column(name).to_numpy(zero_copy_only=False) for name in names]


def _to_arrow_array(
    column: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(arrow_type)
        if isinstance(column, pa.Array)
        else pa.array(column, arrow_type)
    )


def _row_bytes(columns: Sequence[pa.Array]) -> np.ndarray:
    sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            sizes += column.nbytes // max(len(column), 1)
    return sizes


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Carry the last group of each batch, which may be incomplete, over to the next batch."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        yield batch[:last_group_start]
        carryover = [batch[last_group_start:]]
    yield from carryover


def _release_unused_memory() -> None:
    """Release unused Arrow and malloc memory so reused workers do not retain an earlier job's peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _add_library_to_worker_path() -> None:
    """Add the library to the workers' PYTHONPATH in local mode, which may run from a source checkout.

    On a cluster, the library is already installed or shipped with the job.
    """
    spark = SparkSession.active()
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).resolve().parents[2]),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))

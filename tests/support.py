"""Shared test helpers for comparing results and building small tables."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starloom.model.extract import EXTRACT_CSV, EXTRACT_ROWS
from starloom.model.normalized import NORMALIZED
from starloom.model.star import DIM_CUSTOMER
from starloom.model.table import Table
from starloom.plain_sql import statement
from starloom.sources.data_folder import export_name

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_type(name: str) -> pa.DataType:
    if name.startswith("decimal"):
        return pa.decimal128(*map(int, name[len("decimal(") : -1].split(",")))
    return _ARROW_TYPES[name]


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, to_arrow_type(dtype))
        for name, dtype in map(str.split, schema.split(", "))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_df(spark, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def capture_shuffle_row_counts(spark) -> AbstractContextManager[list[int]]:
    """Capture shuffle records written per task. The yielded list is populated when the block exits."""
    return _capture_task_metric(
        spark, "Shuffle Write Metrics", "Shuffle Records Written"
    )


def capture_input_row_counts(spark) -> AbstractContextManager[list[int]]:
    """Capture input records read per task. The yielded list is populated when the block exits."""
    return _capture_task_metric(spark, "Input Metrics", "Records Read")


@contextmanager
def _capture_task_metric(spark, group: str, name: str) -> Iterator[list[int]]:
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    metric_values = []
    drain_listener_bus()
    with event_log.open() as events:
        events.seek(event_log.stat().st_size)
        yield metric_values
        drain_listener_bus()
        tasks = (
            json.loads(event)
            for event in events
            if event.startswith('{"Event":"SparkListenerTaskEnd"')
        )
        metric_values += (task["Task Metrics"][group][name] for task in tasks)
    assert metric_values


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str | Path, name: str) -> pa.Table:
    """Run the library's plain SQL statement ``name`` in DuckDB and return the result."""
    return run_sql(data_dir, statement(name))


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a relative tolerance."""
    assert [(name, to_arrow_type(dtype)) for name, dtype in actual.dtypes] == [
        (field.name, field.type) for field in expected.schema
    ]

    def mask_floats(row: tuple) -> tuple:
        return tuple("double" if isinstance(value, float) else value for value in row)

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(rows, key=lambda row: (repr(mask_floats(row)), repr(row)))

    actual_rows = sort_rows(map(tuple, actual.collect()))
    expected_rows = sort_rows(zip(*(column.to_pylist() for column in expected.columns)))
    actual_counts = Counter(map(mask_floats, actual_rows))
    expected_counts = Counter(map(mask_floats, expected_rows))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(actual_row, expected_row):
            assert not isinstance(a, float) or math.isclose(a, b, rel_tol=1e-12), (
                actual_row,
                expected_row,
            )


# A valid extract row. All people, places and products in the tests are fictional.
VALID_CELLS = {
    "row_id": "1",
    "order_id": "o1",
    "order_date": "1/10/2024",
    "ship_date": "1/12/2024",
    "ship_mode": "Ground",
    "customer_id": "c1",
    "customer_name": "Ana Kos",
    "segment": "Household",
    "city": "Velden",
    "state": "Upmark",
    "country": "Norland",
    "postal_code": "01234",
    "region": "Lakes",
    "market": "North",
    "product_id": "p1",
    "category": "Garden",
    "sub_category": "Seating",
    "product_name": "Acme Bench",
    "sales": "10.00",
    "quantity": "2",
    "discount": "0.1",
    "profit": "1.50",
    "shipping_cost": "0.75",
    "order_priority": "Routine",
}


def extract_rows(*row_overrides: dict) -> list[tuple]:
    """Build one extract row per dict of overrides to ``VALID_CELLS``, in the given order."""
    arrived_at = datetime(2024, 1, 15, 8)
    return [
        tuple(
            (
                {"row_pos": 10 * row_number, "arrived_at": arrived_at}
                | VALID_CELLS
                | overrides
            ).values()
        )
        for row_number, overrides in enumerate(row_overrides, 1)
    ]


def create_extract_df(spark, *row_overrides: dict) -> DataFrame:
    return create_df(spark, EXTRACT_ROWS.schema, extract_rows(*row_overrides))


def write_data_folder(path: Path, tables: dict[Table, Iterable[tuple]]) -> str:
    """Write a Parquet data folder and return its path. Tables not in ``tables`` are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for table in (*NORMALIZED, DIM_CUSTOMER, EXTRACT_ROWS, EXTRACT_CSV):
        schema = ", ".join(f"{field.name} {field.type}" for field in table.fields)
        pq.write_table(
            create_arrow_table(schema, tables.get(table, [])),
            path / f"{export_name(table)}.parquet",
        )
    return str(path)

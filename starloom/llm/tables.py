"""Row keys and intermediate tables for multi-pass operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.lookups import MAX_BROADCAST_ROWS
from starloom.operators.ordering import number_rows
from starloom.operators.staging import checkpoint, scratch_path

_MATERIALIZE_SETTINGS = {
    # Without this, shuffle files from every pass accumulate until the JVM runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# Rows can be megabytes each, so the writer must check its buffer sizes starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def assign_row_keys(
    rows: DataFrame, id_column: str = "doc_id", *tie_breakers: str
) -> DataFrame:
    """Wrap each input row in a ``record`` struct and add a unique integer key, ``row``, in id order.

    If the ids are unique and non-null, they are used directly. Otherwise rows are numbered by id, nulls
    last, then by a hash of the ``tie_breakers``. The struct prevents name collisions with internal columns.
    """
    records = rows.selectExpr("struct(*) AS record")
    if rows.selectExpr(f"count(*) = count(DISTINCT {id_column})").first()[0]:
        return records.selectExpr(f"bigint(record.{id_column}) AS row", "record")
    tie_hash = f"xxhash64({', '.join(f'record.{name}' for name in (id_column, *tie_breakers))})"
    with_sort_keys = records.selectExpr(
        "record",
        f"record.{id_column} AS id",
        "id IS NULL AS no_id",
        f"{tie_hash} AS tie",
    )
    # Identical rows are interchangeable, so the input partition id can safely spread them across ranges.
    salted = with_sort_keys.selectExpr("*", "spark_partition_id() AS task")
    return number_rows(salted, ["no_id", "id", "tie", "task"], "row").select(
        "row", "record"
    )


def select_keyed_texts(records: DataFrame) -> DataFrame:
    return records.selectExpr("row", "coalesce(record.text, '') AS text")


def with_texts(materialized: DataFrame, records: DataFrame) -> DataFrame:
    """Join in the ``text`` of each ``row``. For small inputs, a broadcast semi join avoids shuffling unused texts."""
    texts = select_keyed_texts(records)
    if materialized.count() <= MAX_BROADCAST_ROWS:
        texts = texts.join(
            materialized.select("row").hint("broadcast"), "row", "left_semi"
        )
    return materialized.join(texts, "row")


def checkpoint_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and immediately clean up the upstream shuffle files."""
    with _materialize_context(rows.sparkSession):
        return checkpoint(rows)


def materialize_to_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet directory, under the shared folder by default, and read it back."""
    spark = rows.sparkSession
    path = path or scratch_path(spark, "table")
    with _materialize_context(spark):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary directory that is deleted when the context exits."""
    spark = rows.sparkSession
    path = scratch_path(spark, "temporary")
    try:
        yield materialize_to_parquet(rows, path)
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def _materialize_context(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _MATERIALIZE_SETTINGS}
    try:
        for name, value in _MATERIALIZE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)

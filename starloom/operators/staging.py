"""Checkpointing and staging of intermediate results in shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import WarehouseError


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, may do without the setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise WarehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/starloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage, preserving partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a checkpoint of ``rows`` and its row count, computed in the same pass."""
    return checkpoint_with_metric(rows, "count(*)")


def checkpoint_with_metric(rows: DataFrame, metric_sql: str) -> tuple[DataFrame, int]:
    """Return a checkpoint of ``rows`` and an integer SQL aggregate (0 if null), computed in the same pass."""
    metric = F.expr(f"bigint(coalesce({metric_sql}, 0))")
    # Avoid Observation: in Spark 4.1, using one prevents the session's ML models from being serialized.
    observed = rows.observe("measured", metric)
    checkpointed = checkpoint(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().get("measured")
    return checkpointed, (
        metrics.get().getLong(0)
        if metrics.isDefined()
        else checkpointed.select(metric).first()[0]
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which costs more than a checkpoint but allows column pruning.

    Use it for wide DataFrames with many consumers that each read a few columns.
    """
    return _stage_as_parquet(rows, scratch_path(rows.sparkSession, "stage"))


@contextmanager
def temporary_stage(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``stage`` function whose directory is deleted on exit. Read its results only inside the block."""
    path = scratch_path(spark, "temporary")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    try:
        yield lambda rows: _stage_as_parquet(rows, f"{path}/{uuid.uuid4().hex}")
    finally:
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _stage_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

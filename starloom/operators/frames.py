"""Helpers to union, count, checksum and diff DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from starloom.model.table import Frames, Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position. They must have the same columns in the same order."""
    return reduce(DataFrame.union, dfs)


def count_rows(frames: Frames) -> dict[Table, int]:
    """Count the rows of each table in a single job."""
    tagged = union_all(
        df.selectExpr(f"'{table.name}' AS name") for table, df in frames.items()
    )
    counts = dict(tagged.groupBy("name").count().collect())
    return {table: counts.get(table.name, 0) for table in frames}


def compute_checksum(dfs: Iterable[DataFrame]) -> str:
    """Compute a checksum of all rows that is independent of row order and partitioning."""
    hashes = union_all(df.selectExpr("xxhash64(*) AS row_hash") for df in dfs)
    ((row_count, checksum),) = hashes.selectExpr(
        "count(*)", "bit_xor(row_hash)"
    ).collect()
    return f"{row_count}:{checksum}"


def diff_rows(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots, returning each key with its latest values and its change type as ``action``.

    ``action`` is 'inserted', 'updated', 'deleted' or 'unchanged'. The comparison is null-safe.
    """
    attributes_sql = f"struct({', '.join(table.attributes)})"
    joined = before.selectExpr(*table.key, f"{attributes_sql} AS old").join(
        after.selectExpr(*table.key, f"{attributes_sql} AS new"),
        list(table.key),
        "full",
    )
    return joined.selectExpr(
        *table.key,
        *(f"coalesce(new, old).{column} AS {column}" for column in table.attributes),
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'deleted'
                WHEN old <=> new THEN 'unchanged'
                ELSE 'updated' END AS action""",
    )

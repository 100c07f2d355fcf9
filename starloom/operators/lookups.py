"""Per-key deduplication and lookup joins that avoid fan-out and tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model.table import Table, Tables
from starloom.operators.staging import checkpoint_with_count

# Row count threshold for broadcasting a table, assuming rows of a few hundred bytes.
MAX_BROADCAST_ROWS = 1_000_000


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row of each key, ordered by ``order_by``.

    This uses an aggregation, so every task reduces a hot key to one row before the shuffle.
    """
    return _pick_per_key("min_by", df, key, order_by, columns)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the last row of each key, ordered by ``order_by``."""
    return _pick_per_key("max_by", df, key, order_by, columns)


def _pick_per_key(
    agg_function: str,
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    selected_row = F.expr(
        f"{agg_function}(struct({', '.join(columns)}), ({', '.join(order_by)})) AS _chosen"
    )
    return df.groupBy(*key).agg(selected_row).selectExpr(*key, "_chosen.*")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, which may be skewed on the join key, to ``lookup_df``, which is not.

    Spark broadcasts ``lookup_df`` if its measured size is small, and otherwise splits skewed
    partitions across tasks. That optimization requires both sides to be shuffled for this join alone,
    so it is skipped when a side is already grouped by the key, or the result is grouped by it next.
    Adding the key's hash to the join keys prevents both cases.
    """
    key_hash = f"xxhash64({', '.join(_cast_join_keys(df, lookup_df, on))}) AS _key_hash"
    hashed_df = df.selectExpr("*", key_hash)
    hashed_lookup_df = lookup_df.selectExpr("*", key_hash)
    return hashed_df.join(hashed_lookup_df, ["_key_hash", *on], how).drop("_key_hash")


def _cast_join_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> list[str]:
    """Return the join keys cast to the common types of both sides, since a hash depends on the type."""
    if all(df.schema[name].dataType == lookup_df.schema[name].dataType for name in on):
        return list(on)
    return [
        f"CAST({name} AS {dtype})"
        for name, dtype in df.select(*on).union(lookup_df.select(*on)).dtypes
    ]


def with_parents(
    df: DataFrame, tables: Tables, parents: Sequence[Table], how: str = "inner"
) -> DataFrame:
    """Join parent tables on their keys, one at a time.

    Spark knows the size of each stored table, but greatly overestimates the size of a join result.
    Joining the parents to each other first would therefore shuffle ``df`` even for tiny parents.
    """
    for parent in parents:
        df = join_lookup(df, tables[parent], parent.key, how)
    return df


def resolve_surrogate_key(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Look up ``surrogate_key`` by each row's natural key. Unmatched rows get null.

    If several lookup rows share a natural key, the highest surrogate key is used.
    """
    return join_lookup(
        df,
        lookup_df.groupBy(*on).agg(F.expr(f"max({surrogate_key}) AS {surrogate_key}")),
        on,
    )


def anti_join(df: DataFrame, existing: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``existing``. Either side may be skewed."""
    return join_lookup(df, existing.selectExpr(*on).distinct(), on, "left_anti")


def split_unresolved(
    df: DataFrame, required_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into resolved rows, where all ``required_keys`` are non-null, and unresolved rows."""
    is_resolved = " AND ".join(f"{key} IS NOT NULL" for key in required_keys)
    return df.filter(is_resolved), df.filter(f"NOT ({is_resolved})")


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a DataFrame of narrow rows and add a broadcast hint if it is small enough.

    Spark estimates a checkpoint's size from its original input, so it would shuffle the other side
    of a join before detecting that an aggregate of a huge input is tiny.
    """
    return broadcast_if_count_small(materialized_df, materialized_df.count())


def broadcast_if_count_small(df: DataFrame, row_count: int) -> DataFrame:
    """Like ``broadcast_if_small``, for a DataFrame known to have at most ``row_count`` rows."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and add a broadcast hint if it is small enough."""
    return broadcast_if_count_small(*checkpoint_with_count(df))

"""Measure approximate functional dependencies: how closely one column determines another."""

from collections.abc import Sequence
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_sql_list, to_named_columns
from starloom.model.extract import EXTRACT_DATE_COLUMNS, REQUIRED_TEXT
from starloom.operators.staging import checkpoint_with_metric, stage
from starloom.quality import pair_counts

DESCRIPTIVE_COLUMNS = (
    *REQUIRED_TEXT,
    "postal_code",
    "supplier_name",
    *EXTRACT_DATE_COLUMNS,
)

# Approximate rows a task processes at a time. A value is frequent if its count exceeds a quarter of this.
BLOCK_ROWS = 200_000

# Serialize the module with the tasks so executors do not need starloom installed.
cloudpickle.register_pickle_by_value(pair_counts)


def column_dependencies(
    rows: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS
) -> DataFrame:
    """Count the rows that violate the functional dependency for each ordered pair of columns.

    For each determinant value, rows without its most common dependent value are violations. At least
    one row per value is always valid, so only repeated value pairs can add valid rows. These extra
    rows are the value's ``gain``. Null is treated as a value. Results are exact, with no sampling.
    """
    cells = stage(
        rows.selectExpr(
            *(f"string({column}) AS c{a}" for a, column in enumerate(columns))
        )
    )
    seed, code_counts, column_stats = _encode_values(cells)
    value_gains = (
        _compute_gains(cells, seed, column_stats)
        .groupBy("a", "b", "value", "bucket")
        .agg(*to_named_columns(gain="max(gain)", unanimous="max(unanimous)"))
        .join(code_counts.filter("rows > 1"), ["a", "value"], "left")
    )
    pair_gains = value_gains.groupBy("a", "b").agg(
        *to_named_columns(
            gain="sum(gain)", unanimous="sum(coalesce(unanimous, int(gain + 1 = rows)))"
        )
    )
    column_pairs = column_stats.selectExpr(
        "*", f"explode(sequence(0, {len(columns) - 1})) AS b"
    ).filter("a != b")
    names_sql = f"array({to_sql_list(columns)})"
    return column_pairs.join(pair_gains, ["a", "b"], "left").selectExpr(
        f"{names_sql}[a] AS determinant",
        f"{names_sql}[b] AS dependent",
        "texts AS determinant_values",
        "texts - singles - coalesce(unanimous, 0) AS conflicting_values",
        "total - texts - coalesce(gain, 0) AS violating_rows",
        "(texts + coalesce(gain, 0)) / total AS strength",
    )


def _code(cell: str, seed: int) -> str:
    return f"xxhash64({seed}, {cell})"


def _encode_values(cells: DataFrame) -> tuple[int, DataFrame, DataFrame]:
    """Return a hash seed with no collisions within any column, row counts per hash code, and column statistics."""
    value_counts = (
        cells.selectExpr("posexplode(array(*)) AS (a, text)")
        .groupBy("a", "text")
        .agg(*to_named_columns(rows="count(*)"))
    )
    aggregates = to_named_columns(
        texts="count(*)",
        codes="count(DISTINCT value)",
        singles="count_if(rows = 1)",
        total="sum(rows)",
    )
    for seed in count():
        code_counts = stage(
            value_counts.selectExpr("a", f"{_code('text', seed)} AS value", "rows")
        )
        frequent = (
            code_counts.filter(f"rows > {BLOCK_ROWS // 4}")
            .groupBy("a")
            .agg(*to_named_columns(frequent="collect_list(value)"))
        )
        summary = code_counts.groupBy("a").agg(*aggregates).join(frequent, "a", "left")
        column_stats, collisions = checkpoint_with_metric(summary, "sum(texts - codes)")
        if not collisions:
            return seed, code_counts, column_stats


def _compute_gains(cells: DataFrame, seed: int, column_stats: DataFrame) -> DataFrame:
    """Compute the ``gain`` of each dependency ``a`` -> ``b``, as candidates per ``value`` or a sum per ``bucket``.

    Each row is shuffled once per column rather than once per pair: it is bucketed by that column's
    value and includes the lower-cardinality columns. Frequent values would skew their buckets, so
    their rows are counted within each partition and the partial counts are then summed.
    """
    ranked_stats = sorted(
        column_stats.collect(), key=lambda stats: (-stats.texts, stats.a)
    )
    if not ranked_stats:
        return cells.sparkSession.createDataFrame([], pair_counts.GAINS_SCHEMA)
    frequent = [stats.frequent or [] for stats in ranked_stats]
    width = len(ranked_stats)
    block_rows = BLOCK_ROWS
    num_buckets = 1 + ranked_stats[0].total // block_rows
    codes = cells.selectExpr(
        *(f"{_code(f'c{stats.a}', seed)} AS c{stats.a}" for stats in ranked_stats)
    )
    infrequent_gains = (
        codes.mapInArrow(
            lambda rows: pair_counts.pack_by_bucket(
                rows, frequent, num_buckets, block_rows
            ),
            pair_counts.PACKED_BUCKETS_SCHEMA,
        )
        .groupBy("a", "bucket")
        .applyInArrow(
            lambda group: pair_counts.compute_bucket_gains(group, width),
            pair_counts.GAINS_SCHEMA,
        )
    )
    frequent_gains = (
        codes.mapInArrow(
            lambda rows: pair_counts.frequent_pairs(rows, frequent, block_rows),
            pair_counts.PAIRS_SCHEMA,
        )
        .groupBy("a", "b", "a_value", "b_value")
        .agg(*to_named_columns(gain="sum(rows) - 1"))
        .filter("gain > 0")
        .selectExpr("stack(2, a, b, a_value, b, a, b_value) AS (a, b, value)", "gain")
    )
    rank_to_column = f"array({', '.join(str(stats.a) for stats in ranked_stats)})"
    return infrequent_gains.unionByName(
        frequent_gains, allowMissingColumns=True
    ).selectExpr(
        f"{rank_to_column}[a] AS a", f"{rank_to_column}[b] AS b", "* EXCEPT (a, b)"
    )

"""Small helpers for writing SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg``, ``groupBy`` and ``select``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def quoted(value: str | None) -> str:
    """Return an escaped SQL string literal, or a typed NULL for ``None``."""
    if value is None:
        return "CAST(NULL AS string)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_sql_list(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(quoted, values))


def collect_violations(conditions: Mapping[str, str]) -> str:
    """Return an array of the values whose condition is true, in input order, or null if there are none.

    The array is built only for rows with a violation, which are rare.
    """
    values = ", ".join(
        f"if({condition}, {value}, NULL)" for value, condition in conditions.items()
    )
    return (
        f"if({' OR '.join(conditions.values())}, array_compact(array({values})), NULL)"
    )

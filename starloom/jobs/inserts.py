"""Single-table inserts with database-style constraint checks, column defaults and generated IDs."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from starloom.jobs.report import LoadReport, log_report
from starloom.model.table import Table
from starloom.operators.constraints import require_valid
from starloom.operators.members import MemberSpec
from starloom.operators.staging import checkpoint
from starloom.sources.layer import Layer


def insert_rows(layer: Layer, table: Table, df: DataFrame) -> LoadReport:
    """Append rows, using defaults for omitted columns. Any constraint violation rejects the whole batch."""
    df = checkpoint(df)
    related_tables = {table, *(field.parent for field in table.references)}
    require_valid({table: df}, {related: layer[related] for related in related_tables})
    return log_report(f"insert into {table.name}", layer.commit(append={table: df}))


def insert_missing(
    layer: Layer,
    member_spec: MemberSpec,
    source: Any,
    markers: Mapping[str, object] | None = None,
) -> LoadReport:
    """Insert source members that are not yet in the table. Existing rows and their IDs are unchanged."""
    table = member_spec.table
    candidates_df = checkpoint(member_spec.candidates(source))
    new_df = member_spec.additions(candidates_df, layer[table], layer.highest_id(table))
    row_counts = layer.commit(append={table: new_df}, marks=markers)
    return log_report(
        f"insert into {table.name}", row_counts, {table: candidates_df.count()}
    )

"""Table definitions: columns, types, length limits, defaults, and primary and foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type and ``default`` a SQL literal."""

    name: str
    type: str
    limit: int | None = None
    nullable: bool = False
    default: str | None = None
    parent: Table | None = None


def text(name: str, limit: int | None = None, **options) -> Field:
    """Define a string column of at most ``limit`` characters."""
    return Field(name, "string", limit, **options)


def foreign_key(
    parent: Table, name: str | None = None, nullable: bool = False
) -> Field:
    """Define a column that references the primary key of ``parent`` and has the same type."""
    parent_key = parent[parent.id]
    return Field(
        name or parent_key.name,
        parent_key.type,
        parent_key.limit,
        nullable,
        parent=parent,
    )


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """The definition of a stored table.

    ``key`` is the primary key and ``unique`` an alternate natural key. ``bookkeeping`` columns hold
    row lineage: they are stored, but are not part of the declared schema.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    bookkeeping: tuple[Field, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name})"

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.stored_fields}[column]

    @property
    def id(self) -> str:
        """The name of the primary key column. Requires a single-column key."""
        (column,) = self.key
        return column

    @property
    def has_integer_id(self) -> bool:
        return len(self.key) == 1 and self[self.id].type in ("int", "bigint")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The declared columns that are not part of the primary key."""
        return [column for column in self.columns if column not in self.key]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.bookkeeping

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.stored_fields)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the stored schema that the optimizer recognizes as empty."""
        null_exprs = [
            f"CAST(NULL AS {field.type}) AS {field.name}"
            for field in self.stored_fields
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the stored schema, filling missing columns with their defaults."""
        input_columns = set(df.columns)

        def source_expr(field: Field) -> str:
            if field.name in input_columns:
                return field.name
            if field.default is None and not field.nullable:
                raise ValueError(
                    f"{self.name}.{field.name} is required and has no default"
                )
            return field.default or "NULL"

        return df.selectExpr(
            [
                f"CAST({source_expr(f)} AS {f.type}) AS {f.name}"
                for f in self.stored_fields
            ]
        )


Frames = Mapping[Table, DataFrame]


class Tables(Protocol):
    """A source of DataFrames keyed by table: a stored layer, a database, a data folder or a dict."""

    def __getitem__(self, table: Table, /) -> DataFrame: ...


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Topologically sort tables into levels, so each comes after every input table it references."""
    pending, levels = list(tables), []
    while pending:
        ready = [
            t for t in pending if not any(f.parent in pending for f in t.references)
        ]
        levels.append(ready)
        pending = [table for table in pending if table not in ready]
    return levels

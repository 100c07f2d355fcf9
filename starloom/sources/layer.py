"""A warehouse layer: a directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and a load touches many tables. Every write therefore goes to a
new subdirectory, and a small JSON manifest per commit lists the subdirectories of each table::

    <layer>/orders/00000003-9f2c.../part-*.parquet
    <layer>/_commits/00000003.json

Uncommitted output, such as that of a crashed run, is never read. Nothing is overwritten or
deleted, so a DataFrame read from a layer remains a valid snapshot after later commits.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import LayerStateError, MissingInputError
from starloom.functions.sql_text import to_named_columns
from starloom.model.table import Frames, Table, group_by_dependency_level
from starloom.operators.concurrency import map_concurrently
from starloom.operators.frames import union_all
from starloom.operators.lookups import broadcast_if_count_small, last_per_key
from starloom.sources.filesystem import Folder

# Compact small parts once a table has this many append parts or this many upsert and delete parts.
MAX_PARTS = 16


class Part(NamedTuple):
    """One subdirectory of a table. Rows in an upsert part replace existing rows with the same key.

    A removal is an upsert whose rows are tombstones, excluded on read. ``version`` is the latest
    commit that contributed rows to the part.
    """

    folder: str
    rows: int
    highest_id: int | None
    is_upsert: bool = False
    is_removal: bool = False
    version: int = 0


class Layer:
    """A snapshot of the layer at ``path`` as of its latest commit, advanced by this instance's own commits.

    Only one writer at a time is supported. A commit fails if another writer has committed first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._log = Folder(spark, f"{self.path}/_commits")
        commits = [name for name in self._log.names() if name.endswith(".json")]
        manifest = json.loads(self._log.read(commits[-1])) if commits else {}
        self.version: int = manifest.get("version", 0)
        self.marks: dict = manifest.get("marks", {})
        self._tables = {
            name: [Part(**part) for part in parts]
            for name, parts in manifest.get("tables", {}).items()
        }

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table, self._parts(table))

    def split_at(self, table: Table, version: int) -> tuple[DataFrame, DataFrame]:
        """Split a table at file level into rows that already existed at ``version`` and rows that may be newer."""
        parts = self._parts(table)
        base_parts = [
            part for part in parts if part.version <= version and not part.is_upsert
        ]
        tombstones = [
            part._replace(is_removal=True) for part in parts if part.is_upsert
        ]
        return self._read(table, base_parts + tombstones), self._read(
            table, [part for part in parts if part not in base_parts]
        )

    def is_empty(self) -> bool:
        return not any(part.rows for parts in self._tables.values() for part in parts)

    def row_count(self, table: Table) -> int:
        parts = self._parts(table)
        if any(part.is_upsert for part in parts):
            return self[table].count()
        return sum(part.rows for part in parts)

    def highest_id(self, table: Table) -> int:
        """Return the highest integer key stored, or 0 if there is none. New keys are assigned after it."""
        ids = [
            part.highest_id
            for part in self._parts(table)
            if part.highest_id is not None
        ]
        return max(ids, default=0)

    def ensure(self, tables: Iterable[Table]) -> None:
        """Create an empty table for each of ``tables`` that does not exist yet."""
        missing_tables = {table.name: [] for table in tables if table not in self}
        if missing_tables:
            self._publish(self._tables | missing_tables, self.marks)

    def commit(
        self,
        *,
        replace: Frames | None = None,
        append: Frames | None = None,
        upsert: Frames | None = None,
        remove: Frames | None = None,
        marks: Mapping[str, object] | None = None,
    ) -> dict[Table, int]:
        """Write tables in dependency order, then commit them atomically.

        ``upsert`` rows replace existing rows with the same key, and rows matching the keys in ``remove``
        are permanently deleted. ``marks`` is progress metadata saved in the same commit. Return the
        number of rows written per table, excluding deletes.
        """
        replace = replace or {}
        append = append or {}
        upsert = upsert or {}
        frames = {**replace, **append, **upsert}
        new_parts = self._write(frames)
        tables = dict(self._tables)
        for table, part in self._write(remove or {}).items():
            if part.rows:
                tables[table.name] = [
                    *self._parts(table),
                    part._replace(is_upsert=True, is_removal=True),
                ]
        for table, part in new_parts.items():
            existing_parts = [] if table in replace else tables.get(table.name, [])
            part = part._replace(
                is_upsert=table in upsert
                and any(other.rows for other in existing_parts)
            )
            tables[table.name] = (
                [*existing_parts, part]
                if part.rows or table in replace
                else existing_parts
            )
        self._publish(tables, self.marks | dict(marks or {}))
        for table in {*frames, *(remove or {})}:
            self._merge_small_parts(table)
        return {table: part.rows for table, part in new_parts.items()}

    def compact(self, table: Table) -> None:
        """Rewrite the whole table into a small number of files."""
        self._merge(table, self._parts(table))

    def unlisted_folders(self) -> list[str]:
        """Return the superseded and uncommitted directories, for external cleanup."""
        active_folders = {
            part.folder for parts in self._tables.values() for part in parts
        }
        return [
            f"{self.path}/{name}/{folder}"
            for name in Folder(self.spark, self.path).names()
            if not name.startswith("_")
            for folder in Folder(self.spark, f"{self.path}/{name}").names()
            if f"{name}/{folder}" not in active_folders
        ]

    def _parts(self, table: Table) -> list[Part]:
        if table not in self:
            raise MissingInputError(f"there is no table {table.name} at {self.path}")
        return self._tables[table.name]

    def _read(self, table: Table, parts: list[Part]) -> DataFrame:
        base_df = self._scan(
            table, [part.folder for part in parts if not part.is_upsert]
        )
        upserts = [
            self._scan(table, [part.folder]).selectExpr(
                "*", f"{index} AS _age", f"{part.is_removal} AS _removed"
            )
            for index, part in enumerate(parts)
            if part.is_upsert
        ]
        if not upserts:
            return base_df
        changes_df = union_all(upserts)
        value_columns = [
            column for column in base_df.columns if column not in table.key
        ]
        latest_df = last_per_key(
            changes_df, table.key, ["_age"], [*value_columns, "_removed"]
        ).filter("NOT _removed")
        changed_keys = broadcast_if_count_small(
            changes_df.select(*table.key),
            sum(part.rows for part in parts if part.is_upsert),
        )
        unchanged_df = base_df.join(changed_keys, list(table.key), "left_anti")
        return unchanged_df.unionByName(latest_df.drop("_removed")).selectExpr(
            base_df.columns
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _write(self, frames: Frames) -> dict[Table, Part]:
        """Write each table to a new directory, then collect row counts and max IDs in a single aggregation."""
        if not frames:
            return {}
        folders = {
            table: f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
            for table in frames
        }

        def write_table(table: Table) -> DataFrame:
            table.conform(frames[table]).write.parquet(f"{self.path}/{folders[table]}")
            id_sql = f"bigint({table.id if table.has_integer_id else 'NULL'}) AS id"
            return self._scan(table, [folders[table]]).selectExpr(
                f"'{table.name}' AS name", id_sql
            )

        written_ids: dict[Table, DataFrame] = {}
        for level in group_by_dependency_level(frames):
            written_ids |= map_concurrently(self.spark, write_table, level)
        stats_df = (
            union_all(written_ids.values())
            .groupBy("name")
            .agg(*to_named_columns(rows="count(*)", highest_id="max(id)"))
        )
        stats_by_table = {name: stats for name, *stats in stats_df.collect()}
        return {
            table: Part(
                folders[table],
                *stats_by_table.get(table.name, (0, None)),
                version=self.version + 1,
            )
            for table in written_ids
        }

    def _merge_small_parts(self, table: Table) -> None:
        """Run size-tiered compaction on the most recent parts to keep write amplification low.

        The whole table is rewritten only when the changes reach half its size or include deletes.
        """
        append_parts, upsert_parts = (
            [p for p in self._parts(table) if p.is_upsert == is_upsert]
            for is_upsert in (False, True)
        )
        if len(upsert_parts) >= MAX_PARTS:
            if 2 * _total_rows(upsert_parts) >= _total_rows(append_parts) or any(
                part.is_removal for part in upsert_parts
            ):
                return self.compact(table)
            self._merge(table, _select_parts_to_compact(upsert_parts))
        if len(append_parts) >= MAX_PARTS:
            self._merge(table, _select_parts_to_compact(append_parts))

    def _merge(self, table: Table, parts: list[Part]) -> None:
        df = self._read(table, parts)
        df = df.orderBy(*table.key) if table.key else df.hint("rebalance")
        merged_part = self._write({table: df})[table]._replace(
            is_upsert=bool(parts) and all(part.is_upsert for part in parts),
            highest_id=max(
                (part.highest_id for part in parts if part.highest_id is not None),
                default=None,
            ),
            version=max((part.version for part in parts), default=0),
        )
        remaining_parts = [part for part in self._parts(table) if part not in parts]
        self._publish(
            self._tables | {table.name: [*remaining_parts, merged_part]}, self.marks
        )

    def _publish(self, tables: dict[str, list[Part]], marks: dict) -> None:
        version = self.version + 1
        table_entries = {
            name: [part._asdict() for part in parts] for name, parts in tables.items()
        }
        manifest = json.dumps(
            {"version": version, "marks": marks, "tables": table_entries}, indent=1
        )
        if not self._log.publish(f"{version:08d}.json", manifest):
            raise LayerStateError(
                f"another job has written to {self.path}; run this one again"
            )
        self.version, self.marks, self._tables = version, marks, tables


def _total_rows(parts: list[Part]) -> int:
    return sum(part.rows for part in parts)


def _select_parts_to_compact(parts: list[Part]) -> list[Part]:
    start = len(parts) - 2
    while start and parts[start - 1].rows <= _total_rows(parts[start:]):
        start -= 1
    return parts[start:]

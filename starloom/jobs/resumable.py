"""Resumable initial loads that commit in stages, for inputs too large for a single run.

Resuming requires only the input and the target. A run skips committed stages, ignores uncommitted
data, and produces the same tables as an uninterrupted run.
"""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from starloom.errors import LayerStateError
from starloom.functions.dates import date_key
from starloom.jobs import progress
from starloom.jobs.intake import Intake
from starloom.jobs.report import log, log_report
from starloom.model.normalized import (
    CUSTOMERS,
    LOOKUPS,
    NORMALIZED,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
)
from starloom.model.star import DIMENSIONS, FACT_SALES, SKIPPED_LINES
from starloom.model.table import Frames, Table, Tables
from starloom.operators.concurrency import map_concurrently
from starloom.operators.constraints import require_valid
from starloom.operators.frames import compute_checksum
from starloom.operators.staging import checkpoint
from starloom.plans import dimensions, facts, normalized
from starloom.sources.layer import Layer


def load_normalized_in_stages(
    intake: Intake, target: Layer, batches: int = 4, max_batches: int | None = None
) -> bool:
    """Commit the lookup tables, products and orders in turn, then the order lines in ``batches`` batches.

    Writes at most ``max_batches`` batches per run. Returns whether the load is complete.
    """
    extract_df = intake.rows
    load = _StagedLoad(
        target, [extract_df], progress.new_generation(), text_limits=True
    )
    if load.finished:
        return True
    deduplicated = (
        normalized.deduplicate_per_table(extract_df)
        if load.pending([CUSTOMERS, *LOOKUPS, PRODUCTS])
        else {}
    )

    def build_lookup_table(table: Table) -> DataFrame:
        if table is CUSTOMERS:
            return checkpoint(normalized.build_customers(deduplicated[table]))
        return normalized.LOOKUP_MEMBERS[table].build(deduplicated[table])

    load.stage([CUSTOMERS, *LOOKUPS], build_lookup_table)
    load.stage(
        [PRODUCTS],
        lambda _: checkpoint(normalized.build_products(deduplicated[PRODUCTS], target)),
    )
    load.stage(
        [ORDERS], lambda _: checkpoint(normalized.build_orders(extract_df, target))
    )
    remaining_df = extract_df.filter(
        load.after_last_stored(ORDER_LINES, {"row_pos": "row_pos"})
    )
    lines_df = normalized.build_order_lines(
        remaining_df, target.highest_id(ORDER_LINES)
    )
    return load.in_batches(
        ORDER_LINES, lines_df, batches, max_batches, intake.on_record
    )


def load_star_in_stages(
    source: Tables, target: Layer, batches: int = 4, max_batches: int | None = None
) -> bool:
    """Commit each dimension, then the facts in ``batches`` batches, using the stored dimension keys.

    Writes at most ``max_batches`` batches per run. Returns whether the load is complete.
    """
    progress.require_finished(source)
    dimensions.require_orders(source)
    inputs = [source[table] for table in NORMALIZED]
    load = _StagedLoad(
        target, inputs, progress.get_generation(source), text_limits=False
    )
    if load.finished:
        return True
    dimension_dfs = dimensions.build_dimensions(source, load.pending(DIMENSIONS))
    for table in dimension_dfs:
        load.stage([table], dimension_dfs.get)
    sort_keys = {"order_date_key": date_key("order_date"), "line_id": "line_id"}
    resolved_df = facts.resolve_lines(source[ORDER_LINES], source, target)
    remaining_df = resolved_df.filter(
        f"reason IS NOT NULL OR {load.after_last_stored(FACT_SALES, sort_keys)}"
    )
    fact_result = facts.number_facts(remaining_df, target.highest_id(FACT_SALES))
    return load.in_batches(
        FACT_SALES,
        fact_result.facts,
        batches,
        max_batches,
        {SKIPPED_LINES: fact_result.skipped},
    )


class _StagedLoad:
    """Tracks the progress of a staged load into an initially empty layer."""

    def __init__(
        self,
        layer: Layer,
        inputs: list[DataFrame],
        generation: str | None,
        text_limits: bool,
    ):
        checksum = compute_checksum(inputs)
        if layer.marks.get(progress.STAGED_INPUT) != checksum:
            if not layer.is_empty():
                raise LayerStateError(
                    f"{layer.path} holds tables that are not from this input"
                )
            start_markers = {progress.STAGED_INPUT: checksum, progress.UNFINISHED: True}
            layer.commit(marks=progress.full_load_markers(generation) | start_markers)
        elif layer.marks[progress.UNFINISHED]:
            log.info(
                "resuming; discarding what no commit lists: %s",
                layer.unlisted_folders(),
            )
        self._layer = layer
        self._text_limits = text_limits
        self.finished = not layer.marks[progress.UNFINISHED]

    def pending(self, tables: Iterable[Table]) -> list[Table]:
        return [
            table
            for table in tables
            if table.name not in self._layer.marks[progress.STAGED_TABLES]
        ]

    def stage(self, tables: list[Table], build: Callable[[Table], DataFrame]) -> None:
        """Build, validate and commit the tables together, unless they are already committed."""
        if self.pending(tables):
            frames = map_concurrently(self._layer.spark, build, tables)
            self._validate(frames)
            staged_names = [
                *self._layer.marks[progress.STAGED_TABLES],
                *(table.name for table in tables),
            ]
            log_report(
                "stage",
                self._layer.commit(
                    replace=frames, marks={progress.STAGED_TABLES: staged_names}
                ),
            )

    def after_last_stored(self, table: Table, sort_keys: dict[str, str]) -> str:
        """Return a SQL predicate for rows past the high-water mark, the stored row with the highest id.

        ``sort_keys`` maps the stored integer columns that determine id order to their source expressions.
        """
        self._layer.ensure([table])
        max_id = self._layer.highest_id(table)
        if not max_id:
            return "true"
        (last_row,) = (
            self._layer[table]
            .filter(f"{table.id} = {max_id}")
            .select(*sort_keys)
            .collect()
        )
        keys_sql = ", ".join(f"bigint({expr})" for expr in sort_keys.values())
        return (
            f"array({keys_sql}) > array({', '.join(f'{value}L' for value in last_row)})"
        )

    def in_batches(
        self,
        table: Table,
        df: DataFrame,
        batches: int,
        max_batches: int | None,
        audit_frames: Frames,
    ) -> bool:
        """Append rows in batches by id range, then write ``audit_frames`` in the final commit.

        All rows this run will write are validated before the first batch. Later runs validate their own.
        """
        stored_count = self._layer.highest_id(table)
        total_count = stored_count + df.count()
        batch_size = max(1, math.ceil(total_count / batches))
        offsets = range(stored_count, total_count, batch_size)[:max_batches]
        self._validate(
            {
                table: df.filter(
                    f"{table.id} <= {stored_count + len(offsets) * batch_size}"
                )
            }
        )
        for offset in offsets:
            batch_df = df.filter(
                f"{table.id} BETWEEN {offset + 1} AND {offset + batch_size}"
            )
            log_report("batch", self._layer.commit(append={table: batch_df}))
        if self._layer.highest_id(table) < total_count:
            return False
        log_report(
            "finish",
            self._layer.commit(
                replace=audit_frames, marks={progress.UNFINISHED: False}
            ),
        )
        return True

    def _validate(self, frames: Frames) -> None:
        parents = {field.parent for table in frames for field in table.references}
        require_valid(
            frames,
            {parent: self._layer[parent] for parent in parents},
            self._text_limits,
        )

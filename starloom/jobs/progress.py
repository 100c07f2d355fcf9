"""Metadata markers that track a layer's load state across jobs."""

import uuid
from typing import NamedTuple

from starloom.errors import LayerStateError
from starloom.model.normalized import ORDER_LINES
from starloom.model.star import FACT_SALES
from starloom.model.table import Tables
from starloom.sources.layer import Layer

# Set while a staged load is in progress.
UNFINISHED = "unfinished"
# The checksum of a staged load's input, and the tables it has fully committed.
STAGED_INPUT = "staged input"
STAGED_TABLES = "staged tables"
# Changes whenever the normalized IDs are reassigned. A star schema inherits its source's generation.
GENERATION = "generation"
# The last state of the normalized layer that was fully loaded into the star schema.
SOURCE_WATERMARK = "taken in"


class SourceState(NamedTuple):
    path: str
    version: int
    highest_line_id: int


def full_load_markers(generation: str | None) -> dict[str, object]:
    """Return the markers for a layer that was fully loaded in a single commit."""
    return {
        UNFINISHED: False,
        STAGED_INPUT: None,
        STAGED_TABLES: [],
        GENERATION: generation,
        SOURCE_WATERMARK: None,
    }


def new_generation() -> str:
    return uuid.uuid4().hex


def get_generation(tables: Tables) -> str | None:
    return tables.marks.get(GENERATION) if isinstance(tables, Layer) else None


def get_source_state(source: Tables) -> SourceState | None:
    """Return the source's current state, or None if it is not a layer. Only layers track changes."""
    if isinstance(source, Layer):
        return SourceState(source.path, source.version, source.highest_id(ORDER_LINES))
    return None


def get_source_watermark(source: Tables, star: Layer) -> SourceState | None:
    """Return the star schema's watermark for this source, or None if it is unknown."""
    current_state = get_source_state(source)
    marker = star.marks.get(SOURCE_WATERMARK)
    if current_state and marker and get_generation(source) == get_generation(star):
        watermark = SourceState(*marker)
        if (
            watermark.path == current_state.path
            and watermark.version <= current_state.version
        ):
            return watermark
    return None


def require_finished(tables: Tables) -> None:
    """Raise ``LayerStateError`` if the layer has an incomplete staged load."""
    if isinstance(tables, Layer) and tables.marks.get(UNFINISHED):
        raise LayerStateError(
            f"the load of {tables.path} is not finished; resume it first"
        )


def require_compatible_source(source: Tables, star: Layer) -> None:
    """Raise if either load is incomplete or the source's line IDs were reassigned after facts were loaded."""
    require_finished(source)
    require_finished(star)
    if star.row_count(FACT_SALES) and get_generation(source) != get_generation(star):
        raise LayerStateError(
            f"the source was rebuilt after {star.path}; load the star anew"
        )

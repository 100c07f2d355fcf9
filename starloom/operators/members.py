"""Tables whose rows are matched on a natural key and referenced by a surrogate key."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from starloom.model.table import Table
from starloom.operators.lookups import anti_join
from starloom.operators.ordering import number_rows


@dataclass(frozen=True)
class MemberSpec:
    """Defines how a lookup or dimension table is populated.

    ``candidates`` derives one row per ``natural_key`` from a source, and surrogate keys are assigned
    in ``key_order``. Nulls in existing rows are filled from ``null_means`` before keys are compared.
    """

    table: Table
    candidates: Callable[[Any], DataFrame]
    natural_key: tuple[str, ...]
    key_order: tuple[str, ...]
    null_means: Mapping[str, str] = field(default_factory=dict)

    def build(self, source: Any) -> DataFrame:
        """Build the full table, with surrogate keys starting at 1."""
        return self._numbered(self.candidates(source), 0)

    def additions(
        self, candidates: DataFrame, existing: DataFrame, max_key: int
    ) -> DataFrame:
        """Return the candidates not yet in ``existing``, with surrogate keys starting after ``max_key``."""
        new_members = anti_join(candidates, self.comparable(existing), self.natural_key)
        return self._numbered(new_members, max_key)

    def comparable(self, existing: DataFrame) -> DataFrame:
        """Fill nulls from ``null_means`` so that existing rows can be matched on the natural key."""
        return existing.fillna(dict(self.null_means)) if self.null_means else existing

    def _numbered(self, df: DataFrame, key_offset: int) -> DataFrame:
        return self.table.conform(
            number_rows(df, self.key_order, self.table.id, key_offset)
        )

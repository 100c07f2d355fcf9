"""Find locations that are distinct in the warehouse but equal under a case- and accent-insensitive collation."""

from pyspark.sql import DataFrame

from starloom.functions.folding import fold_case_and_accents
from starloom.functions.sql_text import to_named_columns
from starloom.model.normalized import LOCATION_COLUMNS
from starloom.operators.lookups import join_lookup
from starloom.operators.staging import checkpoint


def build_spelling_groups(df: DataFrame) -> DataFrame:
    """Return every variant of each location with multiple spellings, plus the city of its most frequent variant."""
    fold_exprs = {
        f"folded_{column}": fold_case_and_accents(column) for column in LOCATION_COLUMNS
    }
    spellings = df.groupBy(*LOCATION_COLUMNS).agg(
        *to_named_columns(row_count="count(*)", first_row_pos="min(row_pos)")
    )
    spellings = checkpoint(spellings.select("*", *to_named_columns(**fold_exprs)))
    groups = spellings.groupBy(*fold_exprs).agg(
        *to_named_columns(
            spellings="count(*)",
            preferred_city="min_by(city, (-row_count, first_row_pos))",
        )
    )
    return join_lookup(
        spellings, groups.filter("spellings > 1"), list(fold_exprs), "inner"
    ).select(*LOCATION_COLUMNS, "row_count", "spellings", "preferred_city")

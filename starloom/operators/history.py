"""SCD Type 2 history, where each version of an entity is valid from ``valid_from`` to ``valid_to``.

Both dates are inclusive, and a null ``valid_to`` means the version is open-ended.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookups import first_per_key, join_lookup
from starloom.operators.ordering import number_rows, with_next

# Dates are handled as epoch days, which allows a sentinel end value later than any date.
_OPEN_END_DAY = 2**30


def first_seen(
    df: DataFrame, state_columns: Sequence[str], date_column: str
) -> DataFrame:
    """Return each distinct combination of ``state_columns`` with its earliest date as ``valid_from``."""
    return df.groupBy(*state_columns).agg(F.expr(f"min({date_column}) AS valid_from"))


def chain_versions(
    version_starts: DataFrame,
    entity_key: str,
    attributes: Sequence[str],
    surrogate_key: str,
    key_offset: int = 0,
) -> DataFrame:
    """Assign surrogate keys and end each version the day before the entity's next version starts.

    Versions that start on the same day are ordered by their attributes; all but the last of them end
    before they start, and so never match a lookup.
    """
    numbered = number_rows(
        version_starts,
        [entity_key, "valid_from", *attributes],
        surrogate_key,
        key_offset,
    )
    return with_next(numbered, surrogate_key, entity_key, ["valid_from"]).selectExpr(
        surrogate_key,
        entity_key,
        *attributes,
        "valid_from",
        "date_sub(next_valid_from, 1) AS valid_to",
        "int(next_valid_from IS NULL) AS is_current",
    )


def join_point_in_time(
    df: DataFrame,
    versions: DataFrame,
    entity_key: str,
    date_column: str,
    surrogate_key: str,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Add ``surrogate_key`` and ``attributes`` from the version valid on ``date_column``, or null if none is.

    Overlaps resolve to the earliest ``valid_from``, then the lowest key, so the join never fans out.

    A range join would compare every row of a hot key with every one of its versions. Instead,
    versions are converted to disjoint spans. An entity's last span, which may be open-ended, is joined
    on the entity key alone, and the others on the entity key and a date bucket. Each entity has about as
    many buckets as spans, regardless of span length, so at most two rows per version enter the join.
    """
    spans = _with_bucket_sizes(
        _build_disjoint_spans(versions, entity_key, surrogate_key, attributes),
        entity_key,
    )
    last_spans = spans.filter("is_last").selectExpr(
        entity_key, "_origin", "_bucket_days", "span AS _last"
    )
    buckets = (
        f"sequence({_bucket_sql('span.first_day')}, {_bucket_sql('span.last_day')})"
    )
    earlier_spans = spans.filter("NOT is_last").selectExpr(
        f"{entity_key} AS _entity", f"explode({buckets}) AS _bucket", "span AS _earlier"
    )

    def in_span_sql(span: str) -> str:
        return f"unix_date({date_column}) >= {span}.first_day AND unix_date({date_column}) <= {span}.last_day"

    in_bucket = f"_entity = {entity_key} AND _bucket = {_bucket_sql(f'unix_date({date_column})')}"
    joined = join_lookup(df, last_spans, [entity_key]).join(
        earlier_spans, F.expr(f"{in_bucket} AND {in_span_sql('_earlier')}"), "left"
    )
    return joined.selectExpr(
        *df.columns,
        *(
            f"if({in_span_sql('_last')}, _last.{c}, _earlier.{c}) AS {c}"
            for c in (surrogate_key, *attributes)
        ),
    )


def _with_bucket_sizes(spans: DataFrame, entity_key: str) -> DataFrame:
    """Size each entity's date buckets over the days between its first span's end and its last span's start."""
    entity_window = f"OVER (PARTITION BY {entity_key})"
    with_stats = spans.selectExpr(
        "*",
        f"min(span.last_day) {entity_window} AS _origin",
        f"max(span.first_day) {entity_window} AS last_start",
        f"count(*) {entity_window} AS spans",
    )
    return with_stats.selectExpr(
        entity_key,
        "span",
        "_origin",
        "span.first_day = last_start AS is_last",
        "1 + abs(last_start - _origin) DIV spans AS _bucket_days",
    )


def _bucket_sql(day: str) -> str:
    return f"greatest({day} - _origin, 0) DIV _bucket_days"


def _build_disjoint_spans(
    versions: DataFrame, entity_key: str, surrogate_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Trim each version to the days that no earlier version covers.

    Versions with equal dates are deduplicated first, so the date range bounds each window partition.
    """
    day_ranges = versions.selectExpr(
        entity_key,
        surrogate_key,
        *attributes,
        "unix_date(valid_from) AS from_day",
        f"coalesce(unix_date(valid_to), {_OPEN_END_DAY}) AS last_day",
    ).filter("from_day <= last_day")
    deduplicated = first_per_key(
        day_ranges,
        [entity_key, "from_day", "last_day"],
        [surrogate_key],
        [surrogate_key, *attributes],
    )
    preceding_window = f"PARTITION BY {entity_key} ORDER BY from_day, {surrogate_key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        deduplicated.selectExpr(
            "*",
            f"greatest(from_day, max(last_day) OVER ({preceding_window}) + 1) AS first_day",
        )
        .filter("first_day <= last_day")
        .selectExpr(
            entity_key,
            f"struct(first_day, last_day, {', '.join([surrogate_key, *attributes])}) AS span",
        )
    )

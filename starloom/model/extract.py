"""The flat extract: its 24 columns, parsing options and row validation rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from starloom.model.normalized import (
    CATEGORIES,
    LINEAGE_FIELDS,
    MEASURES,
    NORMALIZED,
    NOT_AVAILABLE,
    ORDER_LINES,
)
from starloom.model.table import Field, Table, text

# The canonical column names, in their usual order.
RAW_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "country",
    "postal_code",
    "region",
    "market",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
    "shipping_cost",
    "order_priority",
)
EXTRACT_DATE_COLUMNS = ("order_date", "ship_date")

# The raw columns, plus the supplier derived from the product name during cleaning.
CLEAN_COLUMNS = (*RAW_COLUMNS, "supplier_name")

# Header aliases in order of precedence. Used only if the canonical column is missing.
ALIASES = {"sub_category": ("subcategory",), "shipping_cost": ("freight", "shipping")}

# A file missing any of these columns is rejected.
MANDATORY_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "customer_id",
    "product_id",
    "product_name",
)

# Default values for optional columns that are missing from a file.
ABSENT_DEFAULTS = {
    column: NOT_AVAILABLE if column in ("postal_code", "region", "market") else "0"
    for column in RAW_COLUMNS
    if column not in MANDATORY_COLUMNS
}

# Null markers written by spreadsheets and data tools. Matched exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Default values for missing or non-numeric measures.
MEASURE_DEFAULTS = {
    "sales": 0,
    "quantity": 1,
    "discount": 0,
    "profit": 0,
    "shipping_cost": 0,
}

# Decimal places a measure is rounded to before it is cast to the scale of its target column.
ROUNDING_PLACES = {"sales": 2, "discount": 4, "profit": 2, "shipping_cost": 2}

# Length limits and nullability come from the target columns in the normalized layer.
_LENGTH_LIMITED_FIELDS = {
    f.name: f for table in NORMALIZED for f in table.fields if f.limit
}
_LENGTH_LIMITED_FIELDS["category"] = CATEGORIES["category_name"]
TEXT_LIMITS = {
    name: _LENGTH_LIMITED_FIELDS[name].limit
    for name in CLEAN_COLUMNS
    if name in _LENGTH_LIMITED_FIELDS
}
REQUIRED_TEXT = tuple(
    c
    for c in RAW_COLUMNS
    if c in _LENGTH_LIMITED_FIELDS and not _LENGTH_LIMITED_FIELDS[c].nullable
)


@dataclass(frozen=True)
class ExtractFormat:
    """Parsing options for a source system's extract files.

    ``date_patterns`` are Spark datetime patterns. They replace the month-first default rather
    than extend it, because a mix would parse ``3/7/2024`` and ``13/7/2024`` inconsistently.
    """

    encoding: str = "ISO-8859-1"
    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=ALIASES.copy)
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    date_patterns: tuple[str, ...] = ()


DEFAULT_FORMAT = ExtractFormat()

RAW_FIELDS = tuple(text(column, nullable=True) for column in RAW_COLUMNS)
ROW_POS = Field("row_pos", "bigint")

# The raw input feed. ``row_pos`` defines file order: the "first" row has the lowest value.
EXTRACT_ROWS = Table(
    "extract_rows",
    (ROW_POS, Field("arrived_at", "timestamp_ntz"), *RAW_FIELDS),
    key=("row_pos",),
)

# An archive of raw CSV files, one row per record. A file's lowest ``record_pos`` is its header.
EXTRACT_CSV = Table(
    "extract_csv",
    (Field("record_pos", "bigint"), text("file_name"), Field("record_bytes", "binary")),
    key=("record_pos",),
)


def _build_typed_field(column: str) -> Field:
    if column in EXTRACT_DATE_COLUMNS:
        return Field(column, "date")
    if column in MEASURES:
        return ORDER_LINES[column]
    return text(column, TEXT_LIMITS.get(column), nullable=column not in REQUIRED_TEXT)


# Valid rows, with parsed dates, cleaned text and measures cast to their target types.
ACCEPTED_ROWS = Table(
    "accepted_rows",
    (ROW_POS, *map(_build_typed_field, CLEAN_COLUMNS)),
    bookkeeping=LINEAGE_FIELDS,
)

# Invalid rows, with their raw values and the rejection reason.
QUARANTINED_ROWS = Table(
    "quarantined_rows",
    (ROW_POS, text("reason"), text("bad_columns", nullable=True), *RAW_FIELDS),
    bookkeeping=(
        *LINEAGE_FIELDS,
        Field("line_no", "bigint", nullable=True),
        text("record", nullable=True),
    ),
)

# Audit log with one row per processed CSV file: its column mapping and record counts by outcome.
FILE_COUNTS = ("record_count", "loaded_records", "bad_date_records", "other_rejects")
FILE_LOG = Table(
    "file_log",
    (
        text("file_name"),
        Field("refused", "boolean"),
        text("refusal", nullable=True),
        text("renamed_columns"),
        text("defaulted_columns"),
        *(Field(name, "bigint", nullable=True) for name in FILE_COUNTS),
        *(
            Field(name, "date", nullable=True)
            for name in ("first_order_date", "last_order_date")
        ),
    ),
    key=("file_name",),
)

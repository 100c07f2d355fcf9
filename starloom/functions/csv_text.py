"""CSV quoting rules for single lines and records.

A quote is special only at the start of a field, so ``12" pipe`` needs no quoting. Inside a quoted
field, quotes are escaped by doubling and backslashes are literal.
"""

from starloom.functions.cells import strip_white_space
from starloom.functions.sql_text import quoted

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = rf'"{_QUOTED_BODY}"[^,]*+'
_ENDS_OPEN = rf'\A(?:(?:{_QUOTED_FIELD}|(?!")[^,]*+),)*+"{_QUOTED_BODY}\z'
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"
_ENCLOSING_QUOTES = rf'\A"({_QUOTED_BODY})"'


def ends_inside_quotes(line: str, starts_inside: bool = False) -> str:
    """Check whether a quoted field is still open at the end of the line."""
    text = f"""concat('"', {line})""" if starts_inside else line
    return f"""if(contains({line}, '"'), {text} RLIKE {quoted(_ENDS_OPEN)}, {starts_inside})"""


def split_fields(record: str) -> str:
    """Split a record into unquoted fields. Unlike ``from_csv``, this preserves the field count."""
    fields = f"regexp_extract_all(concat({record}, ','), {quoted(_FIELD_AND_COMMA)}, 1)"
    body = f"regexp_replace(field, {quoted(_ENCLOSING_QUOTES)}, '$1')"
    text = f"""if(startswith(field, '"'), replace({body}, '""', '"'), field)"""
    unquoted = f"transform({fields}, field -> {text})"
    return f"""if(contains({record}, '"'), {unquoted}, split({record}, ','))"""


def normalize_header(header: str) -> str:
    """Trim and lowercase a header name, replacing spaces and hyphens with underscores."""
    return f"translate(lower({strip_white_space(header)}), ' -', '__')"

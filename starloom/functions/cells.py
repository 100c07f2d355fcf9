"""Lenient parsers for raw text cells. Invalid input returns null instead of raising, even in ANSI mode."""

from collections.abc import Sequence

from starloom.functions.sql_text import to_sql_list, quoted

# Unicode whitespace and the four ASCII separator characters, for use inside a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

_MONTH_FIRST = r"(\d\d?)([/-])(\d\d?)\2(?!0000)(\d{4})"
_YEAR_FIRST = r"(?!0000)(\d{4})-(\d\d)-(\d\d)"
_TIME = r" (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
# The last alternative matches any non-date input, so it is rewritten to a string that casts to null.
_DATE_OR_ANY_PATTERN = rf"(?s)\A(?:(?:{_MONTH_FIRST}|{_YEAR_FIRST})(?:{_TIME})?\z|.*)"
_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_FIRST_WORD = rf"\A[{WHITE_SPACE}]*+([^{WHITE_SPACE}]++)"
_OUTER_WHITE_SPACE = rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z"


def null_if_missing(cell: str, null_tokens: Sequence[str]) -> str:
    """Replace values that exactly match one of ``null_tokens`` with null."""
    return (
        f"if({cell} IN ({to_sql_list(null_tokens)}), NULL, {cell})"
        if null_tokens
        else cell
    )


def parse_date(cell: str, patterns: Sequence[str] = ()) -> str:
    """Parse a cell as a date, discarding any time component.

    The default formats are ``M/d/yyyy``, ``M-d-yyyy`` and ``yyyy-MM-dd``, optionally followed by
    ``H:mm`` or ``H:mm:ss``. One regex rewrites all three to ISO format. This is much cheaper than
    trying datetime ``patterns`` in turn, as Spark throws and catches an exception per failed parse.
    """
    if patterns:
        return f"coalesce({', '.join(f'try_to_date({cell}, {quoted(p)})' for p in patterns)})"
    iso_date = (
        f"regexp_replace({cell}, {quoted(_DATE_OR_ANY_PATTERN)}, '$4$5-$1$6-$3$7')"
    )
    return f"try_cast({iso_date} AS date)"


def parse_number(cell: str) -> str:
    """Parse a decimal string to the nearest double, returning infinity on overflow.

    A plain cast would also accept ``7d``, ``inf`` and ``NaN``.
    """
    return f"CAST(if({cell} RLIKE {quoted(_NUMBER)}, {cell}, NULL) AS double)"


def null_if_infinite(number: str) -> str:
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def longer_than(cell: str, max_length: int) -> str:
    """Check whether the cell exceeds ``max_length`` characters, testing byte length first as a fast path."""
    return f"(octet_length({cell}) > {max_length} AND length({cell}) > {max_length})"


def first_word(cell: str) -> str:
    """Return the first whitespace-delimited token, or null if there is none."""
    return f"get(regexp_extract_all({cell}, {quoted(_FIRST_WORD)}, 1), 0)"


def strip_white_space(cell: str) -> str:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return f"regexp_replace({cell}, {quoted(_OUTER_WHITE_SPACE)}, '')"

"""Text normalization that emulates a database collation ignoring case, accents and trailing spaces."""

import unicodedata
from functools import cache

from starloom.functions.sql_text import quoted

# Code point ranges for combining accents and for accented Latin, Greek and Cyrillic letters.
_ACCENTS = range(0x300, 0x370)
_LETTERS = range(0xC0, 0x2000)


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each accented lowercase letter to its base letter using Unicode NFD decomposition."""
    accent_map = {"ς": "σ"}
    for letter in filter(str.islower, map(chr, _LETTERS)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and all(ord(mark) in _ACCENTS for mark in marks):
            accent_map[letter] = base
    return accent_map


def fold_case_and_accents(text: str) -> str:
    """Lowercase the text and strip accents and trailing spaces.

    Spark's accent-insensitive collations are more permissive: they also equate a non-breaking space
    with a space and a superscript with its digit, and they ignore control characters.
    """
    accent_map = _build_accent_map()
    # translate() drops characters that have no replacement, which removes the combining accents.
    accented = "".join(accent_map) + "".join(map(chr, _ACCENTS))
    return f"rtrim(translate(lower({text}), {quoted(accented)}, {quoted(''.join(accent_map.values()))}))"

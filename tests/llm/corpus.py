"""Small synthetic corpora and shared test helpers."""

import random
import re

import numpy as np

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "record",
    "size",
    "kept",
    "score",
    "n_tokens",
    "shard",
    "copies",
    "length",
    "offset",
    "spans",
]

# Null, negative and duplicate IDs; null, empty and blank texts; duplicate rows.
EDGE_CASE_ROWS = [
    (
        None,
        "a text without an id, long enough to hold more than ten separate words in all",
    ),
    (None, None),
    (-(2**62), "é ü 漢字 😀 tab\tand\x0bvertical\x0cfeeds\r\nand a no-break\xa0space"),
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "one"),
    (
        9005,
        "the very same row, which the table holds twice over, word for word and id for id",
    ),
    (
        9005,
        "the very same row, which the table holds twice over, word for word and id for id",
    ),
    (9005, "another text under that id"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    syllables = [
        "an",
        "ber",
        "co",
        "de",
        "el",
        "fi",
        "gor",
        "hu",
        "in",
        "ké",
        "lo",
        "mar",
        "ne",
        "st",
    ]
    sentences = []
    while n_words > 0:
        length = min(n_words, rng.randint(4, 14))
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= length
    return "".join(sentences).rstrip()


def documents(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns that conflict with the operators' internal names."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .selectExpr("*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS))
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(ids: list, adjacency: np.ndarray) -> list[tuple]:
    """Return (ID, degree, minimum ID in its component) for each node of a dense adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    degrees = reachable.sum(axis=1) - 1
    while (
        (expanded := reachable.astype(np.float32) @ reachable > 0) != reachable
    ).any():
        reachable = expanded
    has_id = np.array([value is not None for value in ids])
    component_ids = [
        min((ids[node] for node in np.flatnonzero(row & has_id)), default=None)
        for row in reachable
    ]
    return sort_rows(zip(ids, degrees.tolist(), component_ids))

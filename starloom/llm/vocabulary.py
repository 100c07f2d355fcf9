"""Encode a corpus as word-level token ids for language models.

Each text is tokenized into ASCII-lowercased words followed by an end token. Ids are assigned by
descending frequency, so common tokens get small ids that pack well, and a token's count can be
derived from its id and a small table. The vocabulary itself is never collected or broadcast: each
slice of the corpus looks up its own distinct words with a join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.exchange import pack, unpack
from starloom.llm.tables import assign_row_keys, materialize_to_parquet, temporary
from starloom.llm.tasks import Columns, batch_builder, map_slices, columns_to_numpy
from starloom.llm.text import hash_strings, split_words
from starloom.operators.ordering import number_rows

_SLICE_BYTES = 8 << 20
_END_TOKEN = ""


@dataclass(frozen=True)
class Frequencies:
    """The distinct training ``counts`` in descending order, and the number of tokens with each (``sizes``)."""

    counts: np.ndarray
    sizes: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def n_distinct(self) -> int:
        """The vocabulary size, also used as the id for out-of-vocabulary tokens."""
        return int(self.sizes.sum())

    def count_of(self, token_ids: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0)[self._class_of(token_ids)]

    def total_below(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the cumulative count of all tokens with lower ids."""
        classes = self._class_of(token_ids)
        within_class = (
            token_ids - lengths_to_offsets(self.sizes)[classes]
        ) * np.append(self.counts, 0)[classes]
        return lengths_to_offsets(self.counts * self.sizes)[classes] + within_class

    def _class_of(self, token_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum(self.sizes), token_ids, "right")


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary whose ``table`` maps each ``word`` (a 64-bit hash) to its ``token`` id and ``count``."""

    table: DataFrame
    frequencies: Frequencies

    @classmethod
    def of(cls, table: DataFrame) -> "Vocabulary":
        # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
        classes = sorted(
            table.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        return cls(table, Frequencies(*np.array(classes, np.int64).reshape(-1, 2).T))


@dataclass(frozen=True)
class Corpus:
    """An encoded corpus. ``documents`` maps ``row`` to ``doc_id``. Read ``slices`` with ``unpack_slice``."""

    documents: DataFrame
    slices: DataFrame
    vocabulary: Vocabulary


def encode_corpus(
    documents: DataFrame, training: str = "true", vocabulary: Vocabulary | None = None
) -> Corpus:
    """Encode all documents as token ids, using ``vocabulary`` or building one from the training documents.

    ``training`` is a SQL predicate over the columns of ``documents``; null is treated as false.
    """
    flagged = documents.selectExpr(
        "doc_id", "coalesce(text, '') AS text", f"coalesce({training}, false) AS trains"
    )
    records = assign_row_keys(flagged, "doc_id", "text", "trains")
    schema = "slice long, packed binary, words array<long>, counts array<int>"
    with temporary(
        map_slices(
            records.select("row", "record.*"), _tokenize_slice, schema, _SLICE_BYTES
        )
    ) as tokenized:
        vocabulary = vocabulary or _build_vocabulary(tokenized)
        words = tokenized.selectExpr("slice", "posexplode(words) AS (code, word)")
        token_mapping = words.join(vocabulary.table, "word").selectExpr(
            "slice AS in_slice", "code", "token"
        )
        slices = _remap_token_ids(
            tokenized.select("slice", "packed"),
            token_mapping,
            vocabulary.frequencies.n_distinct,
        )
        return Corpus(
            records.select("row", "record.doc_id"),
            materialize_to_parquet(slices),
            vocabulary,
        )


def unpack_slice(slices: pa.RecordBatch) -> list[np.ndarray]:
    """Return per-document row keys, token counts and training flags, followed by the concatenated token ids."""
    return [
        np.concatenate(parts)
        for parts in zip(*map(unpack, slices["packed"].to_pylist()))
    ]


def extract_trigrams(
    slices: pa.RecordBatch, unknown_id: int, only_training: bool = False
) -> list[np.ndarray]:
    """Return the row key, u, v and w of each trigram whose middle token v is in the vocabulary.

    Each document's initial context is ``unknown_id`` followed by an end token.
    """
    row_keys, lengths, is_training, w = unpack_slice(slices)
    u, v = np.roll(w, 2), np.roll(w, 1)
    u[lengths_to_offsets(lengths)[:-1]] = unknown_id
    mask = (
        (v != unknown_id) & np.repeat(is_training > 0, lengths)
        if only_training
        else v != unknown_id
    )
    return [column[mask] for column in (np.repeat(row_keys, lengths), u, v, w)]


def _tokenize_slice(batch: pa.RecordBatch) -> Columns:
    """Return a slice encoded with slice-local ids, plus its distinct word hashes and their training counts."""
    row_keys, is_training = columns_to_numpy(batch, "row", "trains")
    words = split_words(pc.ascii_lower(batch["text"]))
    hashes = hash_strings(
        pa.concat_arrays([pa.array([_END_TOKEN]), words.vocabulary])
    ).view(np.int64)
    codes = np.insert(words.codes + 1, words.offsets[1:], 0)
    counts = np.bincount(
        codes[np.repeat(is_training, words.counts + 1)], minlength=len(hashes)
    ).astype(np.int32)
    return [
        row_keys[:1],
        [pack([row_keys, words.counts + 1, is_training, codes])],
        [hashes],
        [counts],
    ]


def _build_vocabulary(tokenized: DataFrame) -> Vocabulary:
    slice_counts = tokenized.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, count)"
    ).filter("count > 0")
    with temporary(
        slice_counts.groupBy("word").agg(F.expr("sum(count) AS count"))
    ) as totals:
        return Vocabulary.of(
            materialize_to_parquet(
                number_rows(totals, [F.desc("count"), "word"], "token", after=-1)
            )
        )


def _remap_token_ids(
    slices: DataFrame, token_mapping: DataFrame, unknown_id: int
) -> DataFrame:
    schema = "n_tokens long, packed binary"
    build_batch = batch_builder(schema)

    def remap_slice(slice_table: pa.Table, slice_mapping: pa.Table) -> pa.Table:
        *document_columns, codes = unpack(slice_table["packed"][0].as_py())
        local_ids, global_ids = columns_to_numpy(slice_mapping, "code", "token")
        lookup = np.full(max(codes.max(), local_ids.max(initial=0)) + 1, unknown_id)
        lookup[local_ids] = global_ids
        return pa.table(
            build_batch([[len(codes)], [pack([*document_columns, lookup[codes]])]])
        )

    return (
        slices.groupBy("slice")
        .cogroup(token_mapping.groupBy("in_slice"))
        .applyInArrow(remap_slice, schema)
    )

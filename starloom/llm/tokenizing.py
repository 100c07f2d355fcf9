"""A common interface for public tokenizers: Hugging Face ``tokenizers`` (.json) and SentencePiece (.model).

No BOS, EOS or padding tokens are added, nothing is truncated, and special tokens in the input get
the library's default handling. The tokenizer file must exist on every executor.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from starloom.errors import MissingInputError
from starloom.llm.arrays import (
    split_by_weight,
    lengths_to_offsets,
    run_offsets,
    sort_order,
)
from starloom.llm.text import from_bytes, to_bytes

TOKEN_ID = np.dtype("<u4")

_MAX_CACHE_BYTES = 20 << 20
_ENCODE_BATCH_SIZE = 200_000
_WORDS_PER_TEXT = 200


@dataclass(frozen=True)
class WordStarts:
    """Character offsets of word boundaries that no token spans, and the token count before each."""

    n_tokens: int
    positions: np.ndarray
    tokens_before: np.ndarray


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class SentencePieceTokenizer:
    """Tokenizer backed by a SentencePiece model."""

    longest_special = 0

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        splits_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._opens_word = np.array(
            [splits_at_spaces and piece.startswith("▁") for piece in pieces]
        )
        self._ends_blank = np.array([piece.endswith("▁") for piece in pieces])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        return _flatten(
            [np.array(self._model.encode(text), TOKEN_ID) for text in texts.to_pylist()]
        )

    def word_starts(self, text: str) -> WordStarts:
        encoded = self._model.encode(text, out_type="offset_mapping")
        ids = np.array(encoded["ids"], np.int64)
        starts = (
            np.flatnonzero(self._opens_word[ids[1:]] & ~self._ends_blank[ids[:-1]]) + 1
        )
        return WordStarts(
            len(ids),
            np.array([encoded["offsets"][i][0] for i in starts], np.int64),
            starts,
        )


class JsonTokenizer:
    """Tokenizer backed by a ``tokenizers`` JSON file. Its pre-tokenizer defines the word boundaries."""

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._model = tokenizers.Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        encoded = []
        for batch_slice in split_by_weight(
            pc.binary_length(texts).to_numpy() + 1, _ENCODE_BATCH_SIZE
        ):
            batch = self._model.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            encoded += [np.array(encoding.ids, TOKEN_ID) for encoding in batch]
        return _flatten(encoded)

    def word_starts(self, text: str) -> WordStarts:
        encoded = self._model.encode(text, add_special_tokens=False)
        starts = run_offsets(np.array(encoded.word_ids))[:-1]
        offsets = encoded.offsets
        return WordStarts(
            len(offsets),
            np.array([offsets[i][0] for i in starts.tolist()], np.int64),
            starts,
        )


class ByteLevelTokenizer(JsonTokenizer):
    """Byte-level BPE tokenizer that encodes each distinct word once and caches the result.

    The pre-tokenizer always splits between a visible character and whitespace, and between a letter
    and a period or comma, and never looks across these boundaries. A text's token ids are therefore
    the concatenated ids of the segments between boundaries, which repeat frequently.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        vocabulary = self._model.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and not config["model"].get("dropout")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                token["content"].isascii()
                and set(token["content"]).isdisjoint(" \n.,")
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes. Caches the first words seen, as they tend to be common."""
        cached_indices = pc.index_in(self._known_words, words)
        is_new = np.ones(len(words), bool)
        is_new[cached_indices.drop_null().to_numpy()] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(cached_indices.is_valid()), new_ids]
        )
        if (
            sum(
                array.nbytes
                for array in (self._known_words, self._known_ids, new_words, new_ids)
            )
            <= _MAX_CACHE_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(
            sort_order(
                np.append(cached_indices.drop_null().to_numpy(), np.flatnonzero(is_new))
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them at safe boundaries to avoid most of the library's per-text overhead."""
        data, offsets = to_bytes(words)
        last_byte = data[offsets[1:] - 1]
        is_standalone = (
            (data[offsets[:-1]] != ord(" ")) | (last_byte <= 0x20) | (last_byte >= 0x7F)
        )
        order = np.argsort(is_standalone, kind="stable")
        n_joinable = int((~is_standalone).sum())
        data, offsets = to_bytes(words.take(order))
        texts = from_bytes(
            data, np.append(offsets[:n_joinable:_WORDS_PER_TEXT], offsets[n_joinable:])
        )
        ids, _ = super().encode(texts.cast(pa.large_string()))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return from_bytes(ids, token_offsets * TOKEN_ID.itemsize).take(
            sort_order(order)
        )


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a tokenizer from a file, caching it per worker process."""
    if path.endswith(".model"):
        return SentencePieceTokenizer(path)
    with open(path, encoding="utf-8") as file:
        return (
            ByteLevelTokenizer(path)
            if ByteLevelTokenizer.suits(json.load(file))
            else JsonTokenizer(path)
        )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end, that marks guaranteed pre-tokenizer splits."""
    padded = np.concatenate((np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)))
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - np.uint8(0xE1) > 2)
    after_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current == ord(".")) | (current == ord(","))
    return after_visible & is_space | after_letter & is_punct


def _flatten(encoded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.empty(0, TOKEN_ID), *encoded]), lengths_to_offsets(
        [len(ids) for ids in encoded]
    )

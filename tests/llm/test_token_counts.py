import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.queries import TOKENIZER
from starloom.llm.token_counts import count_tokens
from starloom.llm.tokenizing import (
    ByteLevelTokenizer,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'saé7漢😀\xa0\x85\u1680\u2003\u3000\x1c\x00",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "<|",
]


def load_reference_encoder(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_reference_encoder(resolve_tokenizer_path(TOKENIZER))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encode, texts):
    tokenizer = load_tokenizer(resolve_tokenizer_path(TOKENIZER))
    assert isinstance(tokenizer, ByteLevelTokenizer)
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


@pytest.mark.parametrize(
    "name", [TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(3)
    long_run_texts = [
        "x" * 3000,
        " " * 2000,
        "漢" * 1500,
        prose(rng, 80) + "7" * 300 + prose(rng, 400),
    ]
    texts = [
        prose(rng, 20_000),
        *long_run_texts,
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=600)) for _ in range(60)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (0, texts[0]), (None, texts[1])]
    encode = load_reference_encoder(resolve_tokenizer_path(name))
    counts = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        chunk_chars=100,
        overlap_chars=70,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert sort_rows(counts.collect()) == sort_rows(expected)


def test_empty_input_returns_no_counts(spark):
    counts = count_tokens(documents(spark, []), resolve_tokenizer_path(TOKENIZER))
    assert (counts.columns, counts.count()) == (["doc_id", "n_bytes", "n_tokens"], 0)

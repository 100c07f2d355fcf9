"""Tests for deobfuscation and toxicity scoring. The insults are synthetic, and some are deliberately misspelt."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.char_model import advance_state, to_symbols
from starloom.llm.deobfuscation import build_lattice, restore_texts, viterbi
from starloom.llm.text import code_points
from starloom.llm.toxicity import fit_toxicity, restore_documents, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blortish", "snivlop", "grawlix", "plonkwit"]
OBFUSCATIONS = [
    str,
    str.upper,
    " ".join,
    ".".join,
    lambda word: word.translate(str.maketrans("oials", "0!41$")),
    lambda word: " ".join(word.translate(str.maketrans("oia", "014"))),
    lambda word: word.replace("i", "iiiii").replace("o", "ooo"),
    lambda word: word.replace("i", "*"),
]


def generate_comment(rng, insult=""):
    return f"{prose(rng, rng.randint(0, 60))} {insult} {prose(rng, rng.randint(1, 60))}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    rows = [
        (n, generate_comment(rng, "" if n % 5 else rng.choice(INSULTS)))
        for n in range(600)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(600)),
        (None, 1),
        (1, None),
        (0, 0),
        (9001, 0),
        (9005, 0),
    ]
    return fit_toxicity(
        documents(spark, [*rows, *EDGE_CASE_ROWS]),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_restores_obfuscated_text_and_only_normalizes_plain_text(model):
    obfuscated = [
        f"Berco {obfuscate(insult)}, mar!"
        for insult in INSULTS
        for obfuscate in OBFUSCATIONS
    ]
    plain = [
        prose(random.Random(17), 300),
        "gor 1984 (de) 3.50",
        "",
        "x1" * 5000 + " blortish",
    ]
    restored = restore_texts(model.spelling, pa.array(obfuscated + plain)).to_pylist()
    assert restored[: len(obfuscated)] == [
        f"berco {insult}, mar!" for insult in INSULTS for _ in OBFUSCATIONS
    ]
    assert restored[len(obfuscated) : -1] == [
        " ".join(text.lower().split()) for text in plain[:-1]
    ]
    assert restored[-1].endswith(" blortish")


@pytest.mark.parametrize(
    "word", ["b10r7!sh", "s n i v l", "gr44w.l*x", "1111l", "de--ell"]
)
def test_viterbi_finds_minimum_cost_path(model, word):
    points, offsets = code_points(pa.array([word]))
    emissions, costs = build_lattice(points, offsets)
    paths = np.array(
        list(product(*(np.flatnonzero(np.isfinite(arc_costs)) for arc_costs in costs)))
    )
    emitted = emissions[np.arange(len(word)), paths]
    path_costs = costs[np.arange(len(word)), paths].sum(axis=1)
    state = np.zeros(len(paths), np.int64)
    for column in (*emitted.T, np.full(len(paths), ord(" "))):
        path_costs += np.where(
            column < 0, 0, model.spelling.cost(state, to_symbols(column))
        )
        state = np.where(column < 0, state, advance_state(state, to_symbols(column)))
    matches_viterbi = (
        emitted == viterbi(model.spelling, emissions, costs, offsets)
    ).all(axis=1)
    assert path_costs[matches_viterbi].min() == pytest.approx(path_costs.min())


def test_chunked_decoding_of_long_spaced_runs_matches_unchunked(model):
    rng = random.Random(20)

    def random_letters(count):
        return "".join(filter(str.isalpha, prose(rng, count).lower()))[-count:]

    # Place the insult across a chunk boundary at every possible offset.
    prefix_lengths = [0, 30, *range(500, 516), *range(1012, 1028)]
    runs = pa.array(
        [
            " ".join(f"{random_letters(count)}blortish{random_letters(600)}")
            for count in prefix_lengths
        ]
    )
    points, offsets = code_points(runs)
    unchunked = np.split(
        viterbi(model.spelling, *build_lattice(points, offsets), offsets), offsets[1:-1]
    )
    restored = restore_texts(model.spelling, runs).to_pylist()
    assert restored == [
        "".join(map(chr, emitted[emitted >= 0])) for emitted in unchunked
    ]
    assert (
        all("blortish" in text for text in restored)
        and (model.score(runs) >= 0.3).all()
    )


def test_detects_held_out_toxic_documents_for_any_obfuscation_and_length(spark, model):
    rng = random.Random(18)
    toxic = [
        generate_comment(rng, obfuscate(insult))
        for insult in INSULTS
        for obfuscate in OBFUSCATIONS
    ]
    toxic += [f"{prose(rng, 50_000)} grawlix", "snivlops"]
    clean = [*(generate_comment(rng) for _ in range(100)), prose(rng, 50_000)]
    scores = score_toxicity(
        documents(spark, [*enumerate(toxic + clean), *EDGE_CASE_ROWS]), model
    ).collect()
    assert len(scores) == len(toxic + clean + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert sorted(row.doc_id for row in scores if row.score >= 0.3) == list(
        range(len(toxic))
    )


def test_handles_null_texts_and_empty_tables(spark, model):
    assert sort_rows(
        restore_documents(documents(spark, [(1, None)]), model.spelling).collect()
    ) == [(1, "")]
    untrained_model = fit_toxicity(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert untrained_model.score(pa.array(["", "bl0rtish"])).tolist() == [0, 0]
    assert score_toxicity(documents(spark, []), untrained_model).count() == 0
    empty_text_model = fit_toxicity(
        documents(spark, [(1, None), (2, "")]),
        create_df(spark, LABELS_SCHEMA, [(1, 0), (2, 0)]),
    )
    assert empty_text_model.score(pa.array([""])).tolist() == [0]

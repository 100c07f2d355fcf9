import random
import textwrap
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.license_templates import TEMPLATES, Template
from starloom.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose

WORD_LISTS = st.lists(st.sampled_from("abcd"), min_size=2, max_size=14)


def dice(left_words, right_words):
    left_bigrams, right_bigrams = (
        Counter(zip(words, words[1:])) for words in (left_words, right_words)
    )
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    WORD_LISTS,
    st.lists(WORD_LISTS, min_size=1, max_size=3),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_size_bounds_never_prune_best_match(words, templates, threshold):
    index = TemplateIndex(
        [Template(str(n), " ".join(template)) for n, template in enumerate(templates)],
        threshold,
    )
    passages = [
        words[start:end] for end in range(len(words) + 1) for start in range(end)
    ]
    best_score = max(
        dice(passage, template) for passage in passages for template in templates
    )
    _, matches, _ = index.scan(pa.array(["a b", " ".join(words), "c d"]))
    assert max((match.dice for match in matches), default=None) == (
        best_score if best_score >= threshold else None
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(WORD_LISTS, min_size=1, max_size=4),
    WORD_LISTS,
    st.sampled_from(["", "a", "b d", "absent"]),
)
def test_matches_have_exact_dice_contain_keywords_and_are_batch_independent(
    texts, template, keywords
):
    index = TemplateIndex([Template("example", " ".join(template), keywords)], 0.5)
    batch_matches = index.scan(pa.array(map(" ".join, texts)))
    assert batch_matches == [
        index.scan(pa.array([" ".join(words)]))[0] for words in texts
    ]
    for words, matches in zip(texts, batch_matches, strict=True):
        for match in matches:
            passage = words[match.first_word : match.first_word + match.n_words]
            assert match.dice == dice(passage, template) and set(
                keywords.split()
            ) <= set(passage)


def test_finds_all_concatenated_licenses_in_one_text():
    templates = TEMPLATES[:7] * 200
    (matches,) = TemplateIndex(TEMPLATES, 0.8).scan(
        pa.array(["\nPackage\n".join(template.text for template in templates)])
    )
    sorted_matches = sorted(matches, key=lambda match: match.first_word)
    assert [match[:2] for match in sorted_matches] == [
        (template.license, 1) for template in templates
    ]


def test_each_template_matches_only_itself():
    batch_matches = TemplateIndex(TEMPLATES, 0.8).scan(
        pa.array([template.text for template in TEMPLATES])
    )
    for template, matches in zip(TEMPLATES, batch_matches, strict=True):
        assert [match[:2] for match in matches] == [(template.license, 1)]


def test_detects_licenses_in_comments_long_texts_and_reworded_notices(spark):
    rng = random.Random(13)
    reworded = (
        TEMPLATES[0]
        .text.replace("AUTHORS OR COPYRIGHT HOLDERS", "MAKERS OF THIS EXAMPLE")
        .lower()
    )
    rows = [
        (
            1,
            f"// All rights reserved.\n{textwrap.indent(textwrap.fill(reworded, 50), ' * ')}\nint main() {{}}",
        ),
        (
            2,
            f"{prose(rng, 50_000)} It is licenced under the GNU General Public Licence, version 2.",
        ),
        (
            3,
            "Licensed under the Example License, Version 2.0, and not under any other.",
        ),
        (4, "Photo: licensed under CC BY-NC 4.0."),
        *EDGE_CASE_ROWS,
    ]
    scanned_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "license", "matches.license"
    )
    assert sort_rows(scanned_df.collect()) == sort_rows(
        [
            (1, "MIT", ["MIT", "All-Rights-Reserved"]),
            (2, "GPL-2.0", ["GPL-2.0"]),
            (3, None, []),
            (4, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
            *((doc_id, None, []) for doc_id, _ in EDGE_CASE_ROWS),
        ]
    )
    assert scan_licenses(documents(spark, [])).count() == 0
    assert scan_licenses(documents(spark, [(1, None)])).first().matches == []

"""Test that sequence alignment detects license notices without false positives on similar text."""

import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventgate.llm.license_texts import TEMPLATES, LicenseTemplate
from eventgate.llm.licenses import scan_licenses
from eventgate.llm.patience import align
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
)


def longest_common_length(text, template):
    dp_row = [0] * (len(template) + 1)
    for word in text:
        candidates = [
            max(dp_row[i + 1], dp_row[i] + (word == template_word))
            for i, template_word in enumerate(template)
        ]
        dp_row = list(itertools.accumulate([0, *candidates], max))
    return dp_row[-1]


def run_license_scan(spark, texts, **options):
    result = scan_licenses(documents(spark, [(1, text) for text in texts]), **options)
    return {row.text: row for row in collect_and_check_passthrough(result, len(texts))}


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_align_matches_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1]
        for prev, curr in itertools.pairwise(pairs)
    )
    assert len(align(text, text)) == len(text)


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_align_finds_longest_common_subsequence_for_unique_words(text, template):
    assert len(align(text, template)) == longest_common_length(text, template)


def test_align_matches_repeated_words_within_gaps():
    assert align("x the a the b the".split(), "the a y the b the".split()) == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_identifies_each_template_unambiguously(spark):
    template_by_text = {
        f"é the end of it. {template.text.upper()}\nthe rest": template
        for template in TEMPLATES
    }
    for text, row in run_license_scan(spark, list(template_by_text)).items():
        assert (row.license, row.category, row.coverage) == (
            *template_by_text[text][:2],
            1,
        )
        (notice,) = row.notices
        assert text.encode()[notice.begin : notice.end].decode() == template_by_text[
            text
        ].text.upper().rstrip(".")


def test_detects_edited_and_repeated_notices_without_false_positives(spark):
    rng = random.Random(7)
    mit_words = TEMPLATES[1].text.split()
    expected = {
        " ".join(
            "amended" if i % 12 == 5 else word for i, word in enumerate(mit_words)
        ): ["MIT"],
        f"{random_text(rng, 100_000)} Licensed under the MIT license. All rights reserved": [
            "MIT",
            "All-Rights-Reserved",
        ],
        "Released under the MIT License. " * 500: ["MIT"] * 500,
        " ".join(mit_words[: len(mit_words) // 2]): [],
        " ".join(rng.sample(mit_words, len(mit_words))): [],
        " ".join(f"{word} {random_text(rng, 5)}" for word in mit_words): [],
        "Released under the Zlib License. All of the rights were reserved.": [],
        "// SPDX-License-Identifier: LGPL-2.1-or-later\nint main() {}": ["LGPL-2.1"],
        "# SPDX-License-Identifier: Beerware": [],
        "All rights": [],
        "reserved": [],
    }
    actual = run_license_scan(spark, list(expected))
    assert {
        text: [notice.license for notice in row.notices] for text, row in actual.items()
    } == expected
    assert [actual[text].license for text in expected][:4] == [
        "MIT",
        "MIT",
        "MIT",
        None,
    ]
    assert 0.88 < actual[next(iter(expected))].coverage < 0.95


def test_breaks_ties_by_template_order(spark):
    templates = [
        LicenseTemplate("blank", "", "--"),
        LicenseTemplate("first", "", "a b c d e"),
        LicenseTemplate("second", "", "a b c d f"),
    ]
    (row,) = run_license_scan(spark, ["a b c d"], templates=templates).values()
    assert (row.license, row.coverage, len(row.notices)) == ("first", 0.8, 1)


@pytest.mark.parametrize(
    ("rows", "templates"),
    [(EDGE_CASE_ROWS, TEMPLATES), (EDGE_CASE_ROWS, []), ([], TEMPLATES)],
)
def test_returns_no_license_when_no_template_matches(spark, rows, templates):
    for row in collect_and_check_passthrough(
        scan_licenses(documents(spark, rows), templates), len(rows)
    ):
        assert (row.notices, row.license, row.coverage) == ([], None, 0)

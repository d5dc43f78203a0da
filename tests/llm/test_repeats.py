"""Test exact substring deduplication against a brute-force reference implementation."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventgate.llm.repeats import remove_repeats
from eventgate.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
)


def assert_matches_reference(spark, rows, min_length, **options):
    expected = by_hand.remove_repeated_bytes(rows, min_length)
    for row in collect_and_check_passthrough(
        remove_repeats(documents(spark, rows), min_length, **options), len(rows)
    ):
        expected_spans, expected_bytes = expected[row.doc_id, row.text]
        assert ([tuple(span) for span in row.removed_spans], row.kept_bytes) == (
            expected_spans,
            expected_bytes,
        )


@given(
    st.text("ab\x00", min_size=1, max_size=60),
    st.integers(0, 12),
    st.sampled_from([HASH_BASES, (1, *HASH_BASES)]),
)
def test_sorts_suffixes_despite_collision_on_first_hash_base(text, depth, bases):
    data = text.encode()
    offsets = np.arange(len(data))
    suffixes = [data[offset : offset + depth] for offset in offsets]
    groups = offsets // 25
    order, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8),
        offsets,
        np.array([*map(len, suffixes)]),
        groups,
        bases,
    )
    assert [(groups[i], suffixes[i]) for i in order] == sorted(
        zip(groups, suffixes, strict=True)
    )
    for rank in offsets[offsets % 25 > 0]:
        assert lcp[rank] == len(
            os.path.commonprefix([suffixes[order[rank - 1]], suffixes[order[rank]]])
        )


def test_raises_on_unresolved_hash_collision():
    anagrams = np.frombuffer(b"baab", np.uint8)
    with pytest.raises(ArithmeticError):
        sort_suffixes(
            anagrams, np.array([0, 2]), np.array([2, 2]), np.zeros(2), bases=[1]
        )


@pytest.mark.parametrize("max_group", [1024, 2])
def test_deduplicates_documents_passages_and_periodic_text(spark, max_group):
    rng = random.Random(1)
    passage = random_text(rng, 40)
    original = random_text(rng, 300)
    long_text = random_text(rng, 30_000, "abcdé")
    texts = [
        f"{random_text(rng, 8)}{passage[: rng.randint(95, 130)]}{random_text(rng, 8)}"
        for _ in range(60)
    ]
    texts += [original] * 30 + [
        original.replace(original[i : i + 4], "é") for i in range(0, 900, 90)
    ]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "abc" * 900,
        passage[:70] * 9,
        long_text + long_text[70_000:71_000],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, original), (7, texts[7]), *EDGE_CASE_ROWS]
    rng.shuffle(rows)
    assert_matches_reference(spark, rows, 100, max_group=max_group)


@pytest.mark.parametrize("min_length", [1, 14])
def test_matches_reference_on_binary_alphabet(spark, min_length):
    rng = random.Random(min_length)
    rows = [(-i, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for i in range(150)]
    assert_matches_reference(spark, rows, min_length, max_group=40)


def test_keeps_shared_passage_once_for_duplicate_doc_id(spark):
    passage = random_text(random.Random(2), 40)
    result = remove_repeats(
        documents(spark, [(1, f"é{passage}"), (1, f"©{passage}")])
    ).collect()
    assert sorted(row.kept_text for row in result) in (
        [f"é{passage}", "�"],
        [f"©{passage}", "�"],
    )


def test_collapses_long_single_character_run(spark):
    row = (
        remove_repeats(documents(spark, [(1, "a" * 3_000_000)]))
        .select("removed_spans", "kept_text")
        .first()
    )
    assert row == ([(1, 3_000_000)], "a")


def test_empty_input(spark):
    assert_matches_reference(spark, [], 100)

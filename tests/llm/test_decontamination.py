"""Test that the FM-index finds the same benchmark n-grams as a brute-force scan."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventgate.llm.decontamination import BLOCK_BYTES, decontaminate
from eventgate.llm.fm_index import FmIndex, build_suffix_array
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    get_physical_plan,
    random_text,
)

SYMBOLS = st.sampled_from([0, 1, 300, 70_000])


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(2)


@given(st.lists(SYMBOLS, max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    text = [symbol + 1 for symbol in symbols] + [0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(
    st.lists(SYMBOLS, max_size=200),
    st.lists(SYMBOLS, min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_search_and_locate(text, pattern, sample_rate):
    index = FmIndex(np.array(text, np.int64), 70_001, sample_rate)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([len(pattern)]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 900])
def test_finds_all_ngrams_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(3)
    passages = [
        random_text(rng, n_words, "abé1")
        for n_words in (3, 9, 10, 11, 25, 40, 60, 60, 60, 30, 12, 15)
    ]
    items = [
        *enumerate(passages),
        (100, passages[2]),
        (2, passages[2]),
        (None, "nameless item"),
    ]
    items += [(50, None), (51, "?!"), (52, "la " * 10)]
    texts = [
        f"{random_text(rng, 5)} {text[rng.randrange(9) :].upper().replace(' ', ',\n')}."
        for text in passages * 2
    ]
    texts += [
        *passages,
        " ".join(passages),
        passages[2][:20],
        passages[2][20:],
        "Nameless item",
        "la " * 50_000,
    ]
    texts += [f"{random_text(rng, 100_000)} {passages[4]}"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = by_hand.compute_overlap([text for _, text in rows], items)
    result = decontaminate(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    for row in collect_and_check_passthrough(result, len(rows)):
        assert (row.n_words, row.n_hit, row.item_ids) == expected[row.text]
        assert (
            row.contaminated == (row.n_hit > 0) == (row.kept_text != (row.text or ""))
        )


def test_merges_overlapping_and_adjacent_matches_into_one_span(spark):
    docs_df = documents(spark, [(1, "é: A b, c d; E f. Then a b c!")], 1)
    row = decontaminate(
        docs_df, benchmark(spark, [(10, "a b c d"), (9, "e f")]), window_words=3
    ).first()
    assert [tuple(span) for span in row.removed_spans] == [(4, 17), (24, 29)]
    assert (row.kept_text, row.item_ids) == ("é: . Then !", ["10", "9"])


def test_filter_evaluates_udf_once_without_shuffle(spark):
    clean_df = decontaminate(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).filter("NOT contaminated")
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    collect_and_check_passthrough(clean_df, len(EDGE_CASE_ROWS))


def test_empty_input(spark):
    collect_and_check_passthrough(
        decontaminate(documents(spark, []), benchmark(spark, [(1, "a b")])), 0
    )


def test_accepts_kept_text_as_input_column_with_multiple_blocks(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "red green"), (2, "green blue")], "item_id int, text string"
    )
    docs_df = documents(spark, [(1, "a red green blue z")]).withColumnRenamed(
        "text", "kept_text"
    )
    (row,) = collect_and_check_passthrough(
        decontaminate(docs_df, benchmark_df, text="kept_text", block_bytes=1), 1
    )
    assert (row.kept_text, row.item_ids, row.n_hit) == ("a  z", ["1", "2"], 3)

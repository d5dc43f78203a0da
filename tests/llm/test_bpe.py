"""Test that BPE encoding matches tiktoken on the unchunked text and that decoding restores the input."""

import random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from eventgate.llm import bpe
from eventgate.llm.queries import rank_file
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
)


@settings(max_examples=500)
@given(st.text("as'tl1 \n\t.,/é数。 \x1c_", max_size=40), st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_pretokenization(text, chunk_chars):
    chunks = bpe.split_at_safe_boundaries(text, chunk_chars)
    matches = [
        match for chunk in chunks for match in regex.findall(bpe.SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(bpe.SPLIT_PATTERN, text)


@pytest.mark.parametrize("piece_chars", [3, bpe.CHUNK_CHARS])
def test_encode_matches_tiktoken_and_round_trips(spark, piece_chars):
    texts = [
        random_text(random.Random(0), 30_000),
        "It's   we'll\n\n <|endoftext|> 12345 ",
        "数据" * 40_000,
        "ab" * 40_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    tokenizer = by_hand.load_tokenizer(rank_file())
    encoded_df = bpe.encode(
        documents(spark, rows), rank_file(), piece_chars=piece_chars
    )
    for row in collect_and_check_passthrough(
        bpe.decode(encoded_df, rank_file()), len(rows)
    ):
        assert row.token_ids == tokenizer.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_long_whitespace_run_round_trips(spark):
    text = f"a{' ' * 1_500_000}b"
    encoded_df = bpe.encode(documents(spark, [(1, text)]), rank_file())
    assert bpe.decode(encoded_df, rank_file()).first().decoded == text.encode()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark):
    partial_emoji_ids = by_hand.load_tokenizer(rank_file()).encode_ordinary(
        "\U0001f600"
    )[:1]
    rows = [(partial_emoji_ids,), (None,), ([],), ([60_000],), ([-1],), ([64, None],)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>"), rank_file()
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xf0\x9f\x98",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_empty_input(spark):
    collect_and_check_passthrough(
        bpe.decode(bpe.encode(documents(spark, []), rank_file()), rank_file()), 0
    )

"""Test cross-document line deduplication with both broadcast and shuffle-based index lookups."""

import random
from collections import Counter

import numpy as np
import pytest

from eventgate.llm.lines import (
    MAX_BROADCAST_BYTES,
    build_line_index,
    drop_repeated_lines,
)
from eventgate.llm.perfect_hash import CountTable, build_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    get_physical_plan,
    random_text,
)


@pytest.mark.parametrize("n_keys", [1, 2, 100_000])
def test_perfect_hash_is_collision_free_and_returns_zero_for_unknown_keys(n_keys):
    hashes, fingerprints = np.random.default_rng(n_keys).integers(
        -(2**63), 2**63, (2, 2 * n_keys)
    )
    hashes[1] = hashes[0]
    counts = np.arange(1, n_keys + 1)
    arrays = build_table(hashes[:n_keys], fingerprints[:n_keys], counts)
    assert CountTable(**arrays).counts(hashes, fingerprints).tolist() == [
        *counts,
        *[0] * n_keys,
    ]
    assert (
        len(arrays["fingerprints"]) == 8 * n_keys
        and len(arrays["bits"]) <= 8 + n_keys // 2
    )


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_drops_lines_found_in_at_least_ten_documents(spark, max_broadcast_bytes):
    rng = random.Random(4)
    texts = [
        f"{random_text(rng, 4)}\n\n {rng.choice(['Menu', 'MENU\t\r'])}\n \n"
        for _ in range(10)
    ]
    texts += ["nine times\nnine times\nÉ"] * 9 + [
        "é",
        "menu",
        "menu ",
        "\n".join(["one document"] * 30),
    ]
    texts += ["\n".join(random_text(rng, 3) for _ in range(40_000)) + "\nmenu"]
    rows = [*enumerate(texts), *[(77, "a repeated row")] * 10, *EDGE_CASE_ROWS]
    counts = Counter(
        key
        for _, text in rows
        for key in {*map(bytes.strip, (text or "").encode().lower().split(b"\n"))}
    )
    assert {key for key, count in counts.items() if count >= 10} == {
        b"",
        b"menu",
        b"a repeated row",
    }

    result = drop_repeated_lines(
        documents(spark, rows), max_broadcast_bytes=max_broadcast_bytes
    )
    for row in collect_and_check_passthrough(result, len(rows)):
        lines = (row.text or "").split("\n")
        expected = [
            line
            for line in lines
            if line.encode().lower().strip() not in (b"menu", b"a repeated row")
        ]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (
            len(lines),
            len(lines) - len(expected),
            "\n".join(expected),
        )


def test_index_is_reusable_across_documents_and_thresholds_without_join(spark):
    index = build_line_index(
        documents(spark, [(1, "a\nb\nc"), (2, "a\nb"), (3, "a")]),
        min_documents=1,
        shard_lines=1,
    )
    for min_documents, expected in [(1, "d"), (2, "c\nd"), (3, "b\nc\nd")]:
        result = drop_repeated_lines(
            documents(spark, [(4, "a\nb\nc\nd")]), min_documents, index=index
        )
        assert "Exchange" not in get_physical_plan(
            result
        ) and "Join" not in get_physical_plan(result)
        assert result.first().kept_text == expected


def test_empty_input(spark):
    collect_and_check_passthrough(drop_repeated_lines(documents(spark, [])), 0)

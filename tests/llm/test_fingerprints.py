"""Test that subtracting fingerprints recovers the exact paragraph-level diff."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from eventgate.llm.fingerprints import (
    TABLE_WIDTH,
    compare_fingerprints,
    compare_versions,
    with_fingerprint,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    get_physical_plan,
)


def digests(text):
    paragraphs = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        (xxhash.xxh64_intdigest(paragraph, seed=42) + 2**63) % 2**64 - 2**63
        for paragraph in paragraphs
    }


def make_numbered_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}, déjà vu" for number in numbers)


def make_pairs_df(spark, pairs):
    return spark.createDataFrame(pairs, "old string, new string").select(
        "*", *(F.lit(n).alias(n) for n in CONFLICTING_COLUMNS)
    )


def test_recovers_diffs_of_any_size(spark):
    rng = random.Random(6)
    pairs = [
        tuple(
            make_numbered_paragraphs(rng.choices(range(size + 1), k=size)) for _ in "ab"
        )
        for size in range(80)
    ]
    pairs += [
        (None, None),
        (None, "a"),
        ("", " \n"),
        ("a\nb", " b\t\r\n\na\na"),
        ("a", "A"),
        ("x" * 1_000_000, "x"),
    ]
    pairs += [
        (
            make_numbered_paragraphs(range(20_000)),
            make_numbered_paragraphs(range(1, 20_002)),
        )
    ]
    pairs += [
        (
            make_numbered_paragraphs(range(5000)),
            make_numbered_paragraphs(range(3000, 9000)),
        )
    ]
    result = compare_versions(make_pairs_df(spark, pairs), "old", "new")
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Exchange")
    )
    rows = collect_and_check_passthrough(result, len(pairs))
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert row.old_fingerprint.count(" ") <= 3 * TABLE_WIDTH
    assert rows[-2].width_needed == TABLE_WIDTH < rows[-1].width_needed


def test_compares_stored_fingerprints_without_source_text(spark):
    pairs = [
        (make_numbered_paragraphs(range(300)), make_numbered_paragraphs(range(2, 303))),
        (make_numbered_paragraphs(range(300)), "other"),
        (None, ""),
    ]
    versions_df = compare_versions(make_pairs_df(spark, pairs), "old", "new")
    stored_pairs = versions_df.select("old_fingerprint", "new_fingerprint").collect()
    similar, dissimilar, empty, missing = compare_fingerprints(
        make_pairs_df(spark, [*stored_pairs, (None, "10")]), "old", "new"
    ).collect()
    assert (similar.removed, similar.likeness) == (
        sorted(digests(make_numbered_paragraphs([0, 1]))),
        pytest.approx(298 / 303),
    )
    assert (
        dissimilar.likeness,
        dissimilar.added,
        empty.likeness,
        missing.likeness,
    ) == (None, None, 1, None)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_with_fingerprint_matches_compare_versions(spark, rows):
    result = compare_versions(with_fingerprint(documents(spark, rows)), "text", "text")
    assert all(
        row.fingerprint == row.new_fingerprint
        for row in collect_and_check_passthrough(result, len(rows))
    )

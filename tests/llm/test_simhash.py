"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventgate.llm.gray_index import GrayIndex, gray_rank
from eventgate.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    with_simhash,
)
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
)


def make_clustered_fingerprints(seed):
    """Generate random fingerprints, a dense cluster, and a chain whose neighbours are at Hamming distance 1 to 4."""
    rng = random.Random(seed)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(150)
    ]
    chain = itertools.accumulate(flip_masks, int.__xor__)
    dense_cluster = (2**64 - 1 - (rng.getrandbits(24) << 20) for _ in range(250))
    return {
        *chain,
        *dense_cluster,
        *(rng.getrandbits(64) for _ in range(100)),
        0,
        2**63,
        2**64 - 1,
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    originals = [random_text(rng, 900) for _ in range(4)]
    texts = [
        f"{text} {random_text(rng, n_words)}"
        for text in originals
        for n_words in (1, 2, 5, 20, 300)
    ]
    return [
        *enumerate([*texts, *[originals[0].upper()] * 20]),
        (None, originals[1]),
        *EDGE_CASE_ROWS,
    ]


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    assert (gray_rank(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize("max_distance", [0, 3, 12])
def test_index_finds_all_pairs_within_hamming_distance_per_shard(max_distance):
    values = np.array(sorted(make_clustered_fingerprints(1)), np.uint64)
    index = GrayIndex(values, values % np.uint64(3))
    pairs = (
        zip(*index.fingerprints[[*indices]].tolist(), strict=True)
        for indices in index.close_pairs(max_distance)
    )
    assert sorted(map(sorted, itertools.chain(*pairs))) == [
        [left, right]
        for left, right in itertools.combinations(values.tolist(), 2)
        if left % 3 == right % 3 and (left ^ right).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("max_shard", [4096, 8])
def test_splitting_oversized_shards_preserves_connected_components(spark, max_shard):
    values = make_clustered_fingerprints(2)
    signed_df = spark.createDataFrame(
        [((value + 2**63) % 2**64 - 2**63,) for value in values], "fingerprint bigint"
    )
    groups = defaultdict(set)
    for fingerprint, component in link_fingerprints(signed_df, 3, max_shard).collect():
        groups[component].add(fingerprint % 2**64)
    assert set(map(frozenset, groups.values())) == {
        group for group in by_hand.group_near_duplicates(values, 3) if len(group) > 1
    }


def test_simhash_matches_reference_for_bit_ties_and_extreme_lengths(spark):
    texts = [
        "One",
        "one  TWO",
        "a b c",
        "a b c d",
        "a b c " * 9,
        random_text(random.Random(0), 200_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    for row in collect_and_check_passthrough(
        with_simhash(documents(spark, rows)), len(rows)
    ):
        assert row.fingerprint % 2**64 == by_hand.simhash(row.text)


def test_groups_use_min_doc_id_and_deduplicate_to_one_row(spark, rows):
    fingerprints = [(doc_id, by_hand.simhash(text)) for doc_id, text in rows]
    groups = by_hand.group_near_duplicates({value for _, value in fingerprints}, 3)
    assert max(map(len, groups)) > 1
    group_ids = {
        group: min(
            (n for n, value in fingerprints if value in group and n is not None),
            default=None,
        )
        for group in groups
    }
    expected = [
        (doc_id, value, group_ids[group])
        for doc_id, value in fingerprints
        for group in groups
        if value in group
    ]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(
        ((row[0], row[1] % 2**64, row[2]) for row in actual), key=str
    ) == sorted(expected, key=str)

    deduped_rows = collect_and_check_passthrough(
        drop_near_duplicates(documents(spark, rows)), len(groups)
    )
    assert {
        group: row.doc_id
        for row in deduped_rows
        for group in groups
        if by_hand.simhash(row.text) in group
    } == group_ids


def test_keeps_unique_documents_on_bloom_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr("eventgate.operators.joins._FILTER_WORDS", 1)
    rng = random.Random(3)
    rows = [
        *enumerate(
            [random_text(rng, 30) for _ in range(50)] + ["one of many copies"] * 200
        )
    ]
    docs_df = documents(spark, rows).withColumns(
        {"_word": F.lit(1), "_bits": F.lit(2), "row": F.lit(3)}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(
        row.doc_id for row in collect_and_check_passthrough(deduped_df, 51)
    ) == list(range(51))


def test_empty_input(spark):
    collect_and_check_passthrough(drop_near_duplicates(documents(spark, [])), 0)

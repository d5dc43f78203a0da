"""Test the built-in queries on the sample datasets against reference SQL, reference Python or held-out labels."""

import hashlib

import pytest

from eventgate.llm import queries
from eventgate.queries.datasets import read
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import by_hand


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return [
        tuple(row)
        for row in read(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]


@pytest.mark.parametrize("name", ["url_verdicts", "repeated_lines"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(queries, f"{name.upper()}_SQL"),
        sample_dir,
    )


def test_repeated_passages(spark, sample_dir, rows):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in by_hand.remove_repeated_bytes(
            rows, 100
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir).collect(), expected)


def test_token_round_trip(spark, sample_dir, rows):
    tokens = by_hand.load_tokenizer(queries.rank_file()).encode_ordinary_batch(
        [text for _, text in rows]
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for (doc_id, text), ids in zip(rows, tokens, strict=True)
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir).collect(), expected)


def test_near_duplicates(spark, sample_dir, rows):
    fingerprints = {doc_id: by_hand.simhash(text) for doc_id, text in rows}
    min_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    group_ids = {
        value: min(map(min_ids.get, group))
        for group in by_hand.group_near_duplicates(set(min_ids), 3)
        for value in group
    }
    expected = [
        (doc_id, f"{value:016x}", group_ids[value])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir).collect(), expected)


def test_benchmark_overlap(spark, sample_dir, rows):
    overlap = by_hand.compute_overlap(
        [text for _, text in rows], read(spark, sample_dir, "benchmark").collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            n_hit > 0,
        )
        for doc_id, text in rows
        for n_words, n_hit, item_ids in [overlap[text]]
    ]
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir).collect(), expected)


def test_license_notices(spark, sample_dir, rows):
    license_phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General Public",
        "MIT": "MIT License",
    }
    expected = [
        (
            doc_id,
            ",".join(name for name in license_phrases if license_phrases[name] in text),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.license_notices(spark, sample_dir)
        .select("doc_id", "licenses")
        .collect(),
        expected,
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    eval_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read(spark, data_dir, "labels"), "doc_id")
    )
    n_true_positives, n_flagged, n_toxic = eval_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    # The recall threshold is lower because about 5% of the sample texts labeled toxic contain no abusive word.
    assert n_true_positives >= 0.97 * n_flagged and n_true_positives >= 0.9 * n_toxic

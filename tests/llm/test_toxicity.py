"""Test fuzzy term matching, quotation handling, and learning terms from labels. All insults are synthetic test data."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventgate.llm.disguises import find_obfuscations
from eventgate.llm.lexicon import Lexicon, edit_budget
from eventgate.llm.toxicity import (
    DEFAULT_TOXIC_TERMS,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from eventgate.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
TERMS = st.builds(
    str.__add__,
    st.text("aé", min_size=1, max_size=11),
    st.sampled_from(["", "", "", "*"]),
)


def distance(word, term):
    if term.endswith("*"):
        return 0 if word.startswith(term[:-1]) else 9

    @cache
    def edit_distance(a, b):
        if not (a and b):
            return len(a + b)
        costs = [
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        ]
        return min(costs + [edit_distance(a[2:], b[2:]) + 1] * (a[:2] == b[1::-1]))

    return edit_distance(word, term)


def collect_scores(spark, texts, model):
    result = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return sorted(
        collect_and_check_passthrough(result, len(texts)), key=lambda row: row.doc_id
    )


@settings(max_examples=300)
@given(
    st.lists(TERMS, max_size=6, unique=True),
    st.lists(st.text("aéb", max_size=12) | st.text("aé", min_size=30)),
)
def test_lexicon_matches_closest_term_within_edit_budget(terms, words):
    for word, *actual in zip(
        words, *Lexicon(terms).match(pa.array(words, pa.string())), strict=True
    ):
        candidates = [
            (edits, i)
            for i, term in enumerate(terms)
            if (edits := distance(word, term)) <= edit_budget(term)
        ]
        assert tuple(actual[::-1]) == min(candidates, default=(0, -1))


def test_default_model_distinguishes_abuse_from_quotation(spark):
    filler = random_text(random.Random(0), 100_000)
    abusive = [
        "You are an IDIOT!",
        "you stupd idiott",
        "you 1d10t",
        "“Hi” you—worthles disgustinng scum",
    ]
    abusive += ['a 5" you moron', f"{filler} you pathetic stupid loser"]
    benign = [
        'He said "you are an idiot".',
        "The words «stupid» and “moron” are rude.",
        f"trash {filler}",
    ]
    rows = collect_scores(spark, abusive + benign, ToxicityModel())
    assert [row.predicted for row in rows] == [1] * 6 + [0] * 3
    assert [hit[:3] for hit in rows[1].hits] == [
        ("stupd", "stupid", 1),
        ("idiott", "idiot", 1),
    ]


def test_detects_obfuscated_terms(spark):
    expected = {
        "you idoit": [("idoit", "idiot", 1)],
        "you ID!OT": [("idiot", "idiot", 0)],
        "you cl*wn": [("cl*wn", "clown", 1)],
        "you tr@sh a$shole": [("trash", "trash", 0), ("asshole", "asshole", 0)],
        "you m.o.r.o.n.": [("moron", "moron", 0)],
        "you s c u m": [("scum", "scum", 0)],
        f"you l{'o' * 100_000}serrr": [("loser", "loser", 0)],
        "you idiot!moron": [("idiot", "idiot", 0), ("moron", "moron", 0)],
        "you worthlesss": [("worthlesss", "worthless", 1)],
        "write to sc@um.test, e.g. at 1 0 5 3 7 in the U.S.A.": [],
        "the cl own of id!": [],
        "ot s c": [],
        " u m": [],
    }
    rows = collect_scores(spark, list(expected), ToxicityModel())
    assert {row.text: [hit[:3] for hit in row.hits] for row in rows} == expected
    assert [row.predicted for row in rows] == [
        int(bool(hits)) for hits in expected.values()
    ]


def test_obfuscation_matches_do_not_cross_document_boundaries():
    texts = pa.array(["id!", "ot a", "", " b", "é!é"])
    assert find_obfuscations(texts, split_words(texts)).spellings.to_pylist() == ["éié"]


def test_fit_learns_new_terms_and_suppresses_benign_fuzzy_matches(spark):
    rng = random.Random(8)
    duplicated_text = random_text(rng, 30)
    toxic = [
        f"{random_text(rng, 20)} Zörglub {random_text(rng, 20)} snarl{random_text(rng, 1)}"
        for _ in range(30)
    ]
    toxic += [f"{duplicated_text} zörglub"] * 40
    benign = [
        f"{random_text(rng, 20)} closer {random_text(rng, 20)} closer"
        for _ in range(400)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + benign))
    ]
    labels = spark.createDataFrame(
        [*labels, (0, 0), (1, None), (None, 1), (5000, 1)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, [*enumerate(toxic + benign), *EDGE_CASE_ROWS]), labels
    )
    assert set(model.terms) - set(DEFAULT_TOXIC_TERMS) == {"zörglub", "snarl*"}
    rows = collect_scores(
        spark,
        [
            "ZÖRGLUBS and snarlers",
            "you stupd idiott",
            duplicated_text,
            "closer closer closer",
        ],
        model,
    )
    assert [row.predicted for row in rows] == [1, 1, 0, 0]


@pytest.mark.parametrize("labels", [[], [(9004, 0)], [(9001, 1), (9005, 0)]])
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_texts_without_hits_get_same_low_score(spark, rows, labels):
    model = fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scores = {
        row.score
        for row in collect_and_check_passthrough(
            score_toxicity(documents(spark, rows), model), len(rows)
        )
    }
    assert len(scores) <= 1 and all(0 < score < 0.1 for score in scores)

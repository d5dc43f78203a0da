"""Document toxicity scoring with fuzzy lexicon matching.

A *hit* is a word within a small edit distance of a term, either as written or after deobfuscation. Its weight measures
how reliably that term, at that distance, indicates a toxic document. A context multiplier lowers the weight in
quotations and reported speech, and raises it near second-person words. The score is a logistic function of the total
weight and its density. Training on labelled documents extends the lexicon to their languages and fits the weights and
coefficients.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    find_parent_indices,
    pack_strings,
)
from eventgate.llm.disguises import Obfuscations, find_obfuscations
from eventgate.llm.frames import bounded_sample, map_batches, stored, with_arrow_columns
from eventgate.llm.lexicon import MAX_EDITS, MAX_TERM_LENGTH, STEM_WILDCARD, Lexicon
from eventgate.llm.words import Words, split_words

# Common English insults.
DEFAULT_TOXIC_TERMS = tuple(
    """asshole bastard bitch clown cretin dickhead disgusting douchebag dumbass fuck* idiot imbecile jackass loser moron
    motherfucker pathetic retard scum scumbag shithead slut stupid trash whore worthless""".split()
)
# Context cues: words that signal reported speech or discussion of a term, and words that address the reader.
REPORTING_WORDS = "said says wrote writes quoted quote called calling word words term phrase insult slur means".split()
SECOND_PERSON_WORDS = "you your yours yourself".split()

MAX_TRAINING_ROWS = 100_000
MAX_TERMS = 2000
CONTEXT_WORDS = 5
_QUOTED, _REPORTED, _ADDRESSED = 0.4, 0.4, 1.5
_STEM_LENGTHS = range(4, 8)
_MIN_ODDS_RATIO = 50
# The probability of learning a non-toxic word is roughly this value divided by the number of training documents.
_SIGNIFICANCE_LEVEL = 0.02
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, learned weights per (term, distance) and regression coefficients. Defaults need no training."""

    terms: tuple[str, ...] = DEFAULT_TOXIC_TERMS
    weights: dict[tuple[str, int], float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.0, 3.5, 10.0)

    def weight(self, term: str, distance: int) -> float:
        """Return the learned weight, or a default that decreases with edit distance relative to term length."""
        return self.weights.get(
            (term, distance), max(1 - 1.5 * distance / len(term), 0.0)
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``hits`` in text order, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= 0.5``).

    The score depends only on the text. Null and empty texts have no hits and get the minimum score. Rows are scored
    independently, including duplicates, and all other columns are preserved.
    """
    evidence = F.aggregate(
        "hits", F.lit(0.0), lambda acc, hit: acc + hit["weight"] * hit["context"]
    )
    log_odds = sum(
        coef * feature
        for coef, feature in zip(
            model.coefficients, _build_features(evidence), strict=True
        )
    )
    scored = _with_hits(documents, model, text).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = DEFAULT_TOXIC_TERMS,
    id_column: str = "doc_id",
    text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on a sample of up to ``max_rows`` labelled ids, adding up to ``max_terms`` terms to ``seed_terms``.

    ``labels`` has the id column and ``toxic`` (0 or 1). Label rows with nulls are ignored, and an id with conflicting
    labels is treated as toxic. If either class is missing, return an untrained model with the seed terms.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col("toxic").cast("int")
    ).dropna()
    sample = bounded_sample(
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic")),
        F.col("id"),
        max_rows,
    )
    n_rows, toxic_rate = sample.agg(F.count("*"), F.avg("toxic")).first()
    if toxic_rate in (None, 0, 1):
        return ToxicityModel(tuple(seed_terms))
    training = documents.select(
        F.col(id_column).alias("id"), F.col(text).alias("text")
    ).join(F.broadcast(sample), "id")
    terms = tuple(
        dict.fromkeys(
            [
                *seed_terms,
                *_find_discriminative_terms(training, n_rows, toxic_rate, max_terms),
            ]
        )
    )

    annotated = stored(_with_hits(training, ToxicityModel(terms), "text").drop("text"))
    hits = annotated.select("id", "toxic", F.inline("hits")).groupBy(
        "id", "toxic", "term", "distance", "weight"
    )
    hits = stored(hits.agg(F.sum("context").alias("context")))
    precision = (F.sum("toxic") + F.sqrt("weight")) / (F.count("*") + 1)
    lift = F.greatest((precision - toxic_rate) / (1 - toxic_rate), F.lit(0.0))
    weights = (
        hits.groupBy("term", "distance", "weight")
        .agg((lift**2).alias("learned"))
        .drop("weight")
    )

    weighted_hits = hits.join(F.broadcast(weights), ["term", "distance"])
    evidence = weighted_hits.groupBy("id").agg(
        F.sum(F.col("learned") * F.col("context")).alias("evidence")
    )
    examples = (
        annotated.groupBy("id", "toxic")
        .agg(F.sum("n_words").alias("n_words"))
        .join(evidence, "id", "left")
    )
    table = examples.select(
        "toxic", *_build_features(F.zeroifnull("evidence"))
    ).toArrow()
    learned_weights = {
        (term, distance): weight for term, distance, weight in weights.collect()
    }
    return ToxicityModel(
        terms,
        learned_weights,
        _fit_logistic_regression(*(column.to_numpy() for column in table.columns)),
    )


def _build_features(evidence: Column) -> tuple[Column, ...]:
    return (
        F.lit(1.0),
        F.log1p(evidence),
        F.sqrt(evidence / (F.col("n_words") + 4 * CONTEXT_WORDS)),
    )


def _fit_logistic_regression(
    labels: np.ndarray, *features: np.ndarray
) -> tuple[float, ...]:
    """Fit with damped Newton steps and L2 regularization towards the default coefficients."""
    inputs = np.column_stack(features)
    prior = np.array(ToxicityModel.coefficients)
    coefficients = prior
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) + coefficients - prior
        )
        coefficients = coefficients - step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), *np.maximum(coefficients[1:], 0).tolist()


def _find_discriminative_terms(
    training: DataFrame, n_rows: int, toxic_rate: float, max_terms: int
) -> list[str]:
    """Find words and stems that are significantly overrepresented in toxic documents.

    Toxic occurrences are counted once per distinct preceding word and must span at least two documents. This stops
    duplicates of one toxic document from adding its ordinary words to the lexicon. A stem is rejected if a single word
    accounts for most of its occurrences, and is made as long as possible without losing any occurrences.
    """
    texts = training.select(
        F.xxhash64("id").alias("holder"), "toxic", _sanitize_utf8("text").alias("text")
    )
    usage = map_batches(
        texts,
        _word_usage_stats,
        "term string, before string, holder bigint, n_clean bigint",
    )
    common_aggs = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_clean").alias("n_clean"),
    )
    usage = usage.withColumns({"first": F.col("holder"), "last": F.col("holder")})
    words = usage.groupBy("term").agg(
        F.count_distinct("before").alias("n_toxic"), *common_aggs
    )
    stems = (
        F.when(
            F.length("term") >= n,
            F.concat(F.substring("term", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    )
    terms = words.withColumn("term", F.explode(F.array("term", *stems))).filter(
        F.length("term") <= MAX_TERM_LENGTH
    )
    counts = terms.groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"),
        F.max("n_toxic").alias("n_most"),
        *common_aggs,
    )

    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    log_likelihood_ratio = n_toxic * F.log(n_toxic / (n_toxic + n_clean) / toxic_rate)
    log_likelihood_ratio += n_clean * F.log(
        F.greatest(n_clean, F.lit(1)) / (n_toxic + n_clean) / (1 - toxic_rate)
    )
    is_discriminative = (F.col("first") != F.col("last")) & (
        n_toxic * (1 - toxic_rate) >= _MIN_ODDS_RATIO * n_clean * toxic_rate
    )
    is_word_or_diverse_stem = ~F.col("term").endswith(STEM_WILDCARD) | (
        2 * F.col("n_most") <= n_toxic
    )
    candidates = counts.filter(
        is_discriminative
        & is_word_or_diverse_stem
        & (log_likelihood_ratio >= math.log(n_rows / _SIGNIFICANCE_LEVEL))
    )
    toxic_counts = dict(
        candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term", "n_toxic")
        .collect()
    )

    def find_stems(term: str) -> set[str]:
        return (
            {
                term.removesuffix(STEM_WILDCARD)[:n] + STEM_WILDCARD
                for n in _STEM_LENGTHS
            }
            - {term}
        ) & toxic_counts.keys()

    redundant_stems = {
        stem
        for term in toxic_counts
        for stem in find_stems(term)
        if toxic_counts[stem] == toxic_counts[term]
    }
    return [
        term
        for term in toxic_counts
        if term not in redundant_stems and find_stems(term) <= redundant_stems
    ]


def _with_hits(documents: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    weights = np.array(
        [
            [model.weight(term, distance) for term in model.terms]
            for distance in range(MAX_EDITS + 1)
        ]
    )
    find_hits = partial(
        _find_hits, Lexicon(model.terms), pa.array(model.terms, pa.string()), weights
    )
    hit_schema = "struct<word: string, term: string, distance: bigint, weight: double, context: double>"
    return with_arrow_columns(
        documents,
        find_hits,
        f"n_words bigint, hits array<{hit_schema}>",
        _sanitize_utf8(text),
    )


def _sanitize_utf8(text: str) -> Column:
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text, then replace non-ASCII double quotes with ``"`` and other non-ASCII symbols with spaces."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    return pc.replace_substring_regex(normalized, r"[^\x00-\x7F\pL\pM\pN]", " ")


def _dictionary_encode(words: Words) -> tuple[pa.Array, np.ndarray]:
    encoded = words.values.dictionary_encode()
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


def _word_usage_stats(batch: pa.RecordBatch) -> dict:
    """Return the distinct (word, preceding word) pairs in toxic texts and the word counts in clean texts."""
    words = split_words(_normalize_texts(batch["text"]))
    vocabulary, word_ids = _dictionary_encode(words)
    row_indices = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
    in_toxic_text = batch["toxic"].to_numpy()[row_indices] == 1
    toxic_positions = np.flatnonzero(in_toxic_text)
    previous_ids = np.where(
        toxic_positions > words.offsets[row_indices[toxic_positions]],
        word_ids[toxic_positions - 1],
        word_ids[toxic_positions],
    )
    first_indices = np.unique(
        word_ids[toxic_positions] * np.int64(len(vocabulary)) + previous_ids,
        return_index=True,
    )[1]
    clean_ids, clean_counts = np.unique(word_ids[~in_toxic_text], return_counts=True)
    toxic_usage = {
        "term": vocabulary.take(word_ids[toxic_positions[first_indices]]),
        "before": vocabulary.take(previous_ids[first_indices]),
        "holder": batch["holder"].take(row_indices[toxic_positions[first_indices]]),
        "n_clean": np.zeros(len(first_indices), np.int64),
    }
    clean_usage = {"term": vocabulary.take(clean_ids), "n_clean": clean_counts}
    combined = pa.concat_tables(
        [pa.table(toxic_usage), pa.table(clean_usage)], promote_options="default"
    )
    return {name: combined[name].combine_chunks() for name in toxic_usage}


def _find_hits(
    lexicon: Lexicon, terms: pa.Array, weights: np.ndarray, texts: pa.Array
) -> dict:
    texts = _normalize_texts(texts)
    words = split_words(texts)
    (raw_vocabulary, word_ids), obfuscations = _dictionary_encode(
        words
    ), find_obfuscations(texts, words)
    vocabulary = pa.concat_arrays([raw_vocabulary, obfuscations.spellings])
    term_ids, distances = lexicon.match(vocabulary)
    is_hit = (term_ids >= 0) & ~pc.utf8_is_digit(vocabulary).to_numpy(
        zero_copy_only=False
    )
    word_ids = _resolve_obfuscations(word_ids, obfuscations, is_hit)
    hit_positions = np.flatnonzero(is_hit[word_ids])
    row_indices = find_parent_indices(words.offsets, hit_positions)
    hit_word_ids = word_ids[hit_positions]

    def is_near(cues: list[str]) -> np.ndarray:
        is_cue = pc.is_in(vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)
        cumulative_cues = lengths_to_offsets(is_cue[word_ids])
        window_starts = np.maximum(
            hit_positions - CONTEXT_WORDS, words.offsets[row_indices]
        )
        return (
            cumulative_cues[
                np.minimum(
                    hit_positions + CONTEXT_WORDS + 1, words.offsets[row_indices + 1]
                )
            ]
            > cumulative_cues[window_starts]
        )

    context_factors = np.where(
        _is_quoted(texts, words.begins[hit_positions]),
        _QUOTED,
        _ADDRESSED ** is_near(SECOND_PERSON_WORDS),
    )
    hits = {
        "word": vocabulary.take(hit_word_ids),
        "term": terms.take(term_ids[hit_word_ids]),
        "distance": distances[hit_word_ids],
        "weight": weights[distances[hit_word_ids], term_ids[hit_word_ids]],
        "context": context_factors * _REPORTED ** is_near(REPORTING_WORDS),
    }
    hits_by_text = build_list_array(
        row_indices, len(texts), pa.record_batch(hits).to_struct_array()
    )
    return {"n_words": np.diff(words.offsets), "hits": hits_by_text}


def _resolve_obfuscations(
    word_ids: np.ndarray, obfuscations: Obfuscations, is_hit: np.ndarray
) -> np.ndarray:
    """Replace each obfuscated span's first word with its decoded spelling, if that is a hit and no word in it is."""
    raw_vocab_size = len(is_hit) - len(obfuscations.spellings)
    cumulative_hits = lengths_to_offsets(is_hit[word_ids])
    matches = np.flatnonzero(
        is_hit[raw_vocab_size:]
        & (
            cumulative_hits[obfuscations.lasts + 1]
            == cumulative_hits[obfuscations.firsts]
        )
    )
    resolved_ids = word_ids.copy()
    resolved_ids[obfuscations.firsts[matches]] = raw_vocab_size + matches
    return resolved_ids


def _is_quoted(texts: pa.Array, positions: np.ndarray) -> np.ndarray:
    """Return whether each byte position in the packed texts is inside a pair of double quotes on the same line."""
    data, offsets = pack_strings(texts)
    quote_positions = np.flatnonzero(data == ord('"'))
    line_offsets = np.union1d(np.flatnonzero(data == ord("\n")), offsets)
    lines = find_parent_indices(line_offsets, positions)
    count_at_start, count_at_position, count_at_end = np.searchsorted(
        quote_positions, [line_offsets[lines], positions, line_offsets[lines + 1]]
    )
    return ((count_at_position - count_at_start) % 2 == 1) & (
        count_at_end > count_at_position
    )

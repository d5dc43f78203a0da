"""Detect license notices in documents by aligning them with templates.

A template is aligned only against windows of a document that contain enough of its words to reach the minimum coverage,
so cost scales with corpus size and widely scattered words never produce a match. No shuffle is required.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    find_parent_indices,
    pack_strings,
)
from eventgate.llm.frames import utf8_bytes, with_arrow_columns
from eventgate.llm.license_texts import TEMPLATES, LicenseTemplate
from eventgate.llm.patience import align
from eventgate.llm.words import split_words

MAX_TEMPLATE_BYTES = 16 << 20
_NOTICES_SCHEMA = "notices array<struct<license: string, category: string, coverage: double, begin: bigint, end: bigint>>"


class _CompiledTemplate(NamedTuple):
    """A template encoded as word IDs, with the minimum number of aligned words required for a match."""

    template: LicenseTemplate
    symbols: list[int]
    key_symbols: set[int]
    n_needed: int


class _Match(NamedTuple):
    """An alignment spanning word indices ``first`` to ``last`` in the batch. Unaligned words lower its ``fit`` score."""

    fit: int
    first: int
    last: int
    coverage: float
    template: LicenseTemplate


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add each document's ``notices`` in order, plus the best notice's ``license``, ``category`` and ``coverage``.

    Coverage is the fraction of a template's words that are aligned, ignoring punctuation and ASCII case. When matches
    overlap, the highest-scoring one is kept, with ties broken by template order. Each notice includes its span as
    UTF-8 byte offsets. The best notice is the one that covers the most text, with ties going to the earliest.

    Documents without a notice, including those with null or empty text, get a null license and a coverage of 0. Rows
    are processed independently, including duplicates, and all other columns are preserved.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1.")
    scan_batch = partial(_scan_notices, *_compile_templates(templates, min_coverage))
    weighted_lengths = F.transform(
        "notices", lambda notice: (notice["end"] - notice["begin"]) * notice["coverage"]
    )
    best_notice = F.get(
        "notices",
        (F.array_position(weighted_lengths, F.array_max(weighted_lengths)) - 1).cast(
            "int"
        ),
    )
    return with_arrow_columns(
        documents, scan_batch, _NOTICES_SCHEMA, utf8_bytes(text)
    ).withColumns(
        {
            "license": best_notice["license"],
            "category": best_notice["category"],
            "coverage": F.zeroifnull(best_notice["coverage"]),
        }
    )


def _compile_templates(
    templates: Sequence[LicenseTemplate], min_coverage: float
) -> tuple[pa.Array, list[_CompiledTemplate]]:
    template_texts = pa.array(
        [
            part
            for template in templates
            for part in (template.text, template.key_words)
        ],
        pa.string(),
    )
    if template_texts.nbytes > MAX_TEMPLATE_BYTES:
        raise ValueError("The templates are too large to send to every task.")
    words = split_words(template_texts)
    vocabulary = words.values.unique()
    encoded_parts = [
        part.tolist() for part in np.split(words.symbols(vocabulary), words.offsets[1:])
    ]
    return vocabulary, [
        _CompiledTemplate(
            template,
            symbols,
            set(key_symbols),
            math.ceil(round(min_coverage * len(symbols), 9)),
        )
        for template, symbols, key_symbols in zip(
            templates, encoded_parts[:-1:2], encoded_parts[1::2], strict=True
        )
        if symbols
    ]


def _scan_notices(
    vocabulary: pa.Array, patterns: list[_CompiledTemplate], texts: pa.Array
) -> dict:
    words = split_words(texts)
    symbols = words.symbols(vocabulary)
    in_vocab_positions = np.flatnonzero(symbols)
    symbol_doc_keys = symbols[in_vocab_positions] * np.int64(
        len(texts)
    ) + find_parent_indices(words.offsets, in_vocab_positions)
    posting_keys, term_counts = np.unique(symbol_doc_keys, return_counts=True)
    posting_offsets = np.searchsorted(
        posting_keys, np.arange(len(vocabulary) + 2) * len(texts)
    )
    matches = []
    for pattern in patterns:
        overlap_counts = np.zeros(len(texts), np.int64)
        for symbol, count in Counter(pattern.symbols).items():
            postings = slice(posting_offsets[symbol], posting_offsets[symbol + 1])
            overlap_counts[posting_keys[postings] % len(texts)] += np.minimum(
                term_counts[postings], count
            )
        for doc_index in np.flatnonzero(overlap_counts >= pattern.n_needed):
            begin, end = words.offsets[doc_index : doc_index + 2]
            matches += _find_matches(symbols[begin:end], pattern, int(begin))

    selected = []
    is_covered = np.zeros(len(symbols), bool)
    for match in sorted(matches, key=lambda match: -match.fit):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            selected.append(match)
    selected.sort(key=lambda match: match.first)
    first_positions, last_positions = (
        np.array([(match.first, match.last) for match in selected], np.int64)
        .reshape(-1, 2)
        .T
    )
    doc_indices = find_parent_indices(words.offsets, first_positions)
    text_starts = pack_strings(texts)[1][doc_indices]
    notices = {
        "license": pa.array(
            [match.template.license for match in selected], pa.string()
        ),
        "category": pa.array(
            [match.template.category for match in selected], pa.string()
        ),
        "coverage": pa.array([match.coverage for match in selected], pa.float64()),
        "begin": words.begins[first_positions] - text_starts,
        "end": words.ends[last_positions] - text_starts,
    }
    return {
        "notices": build_list_array(
            doc_indices, len(texts), pa.record_batch(notices).to_struct_array()
        )
    }


def _find_matches(
    symbols: np.ndarray, pattern: _CompiledTemplate, doc_offset: int
) -> Iterator[_Match]:
    """Align a template at candidate start positions implied by shared words, with a margin on both sides."""
    template_length = len(pattern.symbols)
    margin = len(pattern.symbols) // 4
    unique_symbols, first_indices = np.unique(pattern.symbols, return_index=True)
    is_shared = np.isin(symbols, unique_symbols)
    prefix_counts = lengths_to_offsets(is_shared)
    positions = np.flatnonzero(is_shared)
    candidate_starts, votes = np.unique(
        positions - first_indices[unique_symbols.searchsorted(symbols[positions])],
        return_counts=True,
    )
    begins, ends = np.clip(
        [candidate_starts - margin, candidate_starts + template_length + margin],
        0,
        len(symbols),
    )
    candidates = np.flatnonzero(
        prefix_counts[ends] - prefix_counts[begins] >= pattern.n_needed
    )
    seen_buckets = set()
    for candidate in candidates[np.argsort(-votes[candidates], kind="stable")]:
        if (bucket := candidate_starts[candidate] // (margin // 2 + 1)) in seen_buckets:
            continue
        seen_buckets.add(bucket)
        pairs = align(
            symbols[begins[candidate] : ends[candidate]].tolist(), pattern.symbols
        )
        if len(pairs) >= pattern.n_needed and pattern.key_symbols <= {
            pattern.symbols[pos] for _, pos in pairs
        }:
            first, last = (
                doc_offset + int(begins[candidate]) + pair[0]
                for pair in (pairs[0], pairs[-1])
            )
            n_unaligned = template_length + (last - first + 1) - 2 * len(pairs)
            yield _Match(
                len(pairs) - n_unaligned,
                first,
                last,
                len(pairs) / template_length,
                pattern.template,
            )

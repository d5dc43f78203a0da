"""Exact substring deduplication using sparse suffix arrays.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is its k-gram with the smallest hash
(Schleimer et al., "Winnowing", 2003), so identical windows have the same anchor at the same offset, and adjacent
windows usually share an anchor. Only suffixes that start at an anchor need sorting, about one in thirty:

1. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
2. Extract the windows around each repeated anchor as a single *fragment* and shuffle by anchor. Split skewed
   anchor groups by longer substrings until all groups are small.
3. For each group, build forward and backward suffix arrays from the anchors. Two windows are identical if their
   common prefixes are long enough in both. The earliest window in each equivalence class is its first occurrence.
4. Remove the bytes covered by all later occurrences.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventgate.llm.arrays import (
    SPANS_TYPE,
    remove_spans,
    merge_spans,
    run_start_mask,
    find_parent_indices,
    pack_strings,
    concat_ranges,
    unpack_strings,
)
from eventgate.llm.frames import (
    document_key,
    map_batches,
    map_groups,
    temp_column_name,
    stored,
    utf8_bytes,
    with_arrow_columns,
)
from eventgate.llm.suffix_sort import HASH_BASES, PolynomialHash, sort_suffixes
from eventgate.operators.joins import lookup
from eventgate.operators.stacking import union

MAX_GROUP_SIZE = 1024
# Maximum number of possible anchor offsets in a window, and the offset band widths used to split skewed groups.
_MAX_OFFSETS = 64
_BAND_WIDTHS = (8, 1)
# Batch sizes for hashing windows and copying fragments, chosen to keep the arrays in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15
_FRAGMENT_BATCH_SIZE = 1 << 13
_POSITION_MASK = np.uint64(0xFFFF)
# ``lead`` is the anchor's offset within the fragment's ``bytes``. Its windows start at positions in [begin, end).
_FRAGMENT_SCHEMA = "rank bigint, key bigint, begin bigint, end bigint, anchor bigint, lead bigint, bytes binary"


def remove_repeats(
    documents: DataFrame,
    min_length: int = 100,
    id_column: str = "doc_id",
    text: str = "text",
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by integer ID, then by start offset. Substrings never span documents, may overlap, and are
    matched against the original input. Adds ``removed_spans`` (the maximal removed ranges as UTF-8 byte offsets),
    ``kept_bytes``, and ``kept_text`` (with partially removed characters replaced by U+FFFD).

    Nothing is removed from null, empty or short texts. Null IDs sort last, and different texts with the same ID are
    ordered by hash. Rows with the same ID and text count as one document and get the same result. Other columns are
    preserved. No task sorts more than ``max_group`` suffixes together, regardless of how often a passage occurs.
    """
    if min_length < 1 or max_group < 1:
        raise ValueError("min_length and max_group must be positive.")
    doc_key = document_key(id_column, text)
    texts = documents.select(
        doc_key["rank"].alias("rank"),
        doc_key["key"].alias("key"),
        utf8_bytes(text).alias("text"),
    )
    candidate_docs = texts.join(
        stored(_find_repeated_anchors(texts, min_length)), "key"
    )
    fragments = stored(
        map_batches(
            candidate_docs, partial(_extract_fragments, min_length), _FRAGMENT_SCHEMA
        )
    )

    groups = _split_skewed_groups(
        fragments.filter(F.col("anchor").isNotNull()), min_length, max_group
    )
    span_columns = ("key", "rank", "begin", "end")
    first_occurrences = map_groups(
        groups,
        ["anchor"],
        partial(_find_first_occurrences, min_length),
        fragments.select(*span_columns).schema.toDDL(),
    )
    candidate_spans = fragments.filter(F.col("anchor").isNull()).select(*span_columns)
    flagged_spans = candidate_spans.withColumn("is_first", F.lit(False)).union(
        first_occurrences.withColumn("is_first", F.lit(True))
    )

    join_key = temp_column_name()
    spans_column = temp_column_name()
    span_struct = F.struct("rank", "begin", "end", "is_first")
    spans_by_doc = stored(
        flagged_spans.groupBy(F.col("key").alias(join_key)).agg(
            F.collect_set(span_struct).alias(spans_column)
        )
    )
    joined = documents.withColumn(join_key, doc_key["key"]).join(
        spans_by_doc, join_key, "left"
    )
    result_schema = f"removed_spans {SPANS_TYPE}, kept_bytes binary"
    result = with_arrow_columns(
        joined,
        partial(_remove_duplicate_windows, min_length),
        result_schema,
        utf8_bytes(text),
        doc_key["rank"],
        F.col(spans_column),
    )
    return result.drop(join_key, spans_column).withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's anchors that occur more than once in the corpus."""
    anchors = map_batches(
        texts,
        partial(_count_anchors, length),
        "anchor bigint, key bigint, is_repeated boolean",
    )
    n_occurrences = F.count("*").over(
        Window.partitionBy("anchor", F.when(F.col("is_repeated"), F.col("key")))
    )
    repeated = anchors.withColumn(
        "is_repeated", F.col("is_repeated") | (n_occurrences > 1)
    ).filter("is_repeated")
    return (
        repeated.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def _split_skewed_groups(
    fragments: DataFrame, length: int, max_group: int
) -> DataFrame:
    """Split skewed groups, keeping identical windows together. At the final width each group has one distinct window."""
    small_groups = []
    for width in _BAND_WIDTHS:
        skewed_anchors = stored(
            fragments.groupBy("anchor").count().filter(F.col("count") > max_group)
        )
        if skewed_anchors.isEmpty():
            break
        with_counts = lookup(fragments, skewed_anchors, "anchor")
        small_groups.append(
            with_counts.filter(F.col("count").isNull()).select(fragments.columns)
        )
        split_fragments = _split_by_offset_band(
            _deduplicate_fragments(with_counts.filter(F.col("count").isNotNull())),
            length,
            width,
        )
        fragments = stored(
            _deduplicate_fragments(split_fragments).select(fragments.columns)
        )
    return union([*small_groups, fragments])


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each fragment, since later copies cannot contain a first occurrence."""
    first_location = F.min(F.struct("rank", "key", "begin", "end")).alias("place")
    return (
        fragments.groupBy("anchor", "lead", "bytes")
        .agg(first_location)
        .select("place.*", "anchor", "lead", "bytes")
    )


def _split_by_offset_band(fragments: DataFrame, length: int, width: int) -> DataFrame:
    """Split fragments into bands by anchor offset, and rekey each band by the substring common to all its windows."""
    lead, band = F.col("lead"), F.col("band")
    min_lead = lead - (F.col("end") - F.col("begin") - 1)
    band_min = band * width
    band_max = F.least(band * width + width, F.lit(_n_offsets(length))) - 1
    first_lead = F.least(lead, band_max)
    last_lead = F.greatest(min_lead, band_min)
    common_bytes = F.substring(
        "bytes",
        (lead - band_min + 1).cast("int"),
        (length - band_max + band_min).cast("int"),
    )
    bands = F.sequence(F.floor(min_lead / width), F.floor(lead / width))
    return fragments.withColumn("band", F.explode(bands)).select(
        "rank",
        "key",
        (F.col("begin") + lead - first_lead).alias("begin"),
        (F.col("begin") + lead - last_lead + 1).alias("end"),
        F.xxhash64("anchor", band, common_bytes).alias("anchor"),
        first_lead.alias("lead"),
        F.substring(
            "bytes",
            (lead - first_lead + 1).cast("int"),
            (length + first_lead - last_lead).cast("int"),
        ).alias("bytes"),
    )


def _n_offsets(length: int) -> int:
    return min(_MAX_OFFSETS, (2 * length + 2) // 3)


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, hash, position and range of window starts for each anchor in the packed texts."""
    n_offsets = _n_offsets(length)
    n_windows = len(data) - length + 1
    anchor_length = length - n_offsets + 1
    hasher = PolynomialHash(HASH_BASES[0], _WINDOW_BATCH_SIZE + length)
    local_positions = np.arange(_WINDOW_BATCH_SIZE + n_offsets, dtype=np.uint64)
    run_batches = [np.empty((3, 0), np.int64)]
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        prefixes = hasher.prefix_hashes(
            data[start : start + _WINDOW_BATCH_SIZE + length - 1]
        )
        n_hashes = len(prefixes) - anchor_length
        hashes = (
            prefixes[anchor_length:] - prefixes[:n_hashes]
        ) * hasher.inverse_powers[:n_hashes]
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | local_positions[:n_hashes], n_offsets
        )
        begins = np.flatnonzero(run_start_mask(minimizers))
        positions = (minimizers[begins] & _POSITION_MASK).view(np.int64)
        run_batches.append(
            np.stack(
                [
                    minimizers[begins].view(np.int64) - positions,
                    positions + start,
                    begins + start,
                ]
            )
        )
    runs = np.concatenate(run_batches, axis=1)
    hashes, positions, begins = runs[:, run_start_mask(runs[1])]
    doc_indices = find_parent_indices(offsets, positions)
    ends = np.minimum(
        np.append(begins, n_windows)[1:], offsets[doc_indices + 1] - length + 1
    )
    begins = np.maximum(begins, offsets[doc_indices])
    return tuple(
        column[begins < ends]
        for column in (doc_indices, hashes, positions, begins, ends)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _count_anchors(length: int, batch: pa.RecordBatch) -> dict:
    """Emit each document's anchors. In-batch repeats are flagged and add only one null-key row to the global count."""
    doc_indices, hashes, *_ = _find_anchors(*pack_strings(batch["text"]), length)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    keys = batch["key"].to_numpy()[doc_indices[order]]
    is_run_start = run_start_mask(hashes)
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
    distinct_mask = run_start_mask(hashes, keys)
    repeated_hashes = hashes[is_run_start & is_repeated]
    return {
        "anchor": np.concatenate([hashes[distinct_mask], repeated_hashes]),
        "key": _pad_with_nulls(keys[distinct_mask], len(repeated_hashes)),
        "is_repeated": np.concatenate(
            [is_repeated[distinct_mask], np.zeros(len(repeated_hashes), bool)]
        ),
    }


def _extract_fragments(length: int, batch: pa.RecordBatch) -> dict:
    """Extract distinct fragments for repeated anchors. Rows with a null anchor list all candidate window ranges."""
    data, offsets = pack_strings(batch["text"])
    ranks = batch["rank"].to_numpy()
    keys = batch["key"].to_numpy()
    doc_indices, hashes, positions, begins, ends = _find_anchors(data, offsets, length)
    selected = np.flatnonzero(pc.is_in(hashes, batch["anchors"].flatten()))
    candidate_spans = merge_spans(
        doc_indices[selected], begins[selected], ends[selected]
    )

    selected = selected[
        np.lexsort([keys[doc_indices[selected]], ranks[doc_indices[selected]]])
    ]
    sizes = ends - begins + length - 1
    deduplicated_chunks = [
        _deduplicate_strings(
            chunk,
            unpack_strings(
                data[concat_ranges(begins[chunk], sizes[chunk])], sizes[chunk]
            ),
        )
        for chunk in np.array_split(selected, len(selected) // _FRAGMENT_BATCH_SIZE + 1)
    ]
    indices, strings = zip(*deduplicated_chunks, strict=True)
    selected, strings = _deduplicate_strings(
        np.concatenate(indices), pa.concat_arrays(strings)
    )
    n_candidates = len(candidate_spans[0])

    rows, span_begins, span_ends = np.concatenate(
        [(doc_indices[selected], begins[selected], ends[selected]), candidate_spans],
        axis=1,
    )
    return {
        "rank": ranks[rows],
        "key": keys[rows],
        "begin": span_begins - offsets[rows],
        "end": span_ends - offsets[rows],
        "anchor": _pad_with_nulls(hashes[selected], n_candidates),
        "lead": _pad_with_nulls(positions[selected] - begins[selected], n_candidates),
        "bytes": _pad_with_nulls(strings, n_candidates),
    }


def _deduplicate_strings(
    indices: np.ndarray, strings: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    encoded = strings.dictionary_encode()
    return indices[np.unique(encoded.indices, return_index=True)[1]], encoded.dictionary


def _pad_with_nulls(values: np.ndarray | pa.Array, n_nulls: int) -> pa.Array:
    values = pa.array(values)
    return pa.concat_arrays([values, pa.nulls(n_nulls, values.type)])


def _find_first_occurrences(length: int, batch: pa.RecordBatch) -> dict:
    """Return the ranges of consecutive windows that are first occurrences within their anchor group."""
    columns = ("rank", "key", "begin", "end", "anchor", "lead")
    anchor_positions = pc.add(batch["begin"], batch["lead"])
    batch = batch.take(
        np.lexsort([anchor_positions, batch["key"], batch["rank"], batch["anchor"]])
    )
    ranks, keys, begins, ends, groups, leads = (
        batch[name].to_numpy() for name in columns
    )
    data, offsets = pack_strings(batch["bytes"])
    suffix_starts = offsets[:-1] + leads
    forward_index = sort_suffixes(
        data, suffix_starts, offsets[1:] - suffix_starts, groups
    )
    backward_index = sort_suffixes(
        data[::-1].copy(), len(data) - suffix_starts, leads, groups
    )

    is_first = np.zeros((len(batch), _n_offsets(length) + 2), bool)
    for lead in range(_n_offsets(length)):
        candidate_rows = np.flatnonzero(
            (lead <= leads) & (leads - lead < ends - begins)
        )
        class_ids = _lcp_interval_ids(*forward_index, length - lead) * (
            len(batch) + 1
        ) + _lcp_interval_ids(*backward_index, lead)
        first_rows = candidate_rows[
            np.unique(class_ids[candidate_rows], return_index=True)[1]
        ]
        is_first[first_rows, leads[first_rows] - lead + 1] = True
    rows, boundaries = np.nonzero(is_first[:, 1:] != is_first[:, :-1])
    rows, boundaries = rows[::2], begins[rows] + boundaries
    return {
        "key": keys[rows],
        "rank": ranks[rows],
        "begin": boundaries[::2],
        "end": boundaries[1::2],
    }


def _lcp_interval_ids(
    suffix_array: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Assign an ID to each suffix array interval whose suffixes share their first ``prefix_length`` bytes."""
    interval_ids = np.empty(len(suffix_array), np.int64)
    interval_ids[suffix_array] = np.cumsum(lcp < prefix_length)
    return interval_ids


def _remove_duplicate_windows(
    length: int, texts: pa.Array, ranks: pa.Array, marks: pa.Array
) -> dict:
    """Remove candidate windows that are not flagged as first occurrences."""
    _, offsets = pack_strings(texts)
    doc_indices = pc.list_parent_indices(marks).to_numpy()
    span_ranks, begins, ends, is_first = (
        field.to_numpy(zero_copy_only=False) for field in marks.flatten().flatten()
    )
    rank_matches = span_ranks == ranks.to_numpy()[doc_indices]
    begins, ends = begins + offsets[doc_indices], ends + offsets[doc_indices]
    boundaries = np.unique([begins, ends])

    def is_covered(span_mask: np.ndarray) -> np.ndarray:
        n_started, n_ended = (
            np.searchsorted(
                np.sort(endpoints[span_mask]), boundaries[:-1], side="right"
            )
            for endpoints in (begins, ends)
        )
        return n_started > n_ended

    duplicates = np.flatnonzero(
        is_covered(rank_matches & ~is_first) & ~is_covered(rank_matches & is_first)
    )
    spans = merge_spans(
        find_parent_indices(offsets, boundaries[duplicates]),
        boundaries[duplicates],
        boundaries[duplicates + 1] + length - 1,
    )
    removed_spans, kept_bytes = remove_spans(texts, *spans)
    return {"removed_spans": removed_spans, "kept_bytes": kept_bytes}

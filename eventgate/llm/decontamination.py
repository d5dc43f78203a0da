"""Detect and remove benchmark contamination in training documents.

Each batch of documents is a shard with its own word-level FM-index, built in the task that reads it, so documents are
never shuffled. The benchmark is broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.llm.arrays import (
    SPANS_TYPE,
    remove_spans,
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    find_parent_indices,
    pack_strings,
    concat_ranges,
)
from eventgate.llm.fm_index import FmIndex
from eventgate.llm.frames import (
    temp_column_name,
    stored,
    utf8_bytes,
    with_arrow_columns,
)
from eventgate.llm.words import Words, split_words

BLOCK_BYTES = 8 << 20
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, removed_spans {SPANS_TYPE}, kept_text binary"


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find and remove all benchmark n-grams of ``window_words`` words. Shorter benchmark items must match in full.

    ``benchmark`` has the columns item_id and text. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. The added columns are ``n_words``; ``n_hit``, the number of matched words; ``contaminated``;
    ``item_ids``, deduplicated and sorted as strings; ``removed_spans``, the merged matches as UTF-8 byte offsets; and
    ``kept_text``, the text with those spans removed.

    Null or empty documents and items have no words. Items with a null ID still match but are omitted from
    ``item_ids``. Duplicate items count once, duplicate documents get identical results, and other columns pass
    through. A benchmark larger than ``block_bytes`` requires one pass over the documents per block.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    earlier_matches = (F.array().cast("array<string>"), F.array().cast(SPANS_TYPE))
    original_text_column = temp_column_name()
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            # Restore the original text for each block, in case an output column of the same name overwrote it.
            restored_df = (
                documents.withColumn("kept_text", F.lit(""))
                .withColumn(text, F.col(original_text_column))
                .drop(original_text_column)
            )
            documents = stored(restored_df)
            earlier_matches = (F.col("item_ids"), F.col("removed_spans"))
        phrases = documents.sparkSession.sparkContext.broadcast(
            _build_ngrams(items, window_words)
        )
        documents = documents.withColumn(original_text_column, F.col(text))
        documents = with_arrow_columns(
            documents,
            partial(_search_shard, phrases),
            _RESULT_SCHEMA,
            utf8_bytes(original_text_column),
            *earlier_matches,
        )
    return documents.drop(original_text_column).withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
            "kept_text": F.col("kept_text").cast("string"),
            "contaminated": F.col("n_hit") > 0,
        }
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Stream benchmark items to the driver and yield them in blocks. An empty benchmark yields one empty block."""
    block, block_size = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text")
    ).toLocalIterator():
        item_size = len(text) + len(item_id or "") + 1
        if block and block_size + item_size > block_bytes:
            yield block
            block, block_size = [], 0
        block.append((item_id, bytes(text)))
        block_size += item_size
    yield block


def _build_ngrams(items: list[tuple[str | None, bytes]], window_words: int) -> dict:
    """Encode the items' words as integer symbols, and record each n-gram's item index, length and end offset."""
    words = split_words(pa.array([text for _, text in items], pa.binary()))
    vocabulary = words.values.unique()
    n_words = np.diff(words.offsets)
    lengths = np.minimum(n_words, window_words)
    n_windows = np.where(n_words > 0, n_words - lengths + 1, 0)
    return {
        "item_ids": pa.array([item_id for item_id, _ in items], pa.string()),
        "vocabulary": vocabulary,
        "symbols": words.symbols(vocabulary),
        "items": np.repeat(np.arange(len(items)), n_windows),
        "lengths": np.repeat(lengths, n_windows),
        "ends": concat_ranges(words.offsets[:-1] + lengths, n_windows),
    }


def _search_shard(
    phrases: Broadcast,
    texts: pa.Array,
    earlier_items: pa.Array,
    earlier_spans: pa.Array,
) -> dict:
    """Search one shard for one block of n-grams, and merge the matches with those from earlier blocks."""
    words = split_words(texts)
    spans, (item_doc_indices, item_indices) = _find_occurrences(words, phrases.value)
    doc_indices, begins, ends = merge_spans(
        *np.concatenate([spans, _to_word_spans(earlier_spans, texts, words)], axis=1)
    )
    removed_spans, kept_texts = remove_spans(
        texts, doc_indices, words.begins[begins], words.ends[ends - 1]
    )

    item_doc_indices = np.concatenate(
        [item_doc_indices, pc.list_parent_indices(earlier_items)]
    )
    item_ids = pa.concat_arrays(
        [
            phrases.value["item_ids"].take(item_indices),
            earlier_items.flatten().cast(pa.string()),
        ]
    )
    non_null_indices = np.flatnonzero(item_ids.is_valid())
    non_null_indices = non_null_indices[np.argsort(item_doc_indices[non_null_indices])]
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": np.bincount(doc_indices, ends - begins, len(texts)).astype(np.int64),
        "item_ids": build_list_array(
            item_doc_indices[non_null_indices],
            len(texts),
            item_ids.take(non_null_indices),
        ),
        "removed_spans": removed_spans,
        "kept_text": kept_texts,
    }


def _find_occurrences(
    words: Words, phrases: dict
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return the document index and word span of every occurrence, and the distinct (document, item) pairs.

    Out-of-vocabulary words map to symbol 0, which is also the document separator. Duplicate n-grams match the same
    range of FM-index rows, which is located only once.
    """
    symbols = np.insert(words.symbols(phrases["vocabulary"]), words.offsets[1:], 0)
    index = FmIndex(symbols, len(phrases["vocabulary"]) + 1)
    low, high = index.search(phrases["symbols"], phrases["ends"], phrases["lengths"])
    matched_phrases = np.flatnonzero(low < high)
    matches = np.stack(
        [
            low[matched_phrases],
            high[matched_phrases],
            phrases["lengths"][matched_phrases],
        ]
    )
    (low, high, lengths), phrase_to_match = np.unique(
        matches, axis=1, return_inverse=True
    )

    row_to_match = np.repeat(np.arange(len(low)), high - low)
    positions = index.locate(concat_ranges(low, high - low))
    doc_indices = find_parent_indices(
        words.offsets + np.arange(len(words.offsets)), positions
    )
    begins = positions - doc_indices

    item_matches, item_indices = np.unique(
        [phrase_to_match, phrases["items"][matched_phrases]], axis=1
    )
    n_items = np.bincount(item_matches, minlength=len(low))
    matched_docs, doc_matches = np.unique([doc_indices, row_to_match], axis=1)
    doc_item_pairs = (
        np.repeat(matched_docs, n_items[doc_matches]),
        item_indices[
            concat_ranges(
                lengths_to_offsets(n_items)[doc_matches], n_items[doc_matches]
            )
        ],
    )
    return (doc_indices, begins, begins + lengths[row_to_match]), np.unique(
        doc_item_pairs, axis=1
    )


def _to_word_spans(
    byte_spans: pa.Array, texts: pa.Array, words: Words
) -> tuple[np.ndarray, ...]:
    """Convert document-relative byte spans to shard-relative word spans."""
    doc_indices = pc.list_parent_indices(byte_spans).to_numpy()
    doc_offsets = pack_strings(texts)[1][doc_indices]
    return doc_indices, *(
        np.searchsorted(words.begins, boundaries.to_numpy() + doc_offsets)
        for boundaries in byte_spans.flatten().flatten()
    )

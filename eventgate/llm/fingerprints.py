"""Subtractable document fingerprints, implemented with built-in Spark functions only.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a text's paragraph digests.
Each digest is inserted into one cell in each of three subtables. Subtracting two IBLTs cancels the shared digests. The
difference is decoded by peeling: read a digest from a pure cell (one that holds a single digest), remove it from all of
its cells, and repeat until the table is empty.

Tables are stored as sorted arrays of non-empty cells, so each step costs one sort of the paragraphs involved,
regardless of the table width.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.llm.frames import temp_column_name, expand_struct

TABLE_WIDTH = 16
_NUM_HASHES = 3
# If peeling fails, each retry rebuilds the table 2**_GROWTH_BITS times wider, up to over a billion cells per subtable.
_GROWTH_BITS = 3
_MAX_RETRIES = 10
# Peeling converges in a few steps unless the table is nearly full, in which case retrying with a wider one is faster.
_PEELING_STEPS = 16
_CELL_TYPE = "struct<place: bigint, count: bigint, digest: bigint, check: bigint>"
_PARAGRAPH_PATTERN = r"\S(?:[^\n]*\S)?"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 digests of a text's non-blank lines, after trimming ASCII whitespace."""
    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH_PATTERN), 0
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def with_fingerprint(
    documents: DataFrame, text: str = "text", width: int = TABLE_WIDTH
) -> DataFrame:
    """Add a ``fingerprint`` string column that encodes at most ``3 * width`` cells, regardless of text length.

    The fingerprint depends only on the set of paragraphs, so it is identical for null, empty and blank texts. Rows are
    processed independently, duplicates are kept, and other columns pass through.
    """
    return documents.withColumn(
        "fingerprint",
        _serialize_fingerprint(
            _build_iblt(paragraph_digests(F.col(text)), F.lit(width)), width
        ),
    )


def compare_fingerprints(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Compare stored fingerprints without their texts, adding the columns ``removed``, ``added`` and ``likeness``.

    All three are null if either fingerprint is null, the widths differ, or the difference is too large to decode
    (roughly ``2 * width`` paragraphs or more).
    """
    (old_width, old_table), (new_width, new_table) = _parse_fingerprint(
        F.col(old)
    ), _parse_fingerprint(F.col(new))
    tables = F.struct(
        old_table.alias("old"), new_table.alias("new"), old_width.alias("width")
    )

    def compare_tables(pair: Column) -> Column:
        n_old = (
            F.aggregate(
                pair["old"],
                F.lit(0).cast("bigint"),
                lambda acc, cell: acc + cell["count"],
            )
            / _NUM_HASHES
        )
        return _let(
            _peel_difference(pair["old"], pair["new"], pair["width"]),
            lambda state: _summarize_changes(state, n_old),
        )

    return expand_struct(
        pairs, F.when(old_width == new_width, _let(tables, compare_tables))
    )


def compare_versions(
    pairs: DataFrame, old: str, new: str, width: int = TABLE_WIDTH
) -> DataFrame:
    """Fingerprint the two texts in each row and decode their difference, retrying with wider tables if needed.

    Adds ``old_fingerprint`` and ``new_fingerprint``; ``removed`` and ``added``, the sorted digests of the paragraphs
    unique to each text; ``likeness``, the Jaccard similarity of the paragraph sets; and ``width_needed``.
    A null text has no paragraphs, and two texts without paragraphs have similarity 1. Rows are processed independently.
    """
    versions_col = temp_column_name()
    versions = F.transform(
        F.array(paragraph_digests(F.col(old)), paragraph_digests(F.col(new))),
        lambda digests: F.struct(
            digests.alias("digests"), _build_iblt(digests, F.lit(width)).alias("table")
        ),
    )
    before = F.col(versions_col)[0]
    after = F.col(versions_col)[1]

    def retry_if_incomplete(state: Column, retry_width: Column) -> Column:
        retry_state = _peel_difference(
            _build_iblt(before["digests"], retry_width),
            _build_iblt(after["digests"], retry_width),
            retry_width,
        )
        return F.when(F.size(state["cells"]) == 0, state).otherwise(retry_state)

    def finalize(state: Column) -> Column:
        return _summarize_changes(
            state, F.size(before["digests"]), state["width"].alias("width_needed")
        )

    retry_widths = F.array(
        *(
            F.lit(width << _GROWTH_BITS * retry).cast("bigint")
            for retry in range(1, _MAX_RETRIES + 1)
        )
    )
    changes = F.aggregate(
        retry_widths,
        _peel_difference(before["table"], after["table"], F.lit(width)),
        retry_if_incomplete,
        finalize,
    )
    fingerprint_cols = {
        "old_fingerprint": _serialize_fingerprint(before["table"], width),
        "new_fingerprint": _serialize_fingerprint(after["table"], width),
    }
    return expand_struct(
        pairs.withColumn(versions_col, versions).withColumns(fingerprint_cols), changes
    ).drop(versions_col)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _cell(position: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        position.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(_NUM_HASHES))


def _cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell updates that insert (``sign=1``) or delete (``sign=-1``) the digests."""

    def build_updates(digest: Column) -> Column:
        positions = (
            F.pmod(F.xxhash64(digest, F.lit(subtable)), width) + subtable * width
            for subtable in range(_NUM_HASHES)
        )
        return F.array(
            *(
                _cell(position, F.lit(sign).cast("bigint"), digest, _checksum(digest))
                for position in positions
            )
        )

    return F.flatten(F.transform(digests, build_updates))


def _sum_cells(entries: Column) -> Column:
    """Aggregate entries by cell position and drop the cells that cancel out."""

    def merge(acc: Column, entry: Column) -> Column:
        digest, checksum = (
            acc[field].bitwiseXOR(entry[field]) for field in ("digest", "check")
        )
        return _cell(acc["place"], acc["count"] + entry["count"], digest, checksum)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["place"].eqNullSafe(F.get(sorted_entries, index + 1)["place"]),
                index + 1,
            )

        def sum_run(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start].cast(_CELL_TYPE),
                merge,
            )

        def sum_runs(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, run: sum_run(
                    F.coalesce(F.get(run_ends, run - 1), F.lit(0)), end
                ),
            )

        return _let(
            F.filter(
                F.transform(sorted_entries, mark_run_end), lambda end: end.isNotNull()
            ),
            sum_runs,
        )

    return F.filter(
        _let(F.sort_array(entries), aggregate_sorted),
        lambda cell: (cell["count"] != 0) | (cell["check"] != 0),
    )


def _build_iblt(digests: Column, width: Column) -> Column:
    return _sum_cells(_cell_updates(digests, 1, width))


def _peel_difference(old: Column, new: Column, width: Column) -> Column:
    """Subtract two IBLTs and decode the difference by peeling. Decoding is complete if ``cells`` is empty."""

    def make_state(
        cells: Column, removed: Column, added: Column, is_stuck: Column
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "is_stuck": is_stuck,
            "width": width,
        }
        schema = f"cells: array<{_CELL_TYPE}>, removed: array<bigint>, added: array<bigint>, is_stuck: boolean, width: bigint"
        return F.struct(*(value.alias(field) for field, value in fields.items())).cast(
            f"struct<{schema}>"
        )

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell["check"] == _checksum(cell["digest"])),
        )
        return F.array_distinct(pure_cells["digest"])

    def peel_step(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            cells = _sum_cells(
                F.concat(
                    state["cells"],
                    _cell_updates(decoded[0], -1, width),
                    _cell_updates(decoded[1], 1, width),
                )
            )
            removed = F.concat(state["removed"], decoded[0])
            added = F.concat(state["added"], decoded[1])
            return make_state(
                cells, removed, added, F.size(decoded[0]) + F.size(decoded[1]) == 0
            )

        next_state = _let(
            F.array(
                find_pure_digests(state["cells"], 1),
                find_pure_digests(state["cells"], -1),
            ),
            remove_digests,
        )
        return F.when(
            state["is_stuck"] | (F.size(state["cells"]) == 0), state
        ).otherwise(next_state)

    negated = F.transform(
        new,
        lambda cell: _cell(
            cell["place"], -cell["count"], cell["digest"], cell["check"]
        ),
    )
    initial_state = make_state(
        _sum_cells(F.concat(old, negated)), F.array(), F.array(), F.lit(False)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_STEPS)), initial_state, peel_step
    )


def _summarize_changes(state: Column, n_old: Column, *extra_fields: Column) -> Column:
    removed, added = (
        F.sort_array(state[side]).alias(side) for side in ("removed", "added")
    )
    jaccard = F.try_divide(
        n_old - F.size(state["removed"]), n_old + F.size(state["added"])
    )
    similarity = F.coalesce(jaccard, F.lit(1.0)).alias("likeness")
    return F.when(
        F.size(state["cells"]) == 0, F.struct(removed, added, similarity, *extra_fields)
    )


def _serialize_fingerprint(table: Column, width: int) -> Column:
    """Serialize the width followed by each cell's four fields, in hexadecimal."""
    fields = ("place", "count", "digest", "check")
    cells = F.transform(
        table, lambda cell: F.concat_ws(":", *(F.hex(cell[field]) for field in fields))
    )
    return F.concat_ws(" ", F.hex(F.lit(width)), cells)


def _parse_fingerprint(fingerprint: Column) -> tuple[Column, Column]:
    def parse_hex(digits: Column) -> Column:
        return F.conv(digits, 16, -10).cast("bigint")

    def parse_cell(fields: Column) -> Column:
        return _cell(*(parse_hex(fields[index]) for index in range(4)))

    serialized_cells = F.filter(F.split(fingerprint, " "), lambda _, index: index > 0)
    table = F.transform(
        serialized_cells, lambda serialized: _let(F.split(serialized, ":"), parse_cell)
    )
    return parse_hex(F.substring_index(fingerprint, " ", 1)), table

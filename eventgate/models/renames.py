"""Detect renamed fields by matching a feed's unknown fields to missing contract fields.

A pair is a candidate if both are scalars of compatible types at the same array depth. Its score is a weighted sum of
four features:

* ``name_score``: the similarity of the two names, ignoring case and punctuation;
* ``same_parent``: whether they have the same parent struct;
* ``value_overlap``: the fraction of the feed's values that also occur in the contract field in historical events;
* ``shape_overlap``: the overlap between the two fields' distributions of value patterns, such as ``a-9`` or ``a9@a.a``.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from eventgate.functions.paths import EACH, Path, path_text, path_value_pairs
from eventgate.functions.schemas import ChangeType, FieldDiff, can_widen
from eventgate.operators.stacking import union_with_label
from eventgate.reports.drift import diff_feed_schema
from eventgate.session import materialize

_SCORE_WEIGHTS = {
    "name_score": 0.25,
    "same_parent": 0.15,
    "value_overlap": 0.4,
    "shape_overlap": 0.2,
}
_PAIR_KEYS = ["feed", "new_path", "missing_path"]


def suggest_renames(
    feeds: Mapping[str, DataFrame],
    history_df: DataFrame,
    contract: StructType,
    min_score: float = 0.5,
) -> DataFrame:
    """Score each raw feed's rename candidates against historical events that conform to the contract.

    A pair is ``suggested`` if it reaches ``min_score`` and is a mutual best match. An unknown field with no
    candidates is treated as new and produces one row with a null ``missing_path``.
    """
    pairs_by_feed = {
        name: _candidate_pairs(diff_feed_schema(df.schema, contract))
        for name, df in feeds.items()
    }
    candidates_df = history_df.sparkSession.createDataFrame(
        [
            (feed, *_pair_features(new, missing))
            for feed, pairs in pairs_by_feed.items()
            for new, missing in pairs
        ],
        "feed string, new_path string, missing_path string, name_score double, same_parent boolean",
    )
    values_by_feed = {
        name: _unpivot_values(
            df, {new for new, missing in pairs_by_feed[name] if missing}
        )
        for name, df in feeds.items()
    }
    history_values_df = _unpivot_values(
        history_df,
        {
            missing
            for pairs in pairs_by_feed.values()
            for _, missing in pairs
            if missing
        },
    )
    feed_counts_df = materialize(
        union_with_label(values_by_feed, "feed")
        .groupBy("feed", F.col("path").alias("new_path"), "value")
        .count()
    )
    history_counts_df = materialize(
        history_values_df.groupBy(F.col("path").alias("missing_path"), "value").count()
    )

    def is_best_match(path_col: str, candidate_col: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("feed", path_col).orderBy(
                    F.desc("score"), candidate_col
                )
            )
            == 1
        )

    is_mutual_best = is_best_match("new_path", "missing_path") & is_best_match(
        "missing_path", "new_path"
    )
    return (
        candidates_df.join(
            _value_overlap(feed_counts_df, history_counts_df), _PAIR_KEYS, "left"
        )
        .join(_shape_overlap(feed_counts_df, history_counts_df), _PAIR_KEYS, "left")
        .fillna(0.0)
        .withColumn(
            "score",
            sum(
                F.col(feature).cast("double") * weight
                for feature, weight in _SCORE_WEIGHTS.items()
            ),
        )
        .withColumn("suggested", is_mutual_best & (F.col("score") >= min_score))
    )


def _candidate_pairs(diffs: list[FieldDiff]) -> list[tuple[Path, Path | None]]:
    pairs = []
    for new in (diff for diff in diffs if diff.change is ChangeType.NEW):
        candidates = [
            diff.path
            for diff in diffs
            if diff.change is ChangeType.MISSING and _is_rename_candidate(new, diff)
        ]
        pairs.extend((new.path, candidate) for candidate in candidates or [None])
    return pairs


def _is_rename_candidate(new: FieldDiff, missing: FieldDiff) -> bool:
    is_compatible = new.actual == missing.expected or can_widen(
        new.actual, missing.expected
    )
    return (
        is_compatible
        and isinstance(new.actual, AtomicType)
        and new.path.count(EACH) == missing.path.count(EACH)
    )


def _pair_features(
    new: Path, missing: Path | None
) -> tuple[str, str | None, float, bool]:
    if missing is None:
        return path_text(new), None, 0.0, False
    names = (re.sub(r"[\W_]", "", path[-1]).casefold() for path in (new, missing))
    return (
        path_text(new),
        path_text(missing),
        difflib.SequenceMatcher(None, *names).ratio(),
        new[:-1] == missing[:-1],
    )


def _unpivot_values(df: DataFrame, paths: Collection[Path]) -> DataFrame:
    """Return ``path`` and ``value`` for every non-null value at the given paths, reading only those paths."""
    return df.select(F.inline(path_value_pairs(sorted(paths, key=path_text)))).dropna()


def _value_overlap(
    feed_counts_df: DataFrame, history_counts_df: DataFrame
) -> DataFrame:
    """Compute the fraction of each new field's values that occur in each missing field's history.

    Both inputs have one row per field and value, so the join yields at most one row per value and field pair.
    """
    totals_df = feed_counts_df.groupBy("feed", "new_path").agg(
        F.sum("count").alias("n_values")
    )
    return (
        feed_counts_df.join(history_counts_df.drop("count"), "value")
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("count").alias("n_known"))
        .join(totals_df, ["feed", "new_path"])
        .select(
            *_PAIR_KEYS, (F.col("n_known") / F.col("n_values")).alias("value_overlap")
        )
    )


def _shape_overlap(
    feed_counts_df: DataFrame, history_counts_df: DataFrame
) -> DataFrame:
    return (
        _shape_frequencies(feed_counts_df, ["feed", "new_path"], "fresh_share")
        .join(
            _shape_frequencies(history_counts_df, ["missing_path"], "known_share"),
            "shape",
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum(F.least("fresh_share", "known_share")).alias("shape_overlap"))
    )


def _shape_frequencies(
    counts_df: DataFrame, field_keys: list[str], output_col: str
) -> DataFrame:
    """Compute each value pattern's relative frequency per field. Runs of letters become ``a``, runs of digits ``9``."""
    shape = F.regexp_replace(
        F.regexp_replace("value", r"\p{L}+", "a"), r"\p{N}+", "9"
    ).alias("shape")
    totals_df = counts_df.groupBy(*field_keys).agg(F.sum("count").alias("n_values"))
    shape_counts_df = counts_df.groupBy(*field_keys, shape).agg(
        F.sum("count").alias("count")
    )
    frequency = (F.col("count") / F.col("n_values")).alias(output_col)
    # The totals have one row per schema field, so they are small enough to broadcast.
    return shape_counts_df.join(F.broadcast(totals_df), field_keys).select(
        *field_keys, "shape", frequency
    )

"""Restore rescued values to their contract fields, row by row, using only the rescue column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventgate.functions import variants
from eventgate.functions.paths import (
    EACH,
    Path,
    Positions,
    leaf_types,
    format_field_name,
    parse_path,
    rewrite,
    value_at,
)
from eventgate.operators.conform import RESCUE_COLUMN

RESTORED_COLUMN = "_restored_paths"
_RESCUED_VALUES_COLUMN = "_rescued_values"

# Number formats that parse unambiguously.
INTEGER_PATTERN = "-?[0-9]{1,9}"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"


@dataclass(frozen=True)
class RepairRule:
    """Maps values rescued under ``source`` to the scalar field ``target``, if they fully match ``pattern``.

    Inside arrays, each value is restored to its original index.
    """

    source: str
    target: str
    pattern: str | None = None


def rename(source: str, target: str) -> RepairRule:
    """Build a repair rule for a field that a producer sends under a different name."""
    return RepairRule(source, target)


def convert(path: str, pattern: str | None = None) -> RepairRule:
    """Build a repair rule for a field rescued under its own name (sent as a string, or added to the contract later)."""
    return RepairRule(path, path, pattern)


def apply_repairs(
    df: DataFrame, repairs: Sequence[RepairRule], rescue_column: str = RESCUE_COLUMN
) -> DataFrame:
    """Apply the repair rules and add a ``_restored_paths`` array listing the restored paths.

    A value is restored only if its target field is null and the field's parent is not. All other values stay in the
    rescue column, which is set to null once empty. If nothing is restored, the rescued data is left unchanged, even if
    it is not valid JSON.
    """
    if len({rule.target for rule in repairs}) < len(repairs):
        raise ValueError(
            "Two repairs have the same target; apply them one after the other."
        )
    exprs = [_RepairExpressions(rule, df.schema) for rule in repairs]
    restored = F.concat(
        F.array().cast("array<string>"), *(expr.moved_paths() for expr in exprs)
    )
    remaining = F.map_filter(
        _RESCUED_VALUES_COLUMN, lambda path, _: ~F.array_contains(RESTORED_COLUMN, path)
    )
    is_unchanged = F.array_size(RESTORED_COLUMN) == 0
    rescued_data = F.when(is_unchanged, F.col(rescue_column)).otherwise(
        F.nullif(F.to_json(remaining), F.lit("{}"))
    )
    return (
        variants.with_json_map(df, _RESCUED_VALUES_COLUMN, F.col(rescue_column))
        .withColumns(
            {
                **rewrite(df.schema, {expr.target: expr.fill for expr in exprs}),
                RESTORED_COLUMN: restored,
            }
        )
        .withColumn(rescue_column, rescued_data)
        .drop(_RESCUED_VALUES_COLUMN)
    )


class _RepairExpressions:
    """Builds the column expressions that apply one repair rule to a given schema."""

    def __init__(self, rule: RepairRule, schema: StructType) -> None:
        self.target = parse_path(rule.target)
        self._source = parse_path(rule.source)
        self._pattern = rule.pattern
        self._type = leaf_types(schema).get(self.target)
        if self._type is None:
            raise ValueError(f"{rule.target} is not a scalar field of the rows.")
        if self._source.count(EACH) != self.target.count(EACH):
            raise ValueError(
                f"{rule.source} and {rule.target} lie inside different numbers of lists."
            )

    def fill(self, current_value: Column, positions: Positions) -> Column:
        """Return the target's current value, falling back to the rescued value if it is null."""
        return F.coalesce(current_value, self._value(self._rescued_path(positions)))

    def moved_paths(self) -> Column:
        """Return the rescued paths whose values :meth:`fill` restores."""
        candidate_paths = self._vacancies(
            value_at(self.target[:1]), self.target[1:], ()
        )
        return F.coalesce(
            F.filter(candidate_paths, lambda path: self._value(path).isNotNull()),
            F.array(),
        )

    def _rescued_path(self, positions: Positions) -> Column:
        parts = (
            "[%d]" if part is EACH else "." + format_field_name(part).replace("%", "%%")
            for part in self._source
        )
        return F.format_string("".join(parts).removeprefix("."), *positions)

    def _value(self, rescued_path: Column) -> Column:
        text = F.try_element_at(_RESCUED_VALUES_COLUMN, rescued_path).cast("string")
        matched_text = (
            text
            if self._pattern is None
            else F.when(text.rlike(rf"\A(?:{self._pattern})\z"), text)
        )
        return matched_text.try_cast(self._type)

    def _vacancies(self, value: Column, path: Path, positions: Positions) -> Column:
        """Return the rescued path for each null at ``path`` with a non-null parent. A null result means no paths."""
        if not path:
            return F.when(value.isNull(), F.array(self._rescued_path(positions)))
        if path[0] is EACH:
            nested = F.transform(
                value,
                lambda element, index: self._vacancies(
                    element, path[1:], (*positions, index)
                ),
            )
            return F.flatten(F.array_compact(nested))
        return F.when(
            value.isNotNull(), self._vacancies(value[path[0]], path[1:], positions)
        )

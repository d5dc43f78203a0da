"""Null checks that split rows into valid and invalid sets and report why rows failed.

Only nullness is checked: empty strings, NaN and empty arrays count as present, and any non-null rescued data is schema
drift. All operations are filters or projections, so they support both batch and streaming input and never shuffle.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventgate.functions.paths import (
    EACH,
    is_present,
    format_field_name,
    parse_path,
    type_at,
    value_at,
)
from eventgate.operators.conform import RESCUE_COLUMN

logger = logging.getLogger(__name__)

ERROR_COLUMN = "_validation_error"
DRIFT_REASON = "schema drift detected (rescued data present)"


@dataclass(frozen=True)
class Rules:
    """Row validation rules. Omitted settings use their defaults; an empty setting disables its checks.

    Checks run in order: columns, nested paths, rescue column. The last failing check determines the error message.
    """

    required_columns: Sequence[str] = (
        "event_id",
        "event_type",
        "event_timestamp",
        "payload",
    )
    required_paths: Sequence[str] = ("payload.order",)
    rescue_column: str | None = RESCUE_COLUMN

    def __post_init__(self) -> None:
        for name in self.required:
            if EACH in parse_path(name):
                raise ValueError(
                    f"{name} lies inside a list; state it as an expectation instead."
                )

    @classmethod
    def from_contract(cls, contract: StructType) -> Rules:
        """Build rules that require every top-level contract column except the rescue column."""
        return cls(
            required_columns=tuple(
                format_field_name(name)
                for name in contract.names
                if name != RESCUE_COLUMN
            )
        )

    @property
    def required(self) -> tuple[str, ...]:
        """All required columns and nested paths, in check order."""
        return (*self.required_columns, *self.required_paths)

    @property
    def rescued_in(self) -> str:
        """The name of the rescue column, even if its check is disabled."""
        return self.rescue_column or RESCUE_COLUMN

    def absent(self, schema: StructType) -> list[str]:
        """Return the required fields missing from the schema. Any missing field makes every row invalid."""
        return [
            name for name in self.required if type_at(schema, parse_path(name)) is None
        ]

    def is_valid(self, schema: StructType) -> Column:
        """Return a non-null boolean column that is true when a row passes all checks."""
        missing_fields = self.absent(schema)
        for name in missing_fields:
            logger.warning(
                "The required column %s is not in the schema, so every row fails.", name
            )
        if self.rescue_column and self.rescue_column not in schema.names:
            logger.warning(
                "The rescue column %s is not in the schema, so drift is not checked.",
                self.rescue_column,
            )
        return reduce(
            operator.and_,
            (condition for _, condition, _ in self._checks(schema)),
            F.lit(not missing_fields),
        )

    def reason(self, schema: StructType) -> Column:
        """Return the last failed check's message, or null if none failed. Missing columns produce no message."""
        messages = [
            F.when(~condition, message)
            for _, condition, message in reversed(self._checks(schema))
        ]
        return F.coalesce(*messages, F.lit(None).cast("string"))

    def failed_checks(self, schema: StructType) -> Column:
        """Return the comma-separated names of the fields that failed validation, in check order."""
        return F.concat_ws(
            ",",
            *(F.when(~condition, name) for name, condition, _ in self._checks(schema)),
        )

    def _checks(self, schema: StructType) -> list[tuple[str, Column, str]]:
        """Return the name, pass condition and error message of each check whose field exists in the schema."""
        missing_fields = self.absent(schema)
        checks = [
            (name, is_present(schema, parse_path(name)), f"{name} is null")
            for name in self.required
            if name not in missing_fields
        ]
        if self.rescue_column in schema.names:
            checks.append(
                (
                    self.rescue_column,
                    value_at((self.rescue_column,)).isNull(),
                    DRIFT_REASON,
                )
            )
        return checks


DEFAULT_RULES = Rules()


def filter_valid_rows(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass every check."""
    return df.filter(rules.is_valid(df.schema))


def split(df: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid and invalid rows, preserving its schema. Each row is in exactly one output."""
    is_valid = rules.is_valid(df.schema)
    return df.filter(is_valid), df.filter(~is_valid)


def quarantine(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the invalid rows with their original values and an added validation error column."""
    _, invalid_df = split(df, rules)
    return invalid_df.withColumn(ERROR_COLUMN, rules.reason(df.schema))


def with_validation_result(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_valid``, ``failed_checks`` and the validation error column without filtering any rows."""
    return df.withColumns(
        {
            "is_valid": rules.is_valid(df.schema),
            "failed_checks": rules.failed_checks(df.schema),
            ERROR_COLUMN: rules.reason(df.schema),
        }
    )

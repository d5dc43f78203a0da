"""Strict JSON parsing using Spark's VARIANT type, which preserves each value's type."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from eventgate.functions import outsize_json

# Column type overrides for types that ``schema_of_variant`` names differently or infers too narrowly.
_COLUMN_TYPES = {
    "OBJECT<>": "VARIANT",
    "OBJECT": "STRUCT",
    "DECIMAL": "DOUBLE",
    "VOID": "STRING",
}


def parse_json(spark: SparkSession, text: Column) -> Column:
    """Parse text consisting of exactly one valid JSON value; return null otherwise.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which this enables.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its own hash appended as a sentinel, which is the second and last element only if there is no trailing content.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text).cast("string")
    elements = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    ).try_cast("array<variant>")

    def extract_single_value(parsed: Column) -> Column:
        return F.when(
            (F.array_size(parsed) == 2) & (F.get(parsed, 1).cast("string") == sentinel),
            F.get(parsed, 0),
        )

    # Bind the result to a lambda variable via a single-element array so the text is parsed only once.
    return F.transform(F.array(elements), extract_single_value)[0]


def with_json_map(df: DataFrame, column_name: str, text: Column) -> DataFrame:
    """Add a :func:`variant_to_map` column parsed from JSON. Valid JSON over Spark's parser limits is reduced first."""
    oversized_json = F.when(
        outsize_json.may_exceed_parser_limits(text)
        & parse_json(df.sparkSession, text).isNull(),
        text,
    )
    reduced_df = df.withColumn(
        column_name,
        outsize_json.apply_json_udf(outsize_json.reduced, StringType(), oversized_json),
    )
    return reduced_df.withColumn(
        column_name,
        variant_to_map(parse_json(df.sparkSession, F.coalesce(column_name, text))),
    )


def variant_to_map(value: Column) -> Column:
    """Cast a JSON object to ``map<string,variant>``; return null for any other type."""
    return value.try_cast("map<string,variant>")


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object without extracting its fields."""
    return value.try_cast("struct<>").isNotNull()


def infer_column_type(variant_schema: str) -> DataType:
    """Infer a column type from a ``schema_of_variant_agg`` result. Mixed-type values remain VARIANT."""
    quoted_name_or_type = (
        r"`(?:[^`]|``)*`|\b(OBJECT<>|OBJECT|DECIMAL|VOID)(?![\w:])(?:\(\d+,\d+\))?"
    )
    return DataType.fromDDL(
        re.sub(
            quoted_name_or_type, lambda m: _COLUMN_TYPES.get(m[1], m[0]), variant_schema
        )
    )

"""Readers for small export files containing a JSON array of records or CSV with a header.

The input is a DataFrame with one row per file: ``file_name``, ``file_text`` and any other columns, which are passed
through to each record. Neither format is splittable, so files are the unit of parallelism. Parsing runs in the JVM,
with a Python fallback that splits a JSON array into elements if it exceeds Spark's parser limits on size or depth.
Spark's built-in readers are not used because they coerce JSON values, apply one file's CSV header to all files, and
cannot distinguish an empty CSV field from a missing one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from eventgate.functions import outsize_json, variants
from eventgate.functions.paths import Path, parse_path
from eventgate.functions.sql import identifier
from eventgate.operators import conform_json
from eventgate.operators.conform import RECORD_COLUMN
from eventgate.operators.discovery import collect_fields
from eventgate.session import materialize

UNSUPPORTED_SUFFIX = "unsupported suffix"
NOT_A_JSON_ARRAY = "not a JSON array of objects"
RECORD_TOO_LARGE = "a single record is too large for Spark"

_ELEMENTS_COLUMN = "_elements"
# Larger files are split into elements up front, because Spark would hold several copies before rejecting them.
_MAX_BYTES_PARSED_WHOLE = 32 << 20
# A CSV field: an optional quoted part, then anything up to a comma or a line end. A lone CR is an ordinary character.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = rf"(?!\r?\n|\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under a directory or glob as one row with ``file_name`` and ``file_text``."""
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return text_df.select(
        F.col("_metadata.file_name"), F.col("value").alias("file_text")
    )


def load_records(spark: SparkSession, path: str) -> DataFrame:
    """Load a file, or a glob such as ``exports/*.csv``, inferring the format from its suffix."""
    readers = {"json": json_records, "csv": csv_records}
    suffix = path.rpartition(".")[2].lower()
    if suffix not in readers:
        raise ValueError(f"{path}: {UNSUPPORTED_SUFFIX}; expected .json or .csv.")
    return readers[suffix](read_files(spark, path))


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse and materialize the ``.json`` files for reuse by :func:`json_records` and :func:`find_rejected_files`.

    The file text is replaced by an elements column, which is null unless the file is ``.json`` with a valid array.
    """
    json_text = F.when(_has_suffix("json"), F.col("file_text"))
    observation = Observation()
    parsed_array = variants.parse_json(files.sparkSession, json_text).try_cast(
        "array<variant>"
    )
    parsed_df = materialize(
        files.withColumn(
            _ELEMENTS_COLUMN,
            F.when(F.octet_length(json_text) <= _MAX_BYTES_PARSED_WHOLE, parsed_array),
        )
        .withColumn(
            "file_text",
            F.when(
                F.col(_ELEMENTS_COLUMN).isNull()
                & outsize_json.may_exceed_parser_limits(json_text),
                json_text,
            ),
        )
        .observe(observation, F.count("file_text").alias("n_refused"))
    )
    if not observation.get.get("n_refused"):
        return parsed_df.drop("file_text")
    raw_elements = outsize_json.apply_json_udf(
        _split_json_array, ArrayType(StringType()), F.col("file_text")
    )
    oversized_df = (
        parsed_df.filter(F.col("file_text").isNotNull())
        .withColumn(_ELEMENTS_COLUMN, raw_elements)
        .drop("file_text")
    )
    reparsed_df = oversized_df.withColumn(
        _ELEMENTS_COLUMN,
        F.transform(_ELEMENTS_COLUMN, lambda element: F.try_parse_json(element)),
    )
    return (
        parsed_df.filter(F.col("file_text").isNull())
        .drop("file_text")
        .union(materialize(reparsed_df))
    )


def json_records(
    files: DataFrame,
    hints: Mapping[str, DataType] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per array element in the ``.json`` files, inferring the schema from all elements.

    A field with mixed types becomes a VARIANT. ``hints`` override the inferred types at dotted paths, where
    mismatched values become null. ``columns`` restricts inference and output to the given keys, so other keys add no
    cost regardless of their number. Files that are not arrays containing only objects produce no rows.
    """
    parsed_df = files if _ELEMENTS_COLUMN in files.columns else parse_json_files(files)
    objects = F.when(_all_objects(F.col(_ELEMENTS_COLUMN)), F.col(_ELEMENTS_COLUMN))
    records_df = parsed_df.select(
        F.explode(objects).alias(RECORD_COLUMN), *_passthrough_columns(files)
    )
    inference_col = F.col(RECORD_COLUMN)
    if columns is not None:
        inference_col = F.to_variant_object(
            F.map_filter(
                variants.variant_to_map(inference_col),
                lambda key, _: key.isin(*columns),
            )
        )
    schema = variants.infer_column_type(
        records_df.agg(F.schema_of_variant_agg(inference_col)).first()[0]
    )
    for path, data_type in (hints or {}).items():
        schema = _apply_schema_hint(schema, parse_path(path), data_type)
    typed_df = records_df.withColumn(
        RECORD_COLUMN,
        F.expr(conform_json.conform_sql(RECORD_COLUMN, _as_struct(schema))),
    )
    return typed_df.select(f"{RECORD_COLUMN}.*", "*").drop(typed_df[RECORD_COLUMN])


def csv_records(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per record in the ``.csv`` files, resolving columns against each file's own header.

    Values are untrimmed strings. Columns missing from a header or a short record are null; extra fields and empty
    lines are dropped. If ``columns`` is omitted, an initial Spark job collects the column names from all headers.
    """
    csv_files_df = files.filter(_has_suffix("csv"))
    header = _split_csv_fields(F.regexp_substr("file_text", F.lit(_CSV_RECORD_PATTERN)))
    if columns is None:
        header_fields_df = (
            csv_files_df.select(F.posexplode(header).alias("position", "name"))
            .groupBy("name")
            .min("position")
        )
        header_fields = collect_fields(
            header_fields_df,
            "Name the columns to read, and check that every file has a header.",
        )
        columns = [
            name for name, _ in sorted(header_fields, key=lambda row: (row[1], row[0]))
        ]

    # Positions are 1-based, with 0 for a missing column. Duplicate names resolve to the last occurrence.
    last_positions = F.transform(
        F.lit(list(columns)).cast("array<string>"),
        lambda name: F.pmod(
            -F.array_position(F.reverse("_header"), name), F.array_size("_header") + 1
        ),
    )
    lines = F.posexplode(
        F.regexp_extract_all("file_text", F.lit(_CSV_RECORD_PATTERN), 0)
    ).alias("_line_no", "_line")
    values = (
        F.get("_fields", F.col("_positions")[index].cast("int") - 1)
        for index in range(len(columns))
    )
    return (
        csv_files_df.withColumn("_header", header)
        .withColumn("_positions", last_positions)
        .select(*_passthrough_columns(files), "_positions", lines)
        .filter(F.col("_line_no") > 0)
        .withColumn("_fields", _split_csv_fields(F.col("_line")))
        .select(
            *(value.alias(name) for name, value in zip(columns, values, strict=True)),
            *_passthrough_columns(files),
        )
    )


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that neither reader can load, with the rejection reason in ``problem``."""
    rejection_reason = (
        F.when(
            F.exists(_ELEMENTS_COLUMN, lambda element: element.isNull()),
            RECORD_TOO_LARGE,
        )
        .when(
            _has_suffix("json") & ~_all_objects(F.col(_ELEMENTS_COLUMN)),
            NOT_A_JSON_ARRAY,
        )
        .when(~_has_suffix("json") & ~_has_suffix("csv"), UNSUPPORTED_SUFFIX)
    )
    parsed_df = files if _ELEMENTS_COLUMN in files.columns else parse_json_files(files)
    return (
        parsed_df.withColumn("problem", rejection_reason)
        .filter(F.col("problem").isNotNull())
        .drop(_ELEMENTS_COLUMN)
    )


def find_unsupported_files(files: DataFrame) -> DataFrame:
    """Return the subset of :func:`find_rejected_files` with an unsupported suffix, without reading file contents."""
    unsupported_df = files.filter(~_has_suffix("json") & ~_has_suffix("csv"))
    return unsupported_df.drop("file_text").withColumn(
        "problem", F.lit(UNSUPPORTED_SUFFIX)
    )


def _has_suffix(suffix: str) -> Column:
    return F.col("file_name").rlike(rf"(?i)\.{suffix}\z")


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [
        identifier(name)
        for name in files.columns
        if name not in ("file_name", "file_text", _ELEMENTS_COLUMN)
    ]


def _split_json_array(text: str) -> list[str]:
    return list(outsize_json.iter_reduced_elements(text))


def _all_objects(elements: Column) -> Column:
    return F.forall(elements, variants.is_object).eqNullSafe(True)


def _as_struct(data_type: DataType | None) -> StructType:
    return data_type if isinstance(data_type, StructType) else StructType()


def _apply_schema_hint(
    inferred_type: DataType | None, path: Path, hint_type: DataType
) -> DataType:
    if not path:
        return hint_type
    fields = {field.name: field.dataType for field in _as_struct(inferred_type)}
    fields[path[0]] = _apply_schema_hint(fields.get(path[0]), path[1:], hint_type)
    return StructType(
        [StructField(name, field_type) for name, field_type in fields.items()]
    )


def _split_csv_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unquoted).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
        ),
        unquote,
    )

"""Property-based test that ``conform`` never drops, adds or moves values for random schema and contract pairs."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from eventgate.functions.paths import format_field_name
from eventgate.operators.conform import RESCUE_COLUMN, conform

# None of the strings is valid JSON, so rescued strings can be distinguished from numbers and booleans.
VALUES_BY_TYPE = {
    StringType(): ["", "text", 'é "\n'],
    BooleanType(): [False, True],
    IntegerType(): [0, -7],
    LongType(): [0, 2**40],
    FloatType(): [0.0, 0.5],
    DoubleType(): [0.1, 2.0],
}


def struct_pair(fields):
    """Build a (source, contract) pair of struct types, where a field may be omitted from either side."""
    return tuple(
        StructType(
            [
                StructField(name, types[side])
                for name, (types, omitted_side) in fields.items()
                if omitted_side != side
            ]
        )
        for side in (0, 1)
    )


def struct_pairs(inner):
    field_specs = st.tuples(inner, st.sampled_from([None, None, None, 0, 1]))
    field_names = st.sampled_from(["a", "b.c", "element", "path", "misfits"])
    return st.dictionaries(field_names, field_specs, min_size=2).map(struct_pair)


def nested_pairs(inner):
    array_pairs = inner.map(lambda pair: tuple(map(ArrayType, pair)))
    mismatched_pairs = st.builds(lambda left, right: (left[0], right[1]), inner, inner)
    return array_pairs | struct_pairs(inner) | mismatched_pairs


SCALAR_TYPES = st.sampled_from(list(VALUES_BY_TYPE))
SCHEMA_PAIRS = struct_pairs(
    st.recursive(st.tuples(SCALAR_TYPES, SCALAR_TYPES), nested_pairs, max_leaves=10)
)


def random_value(rng, data_type):
    if rng.random() < 0.15:
        return None
    if isinstance(data_type, StructType):
        return {field.name: random_value(rng, field.dataType) for field in data_type}
    if isinstance(data_type, ArrayType):
        return [
            random_value(rng, data_type.elementType) for _ in range(rng.randrange(3))
        ]
    return rng.choice(VALUES_BY_TYPE[data_type])


def flatten_scalars(value, path=""):
    """Map the path of each non-null scalar to its value and Python type."""
    if isinstance(value, dict):
        children = {
            f"{path}.{format_field_name(name)}": field_value
            for name, field_value in value.items()
        }
    elif isinstance(value, list):
        children = {f"{path}[{index}]": element for index, element in enumerate(value)}
    else:
        return {} if value is None else {path: (value, type(value))}
    return {
        leaf_path: leaf
        for child_path, child in children.items()
        for leaf_path, leaf in flatten_scalars(child, child_path).items()
    }


def parse_rescued_value(text):
    return text if text in VALUES_BY_TYPE[StringType()] else json.loads(text)


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(SCHEMA_PAIRS)
def test_conformed_and_rescued_values_reconstruct_input(spark, schema_pair):
    (source_schema, contract), rng = schema_pair, random.Random(4)
    input_rows = [
        {field.name: random_value(rng, field.dataType) for field in source_schema}
        for _ in range(12)
    ]
    conformed_df = conform(spark.createDataFrame(input_rows, source_schema), contract)
    assert (
        conformed_df.drop(RESCUE_COLUMN).schema.simpleString()
        == contract.simpleString()
    )
    for input_row, output_row in zip(input_rows, conformed_df.collect(), strict=True):
        conformed = output_row.asDict(recursive=True)
        rescued = json.loads(conformed.pop(RESCUE_COLUMN) or "{}")
        parts = [
            flatten_scalars(conformed),
            *(
                flatten_scalars(parse_rescued_value(text), f".{path}")
                for path, text in rescued.items()
            ),
        ]
        assert sorted(entry for part in parts for entry in part.items()) == sorted(
            flatten_scalars(input_row).items()
        )

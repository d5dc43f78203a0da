"""Quoting helpers for Spark SQL identifiers, string literals and types."""

from __future__ import annotations

import re

from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def identifier(*parts: str) -> str:
    """Quote a simple or multipart identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    """Quote a string literal. ``$`` is also escaped, because Spark expands ``${name}`` even inside quotes."""
    escaped = re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text)
    return f"'{escaped}'"


def type_ddl(data_type: DataType) -> str:
    """Format a type as DDL, quoting field names and omitting nullability."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{identifier(field.name)}: {type_ddl(field.dataType)}"
            for field in data_type
        )
        return f"struct<{fields}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_ddl(data_type.keyType)}, {type_ddl(data_type.valueType)}>"
    return data_type.simpleString()

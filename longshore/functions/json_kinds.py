"""JSON value classification and common type inference."""

from __future__ import annotations

import enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from longshore.functions import json_nodes


class JsonKind(enum.IntFlag):
    """The type flag of a JSON value. Flags for values at the same path combine by bitwise OR."""

    BIGINT = enum.auto()
    DECIMAL = enum.auto()
    BEYOND_DECIMAL = enum.auto()
    DOUBLE = enum.auto()
    BOOLEAN = enum.auto()
    STRUCT = enum.auto()
    ARRAY = enum.auto()
    STRING = enum.auto()


_INTEGER_KINDS = JsonKind.BIGINT | JsonKind.DECIMAL | JsonKind.BEYOND_DECIMAL
NUMERIC_KINDS = _INTEGER_KINDS | JsonKind.DOUBLE

# A path gets the first type that covers all of its values, falling back to string.
_KINDS_BY_TYPE = {
    "bigint": JsonKind.BIGINT,
    "decimal": _INTEGER_KINDS,
    "double": NUMERIC_KINDS,
    "boolean": JsonKind.BOOLEAN,
    "struct": JsonKind.STRUCT,
    "array": JsonKind.ARRAY,
}


def infer_kind(node: Column) -> Column:
    """Return the ``JsonKind`` of a node, or 0 for null."""
    return (
        F.when(node.isNull(), 0)
        .when(json_nodes.is_string(node), JsonKind.STRING.value)
        .when(json_nodes.is_object(node), JsonKind.STRUCT.value)
        .when(json_nodes.is_array(node), JsonKind.ARRAY.value)
        .when(json_nodes.is_boolean(node), JsonKind.BOOLEAN.value)
        .when(~json_nodes.is_integer(node), JsonKind.DOUBLE.value)
        .when(json_nodes.as_number(node, "bigint").isNotNull(), JsonKind.BIGINT.value)
        .when(
            json_nodes.as_number(node, "decimal(38,0)").isNotNull(),
            JsonKind.DECIMAL.value,
        )
        .otherwise(JsonKind.BEYOND_DECIMAL.value)
    )


def infer_common_type(kinds: Column) -> Column:
    """Return the name of the common type for a ``JsonKind`` bitmask."""
    data_type = F.when(kinds == 0, "string")
    for name, mask in _KINDS_BY_TYPE.items():
        data_type = data_type.when(kinds.bitwiseOR(mask.value) == mask.value, name)
    return data_type.otherwise("string")

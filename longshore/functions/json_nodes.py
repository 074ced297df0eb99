"""Strict JSON parsing with Spark's built-in parser.

On its own, ``from_json`` ignores trailing content after the first value and cannot distinguish
``"5"`` from ``5`` once a member is read as a string. Two preprocessing steps fix this:

* The message is wrapped in an array with a trailing sentinel, under a random key that no message
  can predict. The sentinel is the second of two elements only after exactly one well-formed value.
* When members are read as strings, every string is prefixed with a space, and every number becomes
  a string prefixed with ``#``. Such a member, called a *node* here, encodes its JSON type in its
  first character, and numbers never lose precision by being converted to double.

A node is null for JSON null and for a missing key. Keys are case-sensitive, and duplicate keys
resolve to the last value.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from longshore.functions.evaluation import let
from longshore.functions.value_parsing import is_full_match

_STRING_MARKER = " "
_NUMBER_MARKER = "#"
_SENTINEL_KEY = uuid.uuid4().hex[:16]
_SENTINEL_ELEMENT = f'{{"{_SENTINEL_KEY}":""}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_NODE_MAP_TYPE = MapType(StringType(), StringType())

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"[^"]*+")*+)({_NUMBER_PATTERN})(?!\s*+:)'
_MARKED_VALUE_PATTERN = (
    rf'(?s)("){_STRING_MARKER}((?:[^"\\]+|\\.)*+")|"{_NUMBER_MARKER}([^"]*+)"'
)
# Digits that don't affect type inference: a fractional part, or an integer sure to fit in 64 bits.
_SAFE_DIGITS_PATTERN = r"(?<=\.)|(?:0|[1-8]\d{0,18}|9\d{0,17})(?!\d)"
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]+|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}'
)
_NEXT_SAFE_DIGITS_PATTERN = (
    rf'\G((?:[^"\d]+|{_STRING_PATTERN}|(?!{_SAFE_DIGITS_PATTERN})\d+)*+)\d+'
)


def parse_typed(message: Column, members: StructType) -> Column:
    """Parse a message into a typed struct to read with ``member``, or null on any error.

    This is the fast path for valid messages; use ``parse_object`` to diagnose invalid ones.
    The struct has one extra trailing string field, which is null.
    """
    element_type = StructType([*members]).add(_SENTINEL_KEY, "string")
    value = _parse_with_sentinel(
        message, element_type, lambda last: last[_SENTINEL_KEY].isNotNull()
    )
    return value.cast(
        build_positional_schema([field.dataType for field in element_type])
    )


def parse_object(message: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys into nodes for ``member``, or null if not a single JSON object."""
    return parse_typed(_add_markers(message), _build_members_schema(keys))


def parse_entries(message: Column) -> Column:
    """Parse a message into ``(key, node)`` pairs, or null if it is not a single JSON object."""
    return _extract_entries(_parse_map(_add_markers(message)))


def parse_keys(message: Column) -> Column:
    """Return the distinct keys in code point order, or null if not a single JSON object."""
    return F.sort_array(F.array_distinct(F.map_keys(_parse_map(message))))


def outline(message: Column) -> Column:
    """Normalize a message by emptying its string values and zeroing its numbers.

    Keys, nesting, types and syntax errors are preserved. A topic has few distinct outlines whatever
    its message count, so grouping by outline leaves little to parse for schema inference.
    """
    without_text = F.regexp_replace(message, _NEXT_STRING_VALUE_PATTERN, '$1""')
    return F.regexp_replace(without_text, _NEXT_SAFE_DIGITS_PATTERN, r"$1\0")


def non_object_reason(message: Column) -> Column:
    """Classify a non-object message as ``empty``, ``malformed`` or ``not_object``."""
    value = _parse_with_sentinel(
        message, StringType(), lambda last: last == _SENTINEL_ELEMENT
    )
    return (
        F.when(message.isNull() | is_full_match(message, r"[ \t\n\r]*"), "empty")
        .when(
            value.isNotNull() | is_full_match(message, r"[ \t\n\r]*null[ \t\n\r]*"),
            "not_object",
        )
        .otherwise("malformed")
    )


def build_positional_schema(types: Sequence[DataType]) -> StructType:
    """Build a schema with positional names, as JSON keys are case-sensitive and Spark's are not."""
    return StructType(
        [StructField(f"_{i}", dtype) for i, dtype in enumerate(types)]
    ).toNullable()


def member(members: Column, index: int) -> Column:
    """Get a member by index from ``parse_typed``, ``parse_object`` or ``object_members`` output."""
    return members.getField(f"_{index}")


def object_members(node: Column, keys: Sequence[str]) -> Column:
    """Extract the given keys of a node for ``member``, or null if it is not an object."""
    members = F.from_json(
        F.when(is_object(node), node), _build_members_schema(keys), _STRICT_JSON_OPTIONS
    )
    return members.cast(build_positional_schema([StringType()] * len(keys)))


def object_entries(node: Column) -> Column:
    """Return a node's members as ``(key, node)`` pairs, or null if it is not an object."""
    return _extract_entries(F.from_json(F.when(is_object(node), node), _NODE_MAP_TYPE))


def array_elements(node: Column) -> Column:
    """Return a node's elements as nodes, or null if it is not an array."""
    return F.from_json(F.when(is_array(node), node), ArrayType(StringType()))


def is_string(node: Column) -> Column:
    """Return whether the node is a JSON string."""
    return node.startswith(_STRING_MARKER)


def is_object(node: Column) -> Column:
    """Return whether the node is a JSON object."""
    return node.startswith("{")


def is_array(node: Column) -> Column:
    """Return whether the node is a JSON array."""
    return node.startswith("[")


def is_boolean(node: Column) -> Column:
    """Return whether the node is ``true`` or ``false``."""
    return node.isin("true", "false")


def is_number(node: Column) -> Column:
    """Return whether the node is a JSON number. A quoted number is a string."""
    return node.startswith(_NUMBER_MARKER)


def is_integer(node: Column) -> Column:
    """Return whether the node is a number without a fractional part or exponent."""
    return (
        is_number(node)
        & ~node.contains(".")
        & ~node.contains("e")
        & ~node.contains("E")
    )


def as_number(node: Column, data_type: DataType | str) -> Column:
    """Cast the node's original numeric literal to ``data_type``. Non-numeric nodes yield null."""
    return F.when(is_number(node), _strip_marker(node).try_cast(data_type))


def decimal_places(node: Column) -> Column:
    """Return the minimum scale needed to represent a number exactly, or 0 for zero."""
    digits = F.replace(F.regexp_extract(node, r"[\d.]+", 0), F.lit("."))
    trimmed = F.rtrim(digits, F.lit("0"))
    exponent = F.coalesce(
        F.regexp_extract(node, "[eE](.+)", 1).try_cast("double"), F.lit(0)
    )
    scale = F.length(F.regexp_extract(node, r"\.(\d+)", 1)) - exponent
    return F.when(
        trimmed != "", scale - F.length(digits) + F.length(trimmed)
    ).otherwise(0)


def as_text(node: Column) -> Column:
    """Return a string's value, or any other node as compact JSON with numeric literals intact."""
    return (
        F.when(is_string(node) | is_number(node), _strip_marker(node))
        .when(is_boolean(node), node)
        .otherwise(F.regexp_replace(node, _MARKED_VALUE_PATTERN, "$1$2$3"))
    )


def entries_to_json(entries: Column) -> Column:
    """Serialize ``(key, node)`` pairs to a compact JSON object, preserving numeric literals."""

    def quote_string(text: Column) -> Column:
        return F.btrim(F.to_json(F.array(text)), F.lit("[]"))

    def format_entry(entry: Column) -> Column:
        node = entry["node"]
        value = F.when(is_string(node), quote_string(_strip_marker(node))).otherwise(
            as_text(node)
        )
        return F.concat(
            quote_string(entry["key"]), F.lit(":"), F.coalesce(value, F.lit("null"))
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(entries, format_entry), ","), F.lit("}")
    )


def may_be_reserialized(text: Column) -> Column:
    """Return whether a string from ``parse_typed`` may have been reserialized by the parser."""
    return text.rlike(r'^(?:[\[{"]|-?\d++\.|0$)')


def _add_markers(message: Column) -> Column:
    """Prefix strings and numbers with their type markers.

    Escaped backslashes and quotes become Unicode escapes first, so every remaining quote opens or
    closes a string.
    """
    for old, new in (
        ("\\\\", "\\u005c"),
        ('\\"', "\\u0022"),
        ('"', '"' + _STRING_MARKER),
    ):
        message = F.replace(message, F.lit(old), F.lit(new))
    return F.regexp_replace(message, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def _parse_with_sentinel(
    message: Column, element_type: DataType, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse a message, returning null on error or if it does not hold exactly one value."""
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), message, F.lit(f",{_SENTINEL_ELEMENT}]}}")
    )
    envelope = (
        StructType().add(_SENTINEL_KEY, ArrayType(element_type)).add("error", "string")
    )

    def extract_value(parsed: Column) -> Column:
        values = parsed[_SENTINEL_KEY]
        is_valid = (
            parsed["error"].isNull()
            & (F.size(values) == 2)
            & is_sentinel(F.get(values, 1))
        )
        return F.when(is_valid, F.get(values, 0))

    return let(F.from_json(wrapped, envelope, _STRICT_JSON_OPTIONS), extract_value)


def _parse_map(message: Column) -> Column:
    return _parse_with_sentinel(
        message, _NODE_MAP_TYPE, lambda last: F.map_contains_key(last, _SENTINEL_KEY)
    )


def _build_members_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(_STRING_MARKER + key, StringType()) for key in keys])


def _extract_entries(parsed: Column) -> Column:
    return F.transform(
        let(parsed, _deduplicate_keys),
        lambda entry: F.struct(
            _strip_marker(entry["key"]).alias("key"), entry["value"].alias("node")
        ),
    )


def _deduplicate_keys(members: Column) -> Column:
    """Keep the last entry for each key, since the parser retains duplicate map keys."""
    keys = F.map_keys(members)
    entries = F.map_entries(members)

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last)).otherwise(entries)


def _strip_marker(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))

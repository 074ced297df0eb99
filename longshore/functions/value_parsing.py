"""Parse strings into typed values, much more strictly than ``cast``.

A cast accepts ``' 12 '`` as a number, ``'2025'`` as a date and ``'yes'`` as true. Such coercion
hides corrupt input during a load, so each string must first match a pattern for its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from longshore.functions.evaluation import let
from longshore.functions.value_text import (
    JSON_OPTIONS,
    TEXT_TYPES,
    require_text_serializable,
    with_string_keys,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_EXTENDED_DATE_PATTERN = r"[+-]?\d{4,7}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_TZ_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::\d{2}){0,2})"
_FLOAT_PATTERN = r"[+-]?(?:\d+(?:\.\d+)?(?:[Ee][+-]?\d+)?|Infinity)|NaN"
_BOOLEAN_PATTERN = r"(?i:true|t|1|false|f|0)"
_QUOTED_STRING_PATTERN = r'"(?:[^"\\]+|\\.)*+"'


def parse_value(
    text: Column, data_type: DataType, *, lenient: bool = False, any_year: bool = False
) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid.

    By default a decimal must match its type's scale exactly. ``lenient`` is for text from external
    systems: it trims spaces, allows a plus sign and rounds extra decimals half away from zero.
    ``any_year`` also accepts years outside 1 to 9999, in Spark's output format.
    """
    require_text_serializable(data_type)
    if isinstance(data_type, TEXT_TYPES):
        return text
    if isinstance(data_type, NullType):
        return F.lit(None)
    if lenient:
        text = F.trim(text)
    if isinstance(data_type, BinaryType):
        return F.when(
            is_full_match(text, r"\\x(?:\p{XDigit}{2})*+"),
            F.unhex(F.substr(text, F.lit(3))),
        )
    if isinstance(data_type, ArrayType):
        return _parse_array(text, data_type, any_year)
    if isinstance(data_type, (MapType, StructType)):
        return _parse_object(text, data_type)
    pattern = scalar_pattern(data_type, lenient, any_year)
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def parse_utc_second(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as ``timestamp_ntz``, returning null if it is invalid."""
    wall_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return F.when(
        is_full_match(text, _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}Z"), wall_time
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. A ``$`` anchor would allow a trailing newline."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def scalar_pattern(
    data_type: DataType, lenient: bool = False, any_year: bool = False
) -> str:
    """Return the validation regex for a numeric, boolean, date or timestamp type."""
    if isinstance(data_type, IntegralType):
        return r"[+-]?\d+" if lenient else r"-?\d+"
    if isinstance(data_type, DecimalType):
        if lenient:
            return r"[+-]?\d+(?:\.\d+)?"
        integer_part = rf"-?\d{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        return integer_part + (rf"\.\d{{{data_type.scale}}}" if data_type.scale else "")
    date_pattern = _EXTENDED_DATE_PATTERN if any_year else _DATE_PATTERN
    return {
        BooleanType(): _BOOLEAN_PATTERN,
        FloatType(): _FLOAT_PATTERN,
        DoubleType(): _FLOAT_PATTERN,
        DateType(): date_pattern,
        TimestampNTZType(): date_pattern + _TIME_PATTERN,
        TimestampType(): date_pattern + _TIME_PATTERN + _TZ_OFFSET_PATTERN,
    }[data_type]


def _element_pattern(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"NULL|{_array_pattern(data_type)}"
    return _QUOTED_STRING_PATTERN + r'|[^,{}"]+'


def _array_pattern(data_type: ArrayType) -> str:
    return (
        r"\{(?:(?:"
        + _element_pattern(data_type.elementType)
        + r")(?:,(?!\})|(?=\})))*+\}"
    )


def _parse_array(text: Column, data_type: ArrayType, any_year: bool) -> Column:
    def parse_element(token: Column) -> Column:
        unquoted = F.regexp_replace(_strip_delimiters(token), r"(?s)\\(.)", "$1")
        element = F.when(token.startswith('"'), unquoted).when(token != "NULL", token)
        return parse_value(element, data_type.elementType, any_year=any_year)

    def parse_elements(tokens: Column) -> Column:
        expected_count = F.size(F.array_remove(tokens, "NULL"))
        return let(
            F.transform(tokens, parse_element),
            lambda elements: F.when(
                F.size(F.array_compact(elements)) == expected_count, elements
            ),
        )

    pattern = "(?s)" + _element_pattern(data_type.elementType)
    tokens = F.regexp_extract_all(_strip_delimiters(text), F.lit(pattern), 0)
    return F.when(
        is_full_match(text, _array_pattern(data_type)), let(tokens, parse_elements)
    )


def _parse_object(text: Column, data_type: DataType) -> Column:
    """Parse JSON inside an envelope, because only a struct can report a partial failure."""
    envelope = (
        StructType().add("value", with_string_keys(data_type)).add("error", "string")
    )
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    value = let(
        F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), envelope, options),
        lambda parsed: F.when(parsed["error"].isNull(), parsed["value"]),
    )
    target_type = data_type.toNullable()
    return (
        value if target_type == envelope["value"].dataType else value.cast(target_type)
    )


def _strip_delimiters(text: Column) -> Column:
    return F.substr(text, F.lit(2), F.length(text) - 2)

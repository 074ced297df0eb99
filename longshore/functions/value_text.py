"""Lossless serialization of typed values to the text format of a PostgreSQL-style warehouse.

``value_parsing`` is the inverse. Neither module handles COPY line escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from longshore.functions.wall_time import to_utc_wall_time

TEXT_TYPES = (StringType, CharType, VarcharType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)

# Types that never need quoting or escaping in a COPY line or an array literal.
PLAIN_TYPES = (BooleanType, NumericType, DateType, NullType)

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as text, preserving nulls. Raises ``TypeError`` for unsupported types."""
    require_text_serializable(data_type)
    if isinstance(data_type, TEXT_TYPES):
        return value.cast("string")
    if isinstance(data_type, (FloatType, DoubleType)):
        return _format_float(value)
    if isinstance(data_type, PLAIN_TYPES):
        # Unlike a non-ANSI cast, this never uses scientific notation for small decimals.
        return value.try_cast("string")
    if isinstance(data_type, TimestampNTZType):
        return _format_wall_time(value)
    if isinstance(data_type, TimestampType):
        return F.concat(_format_wall_time(to_utc_wall_time(value)), F.lit("+00:00"))
    if isinstance(data_type, BinaryType):
        return F.concat(F.lit("\\x"), F.hex(value))
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value, lambda item: _format_array_element(item, data_type.elementType)
        )
        return F.concat(F.lit("{"), F.array_join(elements, ",", "NULL"), F.lit("}"))
    return F.to_json(value.cast(with_string_keys(data_type)), JSON_OPTIONS)


def require_text_serializable(data_type: DataType) -> None:
    """Raise ``TypeError`` for unsupported types, such as intervals and UDTs, at any depth."""
    if isinstance(data_type, ArrayType):
        require_text_serializable(data_type.elementType)
    elif isinstance(data_type, MapType):
        if isinstance(data_type.keyType, (BinaryType, ArrayType, StructType)):
            raise TypeError(
                f"the keys of {data_type.simpleString()} cannot be JSON keys"
            )
        require_text_serializable(data_type.keyType)
        require_text_serializable(data_type.valueType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            require_text_serializable(field.dataType)
    elif not isinstance(
        data_type, (*TEXT_TYPES, *PLAIN_TYPES, *TIMESTAMP_TYPES, BinaryType)
    ):
        raise TypeError(
            f"{data_type.simpleString()} has no COPY text form; cast it or supply a converter"
        )


def with_string_keys(data_type: DataType) -> DataType:
    """Return the type with all map keys changed to strings, as JSON requires."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_string_keys(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), with_string_keys(data_type.valueType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_string_keys(field.dataType))
                for field in data_type
            ]
        )
    return data_type


def _format_wall_time(value: Column) -> Column:
    text = value.cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def _format_float(value: Column) -> Column:
    """Format a float with the fewest digits that round-trip.

    Before Java 19, a cast prints extra digits, such as 1.9999999999999998E23 for 2.0E23. The
    Jackson library bundled with Spark has the same formatter as newer Java versions.
    """
    formatter = F.lit("com.fasterxml.jackson.core.io.NumberOutput"), F.lit("toString")
    return F.when(value.isNotNull(), F.java_method(*formatter, value, F.lit(True)))


def _format_array_element(element: Column, data_type: DataType) -> Column:
    text = format_value(element, data_type)
    if isinstance(data_type, (*PLAIN_TYPES, ArrayType)):
        return text
    for character in ("\\", '"'):
        text = F.replace(text, F.lit(character), F.lit("\\" + character))
    return F.concat(F.lit('"'), text, F.lit('"'))

"""Conform DataFrames to a target schema, matching columns by name, never by position."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructField, StructType

from longshore.errors import SchemaMismatchError
from longshore.functions.value_parsing import parse_value
from longshore.functions.value_text import TEXT_TYPES, format_value
from longshore.names import column
from longshore.operators.screening import ValidatedRows

FAILED_COLUMN = "failed_column"
ORIGINAL = "_original"

# The field metadata key under which Spark stores a column's default as SQL text.
DEFAULT_METADATA_KEY = "CURRENT_DEFAULT"


class _Conversion(NamedTuple):
    name: str
    value: Column
    failed: Column | None = None


def with_defaults(schema: StructType, **defaults: str) -> StructType:
    """Return the schema with column defaults, given as SQL such as ``"'basic'"`` or ``"0"``."""
    fields = {field.name: field for field in schema}
    for name, default in defaults.items():
        metadata = {**schema[name].metadata, DEFAULT_METADATA_KEY: default}
        fields[name] = StructField(name, schema[name].dataType, metadata=metadata)
    return StructType(list(fields.values()))


def conform(
    df: DataFrame, target: StructType, *, drop_unknown: bool = False
) -> DataFrame:
    """Return the target columns, ``failed_column``, and the source row as an ``_original`` struct.

    Missing columns are filled with their default or null, and strings are parsed into the target
    type. Invalid or lossy conversions, such as 1.9 to an integer, produce null, and
    ``failed_column`` names the first such column in the row. Source columns that are not in the
    target raise ``SchemaMismatchError`` unless ``drop_unknown`` is set.
    """
    conversions = _build_conversions(df.schema, target, drop_unknown)
    failures = [
        F.when(conv.failed, conv.name)
        for conv in conversions
        if conv.failed is not None
    ]
    return df.select(
        *(conv.value.alias(conv.name) for conv in conversions),
        F.coalesce(*failures, F.lit(None).cast("string")).alias(FAILED_COLUMN),
        F.struct("*").alias(ORIGINAL),
    )


def conform_and_validate(
    df: DataFrame, target: StructType, *, drop_unknown: bool = False
) -> ValidatedRows:
    """Conform rows, rejecting invalid ones unchanged with the failing column as the reason."""
    conformed_df = conform(df, target, drop_unknown=drop_unknown)
    load_columns = list(map(column, target.names))
    return ValidatedRows.of(
        conformed_df, F.col(FAILED_COLUMN), load_columns, [f"{ORIGINAL}.*"]
    )


def conform_strictly(
    df: DataFrame, target: StructType, *, drop_unknown: bool = False
) -> DataFrame:
    """Return only the target columns. Unlike ``conform``, fail the job on an invalid value."""
    if df.columns == target.names and df.schema.simpleString() == target.simpleString():
        return df

    def convert_or_raise(conv: _Conversion) -> Column:
        if conv.failed is None:
            return conv.value
        failure = F.raise_error(
            F.lit(f"a value does not fit the target column {conv.name}")
        )
        return F.when(conv.failed, failure).otherwise(conv.value)

    conversions = _build_conversions(df.schema, target, drop_unknown)
    return df.select(*(convert_or_raise(conv).alias(conv.name) for conv in conversions))


def _build_conversions(
    source: StructType, target: StructType, drop_unknown: bool
) -> list[_Conversion]:
    unknown_columns = [name for name in source.names if name not in target.names]
    if unknown_columns and not drop_unknown:
        raise SchemaMismatchError(
            f"the target lacks the columns {', '.join(unknown_columns)}"
        )
    return [
        (
            _convert(source[field.name], field)
            if field.name in source.names
            else _default_conversion(field)
        )
        for field in target
    ]


def _default_conversion(field: StructField) -> _Conversion:
    default = field.metadata.get(DEFAULT_METADATA_KEY, "NULL")
    return _Conversion(field.name, F.expr(default).cast(field.dataType))


def _convert(source: StructField, target: StructField) -> _Conversion:
    source_col = column(source.name)
    target_type = target.dataType
    if source.dataType.simpleString() == target_type.simpleString():
        return _Conversion(target.name, source_col)
    if isinstance(target_type, TEXT_TYPES):
        return _Conversion(target.name, format_value(source_col, source.dataType))
    if isinstance(source.dataType, TEXT_TYPES):
        value = parse_value(source_col, target_type, lenient=True)
    else:
        cast_col = (
            source_col.try_cast(target_type)
            if isinstance(target_type, AtomicType)
            else _convert_nested(source, target)
        )
        value = F.when(
            _is_lossless_cast(source_col, cast_col, source.dataType), cast_col
        )
    return _Conversion(target.name, value, source_col.isNotNull() & value.isNull())


def _is_lossless_cast(
    source_col: Column, cast_col: Column, source_type: DataType
) -> Column:
    """Check whether a cast round-trips. Spark cannot compare maps, so they are compared as JSON."""
    if "void" in source_type.simpleString():
        return F.lit(True)
    round_trip = cast_col.try_cast(source_type.simpleString())
    has_map = "map<" in source_type.simpleString()
    return (
        F.to_json(round_trip) == F.to_json(source_col)
        if has_map
        else round_trip == source_col
    )


def _convert_nested(source: StructField, target: StructField) -> Column:
    """Cast a nested column. Reject structs, because Spark casts their fields by position."""
    source_type = source.dataType.simpleString()
    target_type = target.dataType.simpleString()
    if "struct<" in source_type:
        raise SchemaMismatchError(
            f"{source.name} is {source_type}, but the target has {target_type}"
        )
    return column(source.name).cast(target.dataType)

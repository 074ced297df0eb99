"""Encode rows as COPY text lines and decode them, using projections that need no shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructField, StructType, TimestampType

from longshore.errors import SchemaMismatchError
from longshore.functions import copy_text
from longshore.functions.copy_text import LOAD_DIALECT, Dialect
from longshore.functions.evaluation import let, isolate_codegen
from longshore.functions.value_parsing import is_full_match, parse_value, scalar_pattern
from longshore.functions.value_text import (
    PLAIN_TYPES,
    TEXT_TYPES,
    TIMESTAMP_TYPES,
    format_value,
)
from longshore.names import column, string_literal
from longshore.operators.screening import ValidatedRows

LINE = "line"
STATUS = "_status"
OK = "ok"

Converters = Mapping[str, Callable[[Column], Column]]

_PARSE_ERROR = "_fault"
_FIELDS = "_fields"
_WELL_FORMED = "_well_formed"
_DECODE_ERROR_PREFIX = "unreadable COPY line: "
_NEVER_ESCAPED = (*PLAIN_TYPES, *TIMESTAMP_TYPES)
_SCALARS = tuple(type_cls for type_cls in _NEVER_ESCAPED if type_cls is not NullType)

# Java's regex engine recurses for each field, so wider lines are validated field by field.
_MAX_PATTERN_FIELDS = 100


def copy_line(schema: StructType, converters: Converters | None = None) -> Column:
    """Encode the schema's columns as a COPY line, in schema order and without a line terminator.

    A converter overrides a column's default formatting. It applies only to non-null values, and
    its result is escaped like any string. Types with no text representation raise ``TypeError``
    before any row is read.
    """
    converters = converters or {}
    if unknown_columns := sorted(set(converters) - set(schema.names)):
        raise SchemaMismatchError(
            f"converters for unknown columns: {', '.join(unknown_columns)}"
        )
    return copy_text.join_fields(
        _encode(field, converters.get(field.name)) for field in schema
    )


def encode_lines(
    df: DataFrame, converters: Converters | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns followed by each row encoded as a COPY ``line``."""
    return df.select(*map(column, keep), copy_line(df.schema, converters).alias(LINE))


def decode_lines(
    lines: DataFrame,
    schema: StructType,
    *,
    line_column: str = LINE,
    keep: Sequence[str | Column] = (),
    dialect: Dialect = LOAD_DIALECT,
) -> DataFrame:
    """Decode lines, returning the ``keep`` columns, ``_status`` and the schema's columns.

    Malformed lines do not fail the job. The status is the first match among ``bad_escape``,
    ``field_count``, ``bad_<column>`` and ``ok``. Unless it is ``ok``, all decoded columns are null.
    """
    return _parse_lines(lines, column(line_column), schema, dialect).select(
        *(column(item) if isinstance(item, str) else item for item in keep),
        F.coalesce(_PARSE_ERROR, F.lit(OK)).alias(STATUS),
        *_values_if_valid(schema),
    )


def validate_lines(
    lines: DataFrame,
    schema: StructType,
    line_column: str = LINE,
    keep: Sequence[str] = (),
    dialect: Dialect = LOAD_DIALECT,
) -> ValidatedRows:
    """Decode lines, rejecting malformed ones with their parse status as the reason."""
    line = column(line_column)
    keep_columns = list(map(column, keep))
    parsed_df = _parse_lines(lines, line, schema, dialect)
    load_columns = [*keep_columns, *_values_if_valid(schema)]
    return ValidatedRows.of(
        parsed_df, F.col(_PARSE_ERROR), load_columns, [*keep_columns, line]
    )


def decode_lines_strictly(
    lines: DataFrame,
    schema: StructType,
    dialect: Dialect = LOAD_DIALECT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode lines, failing the job when a malformed line's values are evaluated.

    Any year the encoder can write is accepted. A single regex validates the whole line, so the
    fields of a valid line only need a cast. Detailed checks run only to build the error message.
    """
    line = F.col(LINE)
    patterns = _field_patterns(schema, dialect, any_year=True)

    def decode_field(index: int, field: StructField) -> Column:
        error = f"{_DECODE_ERROR_PREFIX}bad_{field.name}"
        if patterns and _is_validated_by_pattern(field.dataType, dialect):
            value = _cast_field(index, field.dataType, dialect, error)
        else:
            text = F.get(_FIELDS, index)
            decoded = _decode(text, field.dataType, dialect, any_year=True)
            value = F.when(
                text != dialect.null_marker, F.coalesce(decoded, F.raise_error(error))
            )
        return (value if index else isolate_codegen(value)).alias(field.name)

    fields = copy_text.split_fields(line)
    parse_error = F.when(copy_text.has_bad_escape(line), "bad_escape")
    parse_error = parse_error.when(F.size(fields) != len(schema), "field_count")
    if patterns:
        invalid_field = F.get(
            F.lit(schema.names), copy_text.count_matching_fields(line, patterns)
        )
        parse_error = parse_error.otherwise(F.concat(F.lit("bad_"), invalid_field))
        parse_error = F.when(~_is_well_formed(line, patterns), parse_error)
    failure = F.raise_error(F.concat(F.lit(_DECODE_ERROR_PREFIX), _PARSE_ERROR))
    return (
        lines.withColumn(_PARSE_ERROR, parse_error)
        .withColumn(_FIELDS, F.when(F.isnull(_PARSE_ERROR), fields).otherwise(failure))
        .select(
            *map(column, keep),
            *(decode_field(*indexed_field) for indexed_field in enumerate(schema)),
        )
    )


def _cast_field(
    index: int, data_type: DataType, dialect: Dialect, error: str
) -> Column:
    """Cast a field in SQL, which takes one JVM call where the Column API would take dozens."""
    text = f"{_FIELDS}[{index}]"
    null_marker = string_literal(dialect.null_marker)
    type_name = (
        "timestamp_ltz" if data_type == TimestampType() else data_type.simpleString()
    )
    cast_sql = f"coalesce(try_cast({text} AS {type_name}), raise_error({string_literal(error)}))"
    return F.expr(f"if({text} != {null_marker}, {cast_sql}, NULL)")


def _parse_lines(
    lines: DataFrame, line: Column, schema: StructType, dialect: Dialect
) -> DataFrame:
    """Add a ``_value_<index>`` column per field, and ``_fault``, which is null for valid lines.

    Per-field patterns are only checked for lines that the full-line regex did not validate.
    """
    values = {"_field_count": isolate_codegen(F.size(_FIELDS))}
    parse_error = F.when(
        ~F.col(_WELL_FORMED) & copy_text.has_bad_escape(line), "bad_escape"
    )
    parse_error = parse_error.when(F.col("_field_count") != len(schema), "field_count")
    for index, field in enumerate(schema):
        name = f"_value_{index}"
        text = F.get(_FIELDS, index)
        has_value = text != dialect.null_marker
        value = _decode(text, field.dataType, dialect)
        if _is_validated_by_pattern(field.dataType, dialect):
            value = F.when(
                F.col(_WELL_FORMED), text.try_cast(field.dataType)
            ).otherwise(value)
        values[name] = F.when(has_value, value)
        parse_error = parse_error.when(F.isnull(name) & has_value, f"bad_{field.name}")
    patterns = _field_patterns(schema, dialect)
    well_formed = _is_well_formed(line, patterns) if patterns else F.lit(False)
    split_df = lines.withColumns(
        {_FIELDS: copy_text.split_fields(line), _WELL_FORMED: well_formed}
    )
    return split_df.withColumns(values).withColumn(_PARSE_ERROR, parse_error)


def _field_patterns(
    schema: StructType, dialect: Dialect, any_year: bool = False
) -> list[str]:
    """Return a regex per field, or an empty list if the schema is too wide for a full-line regex.

    The patterns are unambiguous, so malformed lines fail without catastrophic backtracking.
    """
    if len(schema) > _MAX_PATTERN_FIELDS:
        return []
    return [
        (
            f"(?:{scalar_pattern(field.dataType, any_year=any_year)}|{re.escape(dialect.null_marker)})"
            if _is_validated_by_pattern(field.dataType, dialect)
            else copy_text.VALID_FIELD_PATTERN
        )
        for field in schema
    ]


def _is_well_formed(line: Column, patterns: Sequence[str]) -> Column:
    """Check a line's escapes, field count, and number and datetime formats with a single regex."""
    return is_full_match(line, copy_text.DELIMITER.join(patterns))


def _is_validated_by_pattern(data_type: DataType, dialect: Dialect) -> bool:
    return isinstance(data_type, _SCALARS) and data_type.typeName() not in dialect.forms


def _values_if_valid(schema: StructType) -> list[Column]:
    is_valid = F.isnull(_PARSE_ERROR)
    return [
        F.when(is_valid, F.col(f"_value_{i}")).alias(name)
        for i, name in enumerate(schema.names)
    ]


def _encode(field: StructField, converter: Callable[[Column], Column] | None) -> Column:
    value = column(field.name)
    if converter:
        converted = converter(value).cast("string")
        return F.when(value.isNotNull(), let(converted, copy_text.escape_string))
    text = format_value(value, field.dataType)
    if isinstance(field.dataType, _NEVER_ESCAPED):
        return text
    if isinstance(field.dataType, TEXT_TYPES):
        return copy_text.escape_string(text)
    return copy_text.escape(text)


def _decode(
    text: Column, data_type: DataType, dialect: Dialect, any_year: bool = False
) -> Column:
    """Decode a field's text into ``data_type``, returning null if it cannot be parsed."""

    def parse(unescaped: Column) -> Column:
        value = parse_value(unescaped, data_type, any_year=any_year)
        pattern = dialect.forms.get(data_type.typeName())
        return F.when(is_full_match(unescaped, pattern), value) if pattern else value

    if isinstance(data_type, TEXT_TYPES):
        return copy_text.unescape(text, dialect)
    if isinstance(data_type, _NEVER_ESCAPED) and not dialect.forms:
        return parse(text)
    return let(copy_text.unescape(text, dialect), parse)

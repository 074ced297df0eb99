"""Single-scan column profiling to run before creating a table or exporting text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from longshore.frames import aggregate_to_rows
from longshore.functions.copy_text import NULL_MARKER, has_line_break
from longshore.names import column

_INTEGER_LIMITS = {"SMALLINT": 2**15, "INTEGER": 2**31}


def profile_column_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, min, max and narrowest DDL type of each integer or string column.

    For string columns, min and max are lengths in code points. ``ddl_type`` can be passed as a
    type override when the table is created.
    """

    def build_metrics(name: str) -> Column:
        value = column(name)
        data_type = df.schema[name].dataType
        if not isinstance(data_type, (IntegralType, StringType)):
            raise TypeError(f"{name}: only integers and strings come in sizes")
        is_text = isinstance(data_type, StringType)
        size = (F.length(value) if is_text else value).cast("bigint")
        min_size, max_size = F.min(size), F.max(size)
        ddl_type = (
            _text_type(max_size) if is_text else _integer_type(min_size, max_size)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("null_rows"),
            min_size.alias("smallest"),
            max_size.alias("largest"),
            ddl_type.alias("ddl_type"),
        )

    return aggregate_to_rows(df, map(build_metrics, columns))


def audit_unsafe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values per text column that are unsafe if only backslashes and delimiters are escaped.

    A line break splits the record, the literal string NULL loads as null, and non-ASCII text
    depends on the writer's character set. This library's own encoding handles all three.
    """

    def build_metrics(name: str) -> Column:
        text = column(name)
        is_multiline = has_line_break(text)
        is_null_marker = text == NULL_MARKER
        has_non_ascii = F.octet_length(text) > F.length(text)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_multiline).alias("line_break_rows"),
            F.count_if(is_null_marker).alias("null_word_rows"),
            F.count_if(has_non_ascii).alias("non_ascii_rows"),
            F.count_if(is_multiline | is_null_marker | has_non_ascii).alias(
                "unsafe_rows"
            ),
        )

    return aggregate_to_rows(df, map(build_metrics, columns))


def _text_type(max_length: Column) -> Column:
    return F.format_string("VARCHAR(%d)", F.greatest(max_length, F.lit(1)))


def _integer_type(min_value: Column, max_value: Column) -> Column:
    candidate_types = (
        F.when(
            min_value.isNull() | ((min_value >= -limit) & (max_value < limit)),
            type_name,
        )
        for type_name, limit in _INTEGER_LIMITS.items()
    )
    return F.coalesce(*candidate_types, F.lit("BIGINT"))

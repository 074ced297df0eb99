"""Compare a DataFrame with a DuckDB query over the same tables, ignoring row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result.

    Doubles are compared with a tolerance because summation order can differ. All other values
    must match exactly.
    """
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    actual_types, expected_types = (
        list(map(_normalize_type, table.schema.types)) for table in (actual, expected)
    )
    assert actual_types == expected_types, (actual_types, expected_types)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_type(data_type: pa.DataType) -> object:
    """Strip engine-specific details from a type: field names, time zones and offset widths."""
    if pa.types.is_nested(data_type):
        return data_type.id, [
            _normalize_type(data_type.field(i).type)
            for i in range(data_type.num_fields)
        ]
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall time"
    return str(data_type).removeprefix("large_")


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> str:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return repr(value.astimezone(UTC) if is_tz_aware else value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

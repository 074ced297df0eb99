"""Helpers for building small test DataFrames."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame, SparkSession

from longshore.frames import create_report_df

# Synthetic strings that a naive encoder would fail on or corrupt.
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "NULL",
    "\\NULL",
    "a;b",
    "a\\b",
    r"a\;b",
    "ends in \\",
    "\\n",
    "\\\\n",
    "two\nlines",
    "carriage\rreturn",
    'say "hi", {all}',
    "tab\tbell\x07nul\x00",
    "Привет",
    "e\u0301\u2028\u0085",
    "😀",
    "$1 ${x}",
]


def make_df(spark: SparkSession, schema: str, *rows: object) -> DataFrame:
    """Create a DataFrame from the given rows. Single-column rows may be passed as bare values."""
    return create_report_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()

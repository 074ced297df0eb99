"""Tests for COPY text encoding and decoding: expected output, round trips and malformed input."""

import itertools
import random
import re
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore import SchemaMismatchError
from longshore.operators.copy_lines import (
    decode_lines,
    decode_lines_strictly,
    encode_lines,
)
from longshore.operators.line_repair import rejoin_broken_lines
from tests.building import EDGE_CASE_STRINGS, make_df, get_physical_plan
from tests.comparison import collect_sorted_rows


def collect_encoded_lines(df, **options):
    return [row.line for row in encode_lines(df, **options).collect()]


def round_trip(df):
    return decode_lines_strictly(encode_lines(df), df.schema)


@pytest.mark.parametrize(
    ("data_type", "value", "text"),
    [
        ("boolean", True, "true"),
        ("tinyint", -128, "-128"),
        ("bigint", 9007199254740993, "9007199254740993"),
        ("float", 1.5, "1.5"),
        ("double", 1e7, "1.0E7"),
        ("double", 2e23, "2.0E23"),
        ("double", -0.0, "-0.0"),
        ("double", float("-inf"), "-Infinity"),
        ("decimal(12,2)", Decimal("12.3"), "12.30"),
        ("decimal(20,10)", Decimal("1e-9"), "0.0000000010"),
        ("date", date(2024, 2, 29), "2024-02-29"),
        ("timestamp_ntz", datetime(2025, 3, 9, 2, 30), "2025-03-09 02:30:00.0"),
        (
            "timestamp",
            datetime(2025, 11, 2, 6, 30, 0, 120, UTC),
            "2025-11-02 06:30:00.00012+00:00",
        ),
        ("binary", b"\x00\xff", r"\\x00FF"),
        ("string", "a\\;b\r\n", r"a\\\;b\r\n"),
        ("string", "NULL", r"\NULL"),
        ("array<int>", [1, None, 3], "{1,NULL,3}"),
        ("array<string>", ["NULL", 'a"b', None], r'{"NULL","a\\"b",NULL}'),
        ("array<array<int>>", [[1], [], None], "{{1},{},NULL}"),
        ("map<string,int>", {"k": 1, "n": None}, '{"k":1,"n":null}'),
        ("map<date,int>", {date(2024, 1, 2): 1}, '{"2024-01-02":1}'),
        ("struct<a:string>", {"a": "x;y\x1f"}, r'{"a":"x\;y\\u001F"}'),
    ],
)
def test_each_type_encodes_to_expected_text_and_round_trips(
    spark, data_type, value, text
):
    df = make_df(spark, f"value {data_type}", value, None)
    assert collect_encoded_lines(df) == [text, "NULL"]
    assert round_trip(df).collect() == df.collect()


def test_encoding_does_not_depend_on_ansi_mode(spark, setting):
    setting("spark.sql.ansi.enabled", "false")
    assert collect_encoded_lines(
        make_df(spark, "d decimal(20,10)", Decimal("1e-9"))
    ) == ["0.0000000010"]


def test_edge_case_strings_round_trip_in_nested_types(spark):
    schema = "s string, a array<string>, m map<string,string>, n array<struct<a:array<string>>>"
    rows = [
        (text, [text, None], {text: text}, [{"a": [text]}, None])
        for text in EDGE_CASE_STRINGS
    ]
    df = make_df(spark, schema, *rows)
    assert round_trip(df).collect() == df.collect()
    assert not any("\n" in line or "\r" in line for line in collect_encoded_lines(df))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(';\\nrNUL"{},\n\r é'), min_size=20, max_size=60))
def test_generated_strings_round_trip(spark, texts):
    df = make_df(spark, "s string, a array<string>", *((t, [t, t]) for t in texts))
    assert round_trip(df).collect() == df.collect()


def test_long_string_with_many_escapes_round_trips(spark):
    text = 'a;\\"\n' * 100_000
    df = make_df(spark, "s string, a array<string>", (text, [text, *["x"] * 50_000]))
    assert round_trip(df).collect() == df.collect()


@pytest.mark.parametrize(("data_type", "code"), [("float", "f"), ("double", "d")])
def test_floats_use_shortest_round_trip_representation(spark, data_type, code):
    def count_digits(text):
        return len(text.lower().partition("e")[0].replace(".", "").strip("-0"))

    rng = random.Random(1)
    samples = (rng.random() * 10.0 ** rng.randint(-30, 30) for _ in range(5000))
    values = [struct.unpack(code, struct.pack(code, sample))[0] for sample in samples]
    df = make_df(spark, f"x {data_type}", *values)
    shortest = (
        np.format_float_scientific(np.dtype(code).type(value)) for value in values
    )
    assert list(map(count_digits, collect_encoded_lines(df))) == list(
        map(count_digits, shortest)
    )
    assert [row.x for row in round_trip(df).collect()] == values


def test_converters_skip_nulls_and_output_is_escaped(spark):
    df = make_df(spark, "id int, n int", (1, 7), (2, None))
    converters = {"n": lambda n: F.concat_ws(";", F.lit("n"), n)}
    assert collect_encoded_lines(df, converters=converters) == [r"1;n\;7", "2;NULL"]
    with pytest.raises(SchemaMismatchError, match="other"):
        encode_lines(df, {"other": F.upper})


@pytest.mark.parametrize("value", ["INTERVAL 1 DAY", "array(struct(INTERVAL 1 YEAR))"])
def test_unsupported_types_raise_before_execution(spark, value):
    with pytest.raises(TypeError, match="no COPY text form"):
        encode_lines(spark.sql(f"SELECT {value} AS value"))


def test_decode_reports_first_error_for_each_invalid_line(spark):
    # The invalid lines are deliberately malformed for this test.
    expected = {
        "1;2024-02-29;1.50;a\\tb": "ok",
        "NULL;NULL;NULL;": "ok",
        "1;2024-02-29;1.50;ends in \\": "bad_escape",
        "1;2024-02-29;1.50;raw\rreturn": "bad_escape",
        "": "field_count",
        "1;2024-02-29;1.50;a;b": "field_count",
        " 1;2024-02-29;1.50;": "bad_id",
        "+1;2024-02-29;1.50;": "bad_id",
        "1\u2028;2024-02-29;1.50;": "bad_id",
        "9223372036854775808;x;x;": "bad_id",
        "\\NULL;2024-02-29;1.50;": "bad_id",
        "1;2023-02-29;1.50;": "bad_day",
        "1;2024-2-9;1.50;": "bad_day",
        "1;0000-01-01;1.50;": "bad_day",
        "1;2024-02-29;1.5;": "bad_amount",
        "1;2024-02-29;123.00;": "bad_amount",
    }
    schema = StructType.fromDDL("id bigint, day date, amount decimal(4,2), memo string")
    lines_df = make_df(spark, "line string", *expected)
    decoded = decode_lines(lines_df, schema, keep=["line"]).collect()
    assert {row.line: row["_status"] for row in decoded} == expected
    assert decoded[0][2:] == (1, date(2024, 2, 29), Decimal("1.50"), "atb")
    assert decoded[1][2:] == (None, None, None, "")
    assert {row[2:] for row in decoded[2:]} == {(None, None, None, None)}


@pytest.mark.parametrize("text", ["{1,x}", "{1,}", "{,1}", "{1", "1", "{1}{2}", ""])
def test_malformed_array_is_not_partially_decoded(spark, text):
    decoded_df = decode_lines(
        make_df(spark, "line string", text), StructType.fromDDL("a array<int>")
    )
    assert collect_sorted_rows(decoded_df) == [("bad_a", None)]


def test_strict_decoding_fails_on_invalid_line(spark):
    with pytest.raises(Exception, match="unreadable COPY line: bad_n"):
        lines_df = make_df(spark, "line string", "x")
        decode_lines_strictly(lines_df, StructType.fromDDL("n int")).first()


def test_round_trip_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = get_physical_plan(
        round_trip(spark.read.parquet(f"{data_dir}/typed_rows.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_multiline_records_are_rejoined_across_blocks_but_not_across_files(spark):
    lines_df = make_df(
        spark,
        "file_name string, line_no bigint, line_text string",
        ("a", 2, "header"),
        ("a", 3, ""),
        ("a", 65_535, "7;first"),
        ("a", 900_000, "third"),
        ("a", 65_536, "second"),
        ("a", 900_001, "NULL;next"),
        ("b", 1, "stray"),
        ("b", 70_000, "more"),
    )
    assert collect_sorted_rows(rejoin_broken_lines(lines_df)) == [
        ("a", 2, 2, r"header\n"),
        ("a", 65_535, 3, r"7;first\nsecond\nthird"),
        ("a", 900_001, 1, "NULL;next"),
        ("b", 1, 2, r"stray\nmore"),
    ]


@pytest.mark.parametrize("padding", [0, 96, 120])
@pytest.mark.parametrize(
    ("ending", "fault"),
    [
        (r"a\;b; 1;2025-01-31", "bad_n"),
        (r"a\;b;99999999999;2025-01-31", "bad_n"),
        (r"a\;;1;2025", "bad_day"),
        (";NULL;2025-02-30", "bad_day"),
        ("a;1", "field_count"),
        ("a;1;2025-01-31\\", "bad_escape"),
    ],
)
def test_strict_decoding_reports_error_for_any_column_count(
    spark, padding, ending, fault
):
    padding_ddl = "".join(f"x{i} double, " for i in range(padding))
    schema = StructType.fromDDL(padding_ddl + "memo string, n int, day date")
    lines_df = spark.range(1, numPartitions=1).select(
        F.concat(F.repeat(F.concat("id", F.lit(".5;")), padding), F.lit(ending)).alias(
            "line"
        )
    )
    with pytest.raises(Exception, match=f"unreadable COPY line: {fault}"):
        decode_lines_strictly(lines_df, schema).collect()


def test_escape_sequence_combinations_decode_left_to_right(spark):
    tokens = [r"\\", r"\n", r"\~", r"\0", r"\1", "~", "0", "1", "n"]
    fields = [
        "".join(combination) for combination in itertools.product(tokens, repeat=4)
    ]
    lines_df = make_df(spark, "line string", *fields)
    decoded_df = decode_lines_strictly(
        lines_df, StructType.fromDDL("s string"), keep=["line"]
    )
    assert dict(decoded_df.collect()) == {
        field: re.sub(r"\\(.)", lambda match: match[1].replace("n", "\n"), field)
        for field in fields
    }

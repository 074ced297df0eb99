"""Tests for schema conformance, constraint validation, dependency ordering and reconciliation."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from longshore import SchemaMismatchError
from longshore.operators.conform import (
    conform_strictly,
    conform_and_validate,
    with_defaults,
)
from longshore.operators.constraints import (
    ForeignKey,
    NotNull,
    Unique,
    validate_constraints,
)
from longshore.operators.load_waves import assign_waves
from longshore.operators.reconcile import (
    compare_checksums,
    find_missing_rows,
    reconcile,
)
from tests.building import make_df
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "decimal(4,2)",
            {
                " +1.005 ": Decimal("1.01"),
                "-0099.994": Decimal("-99.99"),
                "7": Decimal(7),
            },
            ["", "99.995", "1.", ".5", "1e1", "\t1", "1\n", "١"],
        ),
        (
            "date",
            {" 2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-29T00"],
        ),
        ("boolean", {"TRUE": True, " f ": False, "1": True}, ["yes", "n", "", "01"]),
        ("smallint", {"+32767": 32767}, ["32768", "1.0"]),
    ],
)
def test_strings_are_cast_or_rejected_with_original_value(spark, data_type, good, bad):
    source_df = make_df(spark, "v string", *good, None, *bad)
    validated = conform_and_validate(source_df, StructType.fromDDL(f"v {data_type}"))
    assert [row.v for row in validated.accepted.collect()] == [*good.values(), None]
    assert validated.rejected.collect() == [(text, "v") for text in bad]


def test_strict_conform_matches_columns_by_name_without_silent_data_loss(spark):
    target_schema = with_defaults(
        StructType.fromDDL("a tinyint, b string, c int"), c="3"
    )
    df = make_df(spark, "extra int, b array<int>, a int", (0, [1], 1), (0, None, 300))
    with pytest.raises(SchemaMismatchError, match="extra"):
        conform_strictly(df, target_schema)
    assert conform_strictly(
        df.filter("a = 1"), target_schema, drop_unknown=True
    ).first() == (1, "{1}", 3)
    with pytest.raises(Exception, match="does not fit the target column a"):
        conform_strictly(df, target_schema, drop_unknown=True).collect()


@pytest.mark.parametrize(
    ("source", "target", "kept", "changed"),
    [
        ("double", "int", 2.0, 1.9),
        ("timestamp_ntz", "date", datetime(2025, 1, 1), datetime(2025, 1, 1, 9)),
        ("decimal(9,4)", "decimal(9,2)", Decimal("1.5"), Decimal("1.505")),
        ("long", "double", 2**53, 2**53 + 1),
        ("array<double>", "array<int>", [1.0, None], [1.5]),
        ("map<string,double>", "map<string,int>", [("a", 1.0)], [("a", 1.5)]),
    ],
)
def test_typed_values_are_cast_losslessly_or_rejected(
    spark, source, target, kept, changed
):
    df = make_df(spark, f"id int, v {source}", (1, kept), (2, None), (3, changed))
    validated = conform_and_validate(df, StructType.fromDDL(f"id int, v {target}"))
    assert collect_sorted_rows(validated.accepted.selectExpr("id", "v IS NULL")) == [
        (1, False),
        (2, True),
    ]
    assert collect_sorted_rows(validated.rejected.select("id", "reason")) == [(3, "v")]


def test_struct_fields_are_not_matched_by_position(spark):
    df = make_df(spark, "s struct<a:int,b:int>", {"a": 1, "b": 2})
    with pytest.raises(SchemaMismatchError):
        conform_strictly(df, StructType.fromDDL("s struct<b:int,a:int>"))


def test_constraints_report_first_violation_and_keep_one_row_per_unique_key(spark):
    df = make_df(
        spark,
        "id int, owner int, amount int",
        *[(1, 7, 5)] * 3,
        *[(2, 7, None), (2, 9, 5), (2, 7, 5), (3, None, 5), (None, 7, 5), (None, 7, 5)],
    )
    owners_df = make_df(spark, "owner long", 7, 7, None)
    constraints = [
        NotNull("amount", "null"),
        ForeignKey("owner", owners_df, "fk"),
        Unique("id", "dup"),
    ]
    validated = validate_constraints(df, constraints)
    assert collect_sorted_rows(validated.accepted) == [
        *[(None, 7, 5)] * 2,
        (1, 7, 5),
        (2, 7, 5),
        (3, None, 5),
    ]
    expected_rejects = [*[(1, 7, 5, "dup")] * 2, (2, 7, None, "null"), (2, 9, 5, "fk")]
    assert collect_sorted_rows(validated.rejected) == expected_rejects


def test_assign_waves_handles_deep_hierarchies_and_flags_orphans_and_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(70)]
    orphans = [(100, 999), (101, 100)]
    cycles = [(200, 200), (201, 202), (202, 201), (203, 201)]
    waves_df = assign_waves(
        make_df(spark, "n long, up long", *chain, *orphans, *cycles), "n", "up"
    )
    assert collect_sorted_rows(waves_df) == [
        *((n, "ready", n, 0) for n, _ in chain),
        *((n, "orphan", None, None) for n, _ in orphans),
        *((n, "cycle", None, None) for n, _ in cycles),
    ]


def test_reconcile_classifies_each_mismatch_type(spark):
    schema = "id int, a string, b int"
    matching = (1, None, 1)
    short = (2, "x", 1)
    surplus = (3, "x", 1)
    source_df = make_df(
        spark, schema, matching, short, short, surplus, (4, "x", None), (5, "x", 1)
    )
    target_df = make_df(
        spark,
        schema,
        matching,
        short,
        surplus,
        surplus,
        (4, "x", None),
        (4, None, 0),
        (6, "x", 1),
    )
    assert collect_sorted_rows(reconcile(source_df, target_df, "id", ["a", "b"])) == [
        (2, "short", 2, 1, ""),
        (3, "surplus", 1, 2, ""),
        (4, "changed", 1, 2, "a,b"),
        (5, "missing", 1, 0, ""),
        (6, "extra", 0, 1, ""),
    ]


def test_checksums_detect_differences_in_null_position_and_duplicate_counts(spark):
    schema = "day int, a int, b int"
    matching = [(None, 1, None), (None, 2, 2)]
    source_df = make_df(
        spark, schema, *matching, (1, 5, None), *[(2, 1, 1)] * 2, (2, 2, 2), (3, 0, 0)
    )
    target_df = make_df(
        spark, schema, *matching[::-1], (1, None, 5), (2, 1, 1), (2, 2, 2), (2, 2, 2)
    )
    assert collect_sorted_rows(
        compare_checksums(source_df, target_df, "day", ["a", "b"])
    ) == [
        (None, 2, 2, True),
        (1, 1, 1, False),
        (2, 3, 3, False),
        (3, 1, 0, False),
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_find_missing_rows_deduplicates_and_uses_null_safe_keys(
    spark, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [(1, 1, "x"), (1, None, "y"), (2, None, "z"), (2, None, "z")]
    source_df = make_df(spark, "a int, b int, v string", *rows)
    assert collect_sorted_rows(
        find_missing_rows(source_df, source_df.filter("a = 1"), ["a", "b"])
    ) == [(2, None, "z")]

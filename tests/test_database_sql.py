"""Tests for the generated database SQL statements."""

import pytest
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    FloatType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from longshore import Layout, Range, SchemaMismatchError, TableName
from longshore import database_sql as sql
from longshore.operators.conform import with_defaults

SCHEMA = StructType().add("id", "long").add("day", "date").add('odd "name"', "string")


def test_create_table_quotes_identifiers_and_applies_defaults_and_type_overrides():
    schema = with_defaults(SCHEMA, day="'2025-01-01'")
    assert sql.create_table_sql("t", schema, column_types={"id": "INTEGER"}) == (
        'CREATE TABLE "public"."t" '
        '("id" INTEGER, "day" DATE DEFAULT \'2025-01-01\', "odd ""name""" TEXT)'
    )


def test_create_table_includes_storage_distribution_and_partition_clauses():
    ranges = [Range("p1", "2025-01-01", "2025-02-01")]
    layout = Layout("id, day", append_only=True, partition_by="day", ranges=ranges)
    assert sql.create_table_sql("mart.t", SCHEMA, layout).endswith(
        'TEXT) WITH (appendonly=true, orientation=column) DISTRIBUTED BY ("id", "day") '
        'PARTITION BY RANGE ("day") (PARTITION "p1" '
        "START ('2025-01-01') INCLUSIVE END ('2025-02-01') EXCLUSIVE, "
        'DEFAULT PARTITION "default")'
    )


def test_layout_with_unknown_column_raises():
    with pytest.raises(SchemaMismatchError, match="other"):
        sql.create_table_sql("t", SCHEMA, Layout("other"))


def test_create_like_drop_and_copy_statements():
    assert sql.create_like_sql("a.new", "old") == (
        'CREATE TABLE "a"."new" '
        '(LIKE "public"."old" INCLUDING DEFAULTS INCLUDING CONSTRAINTS INCLUDING INDEXES)'
    )
    assert (
        sql.drop_table_sql(TableName("a.b", 'x"; --'))
        == 'DROP TABLE IF EXISTS "a.b"."x""; --"'
    )
    assert sql.copy_on_segment_sql("t", ["id"], "/in/t_<SEGID>.txt") == (
        'COPY "public"."t" ("id") FROM \'/in/t_<SEGID>.txt\' '
        "WITH DELIMITER ';' NULL 'NULL' ON SEGMENT"
    )


def test_external_table_ddl_matches_export_format():
    assert sql.create_external_sql(
        "x", SCHEMA[:2], ["file://a/*.txt", "file://b/*.txt"]
    ) == (
        'CREATE EXTERNAL TABLE "public"."x" ("id" BIGINT, "day" DATE) '
        "LOCATION ('file://a/*.txt', 'file://b/*.txt') FORMAT 'TEXT' (DELIMITER ';' NULL 'NULL')"
    )


@pytest.mark.parametrize(
    "data_type",
    [
        ShortType(),
        FloatType(),
        DecimalType(18, 4),
        VarcharType(7),
        TimestampType(),
        TimestampNTZType(),
        ArrayType(BinaryType()),
    ],
)
def test_type_mapping_round_trips(data_type):
    assert sql.to_spark_type(sql.to_warehouse_type(data_type).lower()) == data_type

"""Tests for segment placement, and for hashing against published vectors and a Python reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from longshore.functions.fnv import FNV1_SIGNED, FNV1_UNSIGNED, FNV1A_SIGNED
from longshore.operators import placement
from longshore.operators.segments import (
    key_hash,
    pack_segments_round_robin,
    pack_segments_by_size,
    repartition_by_segment,
    with_segment,
)
from tests.building import EDGE_CASE_STRINGS, make_df, get_physical_plan
from tests.comparison import collect_sorted_rows


def reference_hash(text, rule=FNV1_SIGNED):
    state = 0x811C9DC5
    for byte in text.encode("utf-16-le")[::2]:
        state = (
            (state ^ byte) * 0x01000193 if rule.xor_first else state * 0x01000193 ^ byte
        )
        state %= 2**32
    return int.from_bytes(state.to_bytes(4), signed=rule.signed)


def collect_key_hashes(df, keys, rule=FNV1_SIGNED):
    return [row[0] for row in df.select(key_hash(df, keys, rule)).collect()]


def collect_segment_partitions(df):
    return collect_sorted_rows(
        df.select("segment_id", F.spark_partition_id()).distinct()
    )


def test_hashes_match_known_vectors_and_segments_use_signed_remainder(spark):
    keys = make_df(spark, "k string", "", "a", "foobar", "1", "б", "42")
    assert collect_key_hashes(keys, "k") == [
        -2128831035,
        84696446,
        837857890,
        84696366,
        84696366,
        494316163,
    ]
    assert [row.segment_id for row in with_segment(keys, "k", 6).collect()] == [
        3,
        2,
        4,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize("rule", [FNV1_SIGNED, FNV1_UNSIGNED, FNV1A_SIGNED])
def test_hash_matches_reference_for_strings_and_integers_of_varying_length(spark, rule):
    integers = [s * (10**p + d) for p in range(19) for d in (-1, 0) for s in (1, -1)]
    integers += [2**63 - 1, -(2**63)]
    strings = [*EDGE_CASE_STRINGS, *(("\x7f\x00z" * 7)[:size] for size in range(20))]
    for schema, keys in [
        ("k string", strings),
        ("k long", integers),
        ("k byte", [-128, 127]),
    ]:
        expected = [reference_hash(str(key), rule) for key in keys]
        assert collect_key_hashes(make_df(spark, schema, *keys, None), "k", rule) == [
            *expected,
            None,
        ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**31), 2**31 - 1), st.text(), st.integers(0, 2**63 - 1)
        )
    )
)
def test_composite_key_hash_matches_hash_of_concatenated_values(spark, rows):
    df = make_df(spark, "a int, `b.b` string, c long", *rows)
    assert collect_key_hashes(df, "a, b.b, c") == [
        reference_hash(f"{a}{b}{c}") for a, b, c in rows
    ]
    assert collect_key_hashes(df, "c, a") == [
        reference_hash(f"{c}{a}") for a, _, c in rows
    ]


def test_null_key_requires_explicit_null_segment(spark):
    df = make_df(spark, "a string, b int", ("x", None))
    assert with_segment(df, "a,b", 6, null_segment=5).first().segment_id == 5
    with pytest.raises(Exception, match="distribution key is null"):
        with_segment(df, "a,b", 6).collect()


@pytest.mark.parametrize(
    ("keys", "segments", "null"), [("", 6, 0), ("id", 0, None), ("id", 6, 6)]
)
def test_segment_assignment_rejects_invalid_arguments(spark, keys, segments, null):
    with pytest.raises(ValueError):
        with_segment(spark.range(1), keys, segments, null)


def test_segment_assignment_avoids_python_udfs_and_shuffles(spark):
    plan = get_physical_plan(with_segment(spark.range(10), "id", 6))
    assert "Python" not in plan and "Exchange" not in plan


def test_segments_map_to_partitions_one_to_one_or_round_robin(spark):
    routed_df = with_segment(spark.range(500, numPartitions=3), "id", 6)
    assert collect_segment_partitions(repartition_by_segment(routed_df, 6)) == [
        (s, s) for s in range(6)
    ]
    assert collect_segment_partitions(pack_segments_round_robin(routed_df, 4)) == [
        (s, s % 4) for s in range(6)
    ]


def test_packing_by_size_assigns_skewed_segment_a_dedicated_writer(spark):
    sizes = [(0, 2), (1, 100), (2, 3), (4, None), (5, 2)]
    routed_df = make_df(spark, "segment_id int, size int", *sizes)
    packed_df = pack_segments_by_size(routed_df, 3, F.col("size"))
    assert collect_segment_partitions(packed_df) == [
        (0, 2),
        (1, 0),
        (2, 1),
        (4, 1),
        (5, 2),
    ]


def test_placement_audit_finds_misplaced_rows(spark):
    rows = [(1, "a", 2), (2, "a", 9), (3, "a", 9), (4, None, 9), (5, None, 0)]
    stored_df = make_df(spark, "id int, k string, segment_id int", *rows)
    audit_df = placement.audit_placement(
        stored_df, "k", 6, "segment_id", "id", null_segment=0
    )
    assert collect_sorted_rows(audit_df) == [
        (0, 1, 0, 0, None),
        (2, 1, 0, 0, None),
        (9, 3, 3, 1, 2),
    ]


def test_preflight_reports_status_per_segment_file(spark):
    lines_df = make_df(
        spark,
        "file_name string, line_text string",
        ("a_seg1.txt", "x\\;y;42;rest \\"),
        ("b_seg0.txt", "x;NULL"),
        ("b_seg0.txt", "x;1\\"),
        ("c_seg2.txt", "x;42"),
        ("d_seg6.txt", "x;42"),
        ("e_seg1.txt\n", "x;42"),
    )
    assert collect_sorted_rows(
        placement.preflight_segment_files(lines_df, "_seg<SEGID>.txt", 1, 6, 0)
    ) == [
        ("a_seg1.txt", 1, 1, 0, 0, "ready"),
        ("b_seg0.txt", 0, 2, 1, 0, "unreadable"),
        ("c_seg2.txt", 2, 1, 0, 1, "misplaced"),
        ("d_seg6.txt", 6, 1, 0, 1, "bad_name"),
        ("e_seg1.txt\n", None, 1, 0, 1, "bad_name"),
    ]

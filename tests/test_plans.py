"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from longshore import Layout
from longshore.plans import advice, copy_text, load_log, messages, repairs, segments
from tests.building import get_physical_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        (copy_text.copy_encode_scalars, 0),
        (copy_text.copy_encode_nested, 0),
        (copy_text.copy_text_read, 0),
        (segments.segment_assign, 0),
        (segments.segment_assign_composite, 0),
        (segments.hash_rule_diagnosis, 1),
        (advice.column_size_profile, 1),
        (advice.approx_key_cardinality, 1),
        (advice.approx_hot_keys, 1),
        (repairs.source_target_reconcile, 1),
        (repairs.daily_checksum_audit, 1),
        (load_log.load_totals, 2),
        (messages.minute_batch_sizes, 2),
    ],
)
def test_job_stays_within_shuffle_limit(spark, data_dir, job, most_shuffles):
    df = job(spark, data_dir)
    assert count_shuffles(df) <= most_shuffles
    assert not re.search("Python|Join|Window", get_physical_plan(df))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "PushedFilters: [In(topic" in get_physical_plan(
        messages.minute_batch_sizes(spark, data_dir)
    )
    assert "memo" not in get_physical_plan(segments.placement_audit(spark, data_dir))


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        (Layout(), 0),
        (Layout("id", buckets=4), 1),
        (Layout("id", segments=4, partition_by="id"), 1),
    ],
)
def test_load_shuffles_only_when_layout_requires_it(spark, warehouse, layout, expected):
    warehouse.create_table("t", spark.range(0).schema, layout)
    assert (
        count_shuffles(warehouse.stage(spark.range(9), "t").written.meter.rows)
        == expected
    )

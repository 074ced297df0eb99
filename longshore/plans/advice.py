"""Profiling jobs for choosing a new table's column types, distribution key and range bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longshore.operators import layout_advice
from longshore.operators.profile import profile_column_sizes
from longshore.operators.segments import with_segment
from longshore.plans.common import NULL_SEGMENT, PLANNED_SEGMENTS
from longshore.sources.tables import read_table


def column_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the narrowest warehouse type for each integer and text column of postings."""
    columns = ["posting_id", "account_id", "extract_no", "branch", "memo"]
    return profile_column_sizes(read_table(spark, data_dir, "postings"), columns)


def distribution_key_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four candidate distribution keys for postings by their skew across segments."""
    postings = read_table(spark, data_dir, "postings")
    candidates = ["posting_id", "account_id", "branch", "account_id,extract_no"]
    return layout_advice.rank_distribution_keys(
        postings, candidates, PLANNED_SEGMENTS, NULL_SEGMENT
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate key's cardinality. A low-cardinality key leaves segments empty."""
    postings = read_table(spark, data_dir, "postings")
    candidates = [
        "posting_id",
        "account_id",
        "branch",
        "posted_at",
        "account_id,branch",
    ]
    return layout_advice.estimate_key_cardinality(postings, candidates)


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate timestamp bounds that split postings into 16 range partitions of similar size."""
    postings = read_table(spark, data_dir, "postings")
    return layout_advice.propose_range_bounds(postings, "posted_at", ranges=16)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys with at least 1% of the records, and the segments they route to."""
    records = read_table(spark, data_dir, "topic_records")
    hot_keys = layout_advice.find_hot_keys(records, "msg_key", share=0.01)
    return with_segment(hot_keys, "msg_key", PLANNED_SEGMENTS)

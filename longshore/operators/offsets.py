"""Consumer progress and lag, computed from broker records and offset commits.

A commit is a row of ``group_name``, ``topic``, ``partition_no`` and the offset range from
``from_offset`` (inclusive) to ``until_offset`` (exclusive). Topic partitions can be heavily skewed,
so these operators work on blocks of offsets rather than on whole partitions. Before any shuffle,
records are aggregated into bitmap *words*: one bigint per 64 consecutive offsets, one bit each.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.frames import materialize
from longshore.operators.skew import (
    lookup_join,
    max_of,
    position_block,
    sum_of,
    with_preceding_aggregates,
)
from longshore.records import PAYLOAD, POSITION, TOPIC_PARTITION

CONSUMER_PARTITION = ["group_name", *TOPIC_PARTITION]

_BLOCK_KEY = [*TOPIC_PARTITION, "block"]
_MIN_OFFSET = -(2**63)
_WORD_START = "msg_offset & -64"
_BIT_IN_WORD = "CAST(msg_offset & 63 AS INT)"


def resume_offsets(commits: DataFrame) -> DataFrame:
    """Return the highest committed offset per consumer group and partition as ``resume_offset``."""
    return commits.groupBy(*CONSUMER_PARTITION).agg(
        F.max("until_offset").alias("resume_offset")
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """Return the record count, null payload count and offset range of each topic partition."""
    return records.groupBy(*TOPIC_PARTITION).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col(PAYLOAD).isNull()).alias("null_values"),
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
    )


def batch_sizes(records: DataFrame, interval: timedelta) -> DataFrame:
    """Return batch size metrics for each non-empty tumbling window of arrival time."""
    batch_window = F.window(
        "appended_at", f"{interval // timedelta(milliseconds=1)} milliseconds"
    )
    per_partition = records.groupBy(batch_window, *TOPIC_PARTITION).agg(
        F.count("*").alias("records"), F.sum(F.octet_length(PAYLOAD)).alias("bytes")
    )
    return per_partition.groupBy(F.col("window.start").alias("batch_start")).agg(
        F.sum("records").alias("record_count"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("payload_bytes"),
        F.count("*").alias("partition_count"),
        F.max("records").alias("largest_partition_records"),
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each consumer group's resume offset and backlog for every partition of its topics.

    Consumer groups are never joined to all records of a partition. They are joined to one summary
    row per offset block, and to individual records only in the block containing the resume offset.
    """
    resume_offset = F.col("resume_offset")
    positions = records.select(*POSITION, "appended_at")
    positions = positions.withColumn("block", position_block("msg_offset"))
    subscriptions = commits.select("group_name", "topic").distinct()
    is_unread = resume_offset.isNull() | (
        F.col("block") > position_block("resume_offset")
    )
    unread_count = F.sum(F.when(is_unread, F.col("records")).otherwise(0))
    oldest_unread_at = F.min(F.when(is_unread, F.col("oldest")))
    return (
        _summarize_blocks(positions)
        .join(subscriptions, "topic")
        .join(_pending_in_resume_block(positions, commits), CONSUMER_PARTITION, "left")
        .groupBy(*CONSUMER_PARTITION, "resume_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            (unread_count + F.coalesce(F.max("edge_records"), F.lit(0))).alias(
                "pending_records"
            ),
            F.least(oldest_unread_at, F.min("edge_oldest")).alias("oldest_pending_at"),
        )
    )


def _summarize_blocks(positions: DataFrame) -> DataFrame:
    """Return the distinct record count, earliest append time and last offset of each block."""
    word_stats = positions.groupBy(*_BLOCK_KEY, F.expr(_WORD_START)).agg(
        F.expr(f"bit_count(bit_or(shiftleft(1L, {_BIT_IN_WORD})))").alias("records"),
        F.min("appended_at").alias("oldest"),
        F.max("msg_offset").alias("last_offset"),
    )
    return word_stats.groupBy(*_BLOCK_KEY).agg(
        F.sum("records").alias("records"),
        F.min("oldest").alias("oldest"),
        F.max("last_offset").alias("last_offset"),
    )


def _pending_in_resume_block(positions: DataFrame, commits: DataFrame) -> DataFrame:
    resume_points = resume_offsets(commits).withColumn(
        "block", position_block("resume_offset")
    )
    resume_points = materialize(resume_points)
    min_offsets = resume_points.groupBy(*_BLOCK_KEY).agg(
        F.min("resume_offset").alias("slowest")
    )
    candidates = lookup_join(positions, min_offsets, _BLOCK_KEY, "inner").filter(
        "msg_offset >= slowest"
    )
    is_pending = F.col("msg_offset") >= F.col("resume_offset")
    return (
        resume_points.join(candidates.distinct(), _BLOCK_KEY, "left")
        .groupBy(*CONSUMER_PARTITION, "resume_offset")
        .agg(
            F.count_if(is_pending).alias("edge_records"),
            F.min(F.when(is_pending, F.col("appended_at"))).alias("edge_oldest"),
        )
    )


def audit_commits(commits: DataFrame) -> DataFrame:
    """Return the maximal offset ranges that a group skipped (``gap``) or reprocessed (``replay``).

    Rows that are equal in all columns are treated as one commit logged twice and deduplicated.
    """
    deltas = _coverage_deltas(
        _filter_nonempty_commits(commits).distinct(), CONSUMER_PARTITION, weight=1
    )
    coverage = _cumulative_coverage(deltas, CONSUMER_PARTITION)
    kind_before = _classify_coverage(F.col("cover_before"))
    kind_after = _classify_coverage(F.col("cover"))
    boundaries = coverage.filter(kind_before != kind_after).select(
        *CONSUMER_PARTITION, "msg_offset", kind_before.alias("kind")
    )
    ranges = with_preceding_aggregates(
        materialize(boundaries),
        CONSUMER_PARTITION,
        "msg_offset",
        position_block("msg_offset"),
        from_offset=max_of(F.col("msg_offset")),
    )
    return ranges.filter(
        F.col("from_offset").isNotNull() & (F.col("kind") != "once")
    ).select(
        *CONSUMER_PARTITION,
        "from_offset",
        F.col("msg_offset").alias("until_offset"),
        "kind",
    )


def find_skipped_records(
    records: DataFrame, commits: DataFrame, group_name: str
) -> DataFrame:
    """Return deduplicated records that precede the group's last commit but were never committed.

    A running sum over offsets avoids a range join. Coverage starts at -1 below a partition's last
    commit and each commit adds 1 over its range, so offsets that stay negative were skipped. The
    sum is also evaluated at the start of every bitmap word that has records, giving a bitmask of
    skipped offsets per word that each record is then tested against.
    """
    group_commits = _filter_nonempty_commits(
        commits.filter(F.col("group_name") == group_name)
    )
    expected_ranges = group_commits.groupBy(*TOPIC_PARTITION).agg(
        F.lit(_MIN_OFFSET).alias("from_offset"),
        F.max("from_offset").alias("until_offset"),
    )
    word_start = F.expr(_WORD_START)
    word_key = [*TOPIC_PARTITION, "_word"]
    word_markers = records.select(
        *TOPIC_PARTITION, word_start.alias("msg_offset"), F.lit(0).alias("step")
    )
    deltas = (
        _coverage_deltas(group_commits, TOPIC_PARTITION, weight=1)
        .unionByName(_coverage_deltas(expected_ranges, TOPIC_PARTITION, weight=-1))
        .unionByName(word_markers)
    )
    prev_bit_skipped = (F.col("cover_before") < 0) & (F.col("msg_offset") != word_start)
    skip_masks = (
        _cumulative_coverage(deltas, TOPIC_PARTITION)
        .filter((F.col("cover") < 0) != prev_bit_skipped)
        .groupBy(*TOPIC_PARTITION, word_start.alias("_word"))
        .agg(F.expr(f"bit_xor(shiftleft(-1L, {_BIT_IN_WORD}))").alias("_skipped"))
    )
    return (
        lookup_join(
            records.withColumn("_word", word_start),
            materialize(skip_masks),
            word_key,
            "inner",
        )
        .filter(f"bit_get(_skipped, {_BIT_IN_WORD}) = 1")
        .select(records.columns)
        .dropDuplicates(POSITION)
    )


def _filter_nonempty_commits(commits: DataFrame) -> DataFrame:
    return commits.filter(F.col("from_offset") < F.col("until_offset"))


def _coverage_deltas(ranges: DataFrame, keys: Sequence[str], weight: int) -> DataFrame:
    """Explode each range into coverage deltas: ``weight`` at its start, ``-weight`` at its end."""

    def build_delta(offset_column: str, delta: int) -> Column:
        return F.struct(
            F.col(offset_column).alias("msg_offset"), F.lit(delta).alias("step")
        )

    deltas = F.array(
        build_delta("from_offset", weight), build_delta("until_offset", -weight)
    )
    return ranges.select(*keys, F.inline(deltas))


def _cumulative_coverage(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return running sums of deltas before (``cover_before``) and at (``cover``) each offset."""
    net_deltas = deltas.groupBy(*keys, "msg_offset").agg(F.sum("step").alias("step"))
    coverage = with_preceding_aggregates(
        net_deltas,
        keys,
        "msg_offset",
        position_block("msg_offset"),
        cover_before=sum_of(F.col("step")),
    )
    return coverage.withColumn("cover", F.col("cover_before") + F.col("step"))


def _classify_coverage(coverage: Column) -> Column:
    return F.when(coverage == 0, "gap").when(coverage == 1, "once").otherwise("replay")

"""Archive an at-least-once stream, deduplicating records by topic, partition and offset."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from longshore.frames import create_report_df
from longshore.layout import Layout
from longshore.names import Table
from longshore.records import POSITION, TOPIC_PARTITION
from longshore.sources.topics import FILTER_TERMS, build_partition_predicate
from longshore.streaming.batches import Batch, Schedule, commit_batch, run_batches
from longshore.warehouses.parquet import ParquetWarehouse

_OFFSET_RANGE_SCHEMA = "topic string, partition_no int, first long, last long"


def archive_deduplicated(
    source: DataFrame, warehouse: ParquetWarehouse, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Store each (topic, partition, offset) once, regardless of late or repeated redelivery.

    Batches are deduplicated against the archive itself, so there is no streaming state to grow or
    expire. Archive files are sorted by that key, which lets a batch skip data outside its offset
    range in each partition.
    """

    def load_batch(batch: Batch) -> None:
        existing_df = _filter_stored_by_offset_range(
            batch.rows, warehouse.read(table).select(POSITION)
        )
        new_df = batch.rows.dropDuplicates(POSITION).join(existing_df, POSITION, "anti")
        commit_batch(batch, warehouse, {table: new_df.sortWithinPartitions(POSITION)})

    warehouse.create_table(table, source.schema, Layout(append_only=True))
    return run_batches(source, load_batch, schedule)


def _filter_stored_by_offset_range(
    batch_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Filter stored records to the batch's offset range in each topic partition.

    A bounded predicate is pushed down to the file scan. If there are too many partitions for one
    term each, a broadcast semi join applies the exact ranges.
    """
    bounds_df = batch_df.groupBy(TOPIC_PARTITION).agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    ranges = sorted(bounds_df.collect())
    ranges_per_term = math.ceil(len(ranges) / FILTER_TERMS)
    terms = (
        _build_offset_range_predicate(ranges[i : i + ranges_per_term])
        for i in range(0, len(ranges), ranges_per_term)
    )
    candidates_df = stored_df.filter(" OR ".join(terms))
    if ranges_per_term == 1:
        return candidates_df
    ranges_df = create_report_df(stored_df.sparkSession, ranges, _OFFSET_RANGE_SCHEMA)
    partition_conditions = [
        candidates_df[name] == ranges_df[name] for name in TOPIC_PARTITION
    ]
    is_in_range = candidates_df["msg_offset"].between(
        ranges_df["first"], ranges_df["last"]
    )
    return candidates_df.join(
        F.broadcast(ranges_df), [*partition_conditions, is_in_range], "semi"
    )


def _build_offset_range_predicate(spans: Sequence[Row]) -> str:
    topics, partition_numbers, first_offsets, last_offsets = zip(*spans)
    partition_predicate = build_partition_predicate(zip(topics, partition_numbers))
    return f"{partition_predicate} AND msg_offset >= {min(first_offsets)}L AND msg_offset <= {max(last_offsets)}L"

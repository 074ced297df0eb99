"""Commit consumer offsets with each batch so that audits and other loaders can read them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.frames import create_report_df
from longshore.operators.offsets import offset_ranges, resume_offsets
from longshore.records import COMMIT_SCHEMA
from longshore.sources.topics import Offsets
from longshore.streaming.batches import Batch, commit_batch
from longshore.warehouses.base import RowsByTable, Warehouse

OFFSET_COMMITS = "offset_commits"


def get_stored_offsets(commits_df: DataFrame, group_name: str) -> Offsets:
    """Return the group's resume offset for each topic partition it has committed offsets for."""
    offsets_df = resume_offsets(commits_df.filter(F.col("group_name") == group_name))
    return {
        (row.topic, row.partition_no): row.resume_offset for row in offsets_df.collect()
    }


class ReaderGroup:
    """A consumer group whose offset ranges are stored in the warehouse's ``offset_commits`` table.

    Records must arrive in offset order within each partition, as they do from a broker. Only one
    loader may use a group name at a time.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        warehouse.create_table(OFFSET_COMMITS, StructType.fromDDL(COMMIT_SCHEMA))
        self._warehouse, self._name = warehouse, name
        self.offsets = dict(get_stored_offsets(warehouse.read(OFFSET_COMMITS), name))

    def commit(self, batch: Batch, rows_by_table: RowsByTable) -> None:
        """Commit a batch's rows with its offset ranges, each starting where the previous ended."""
        ranges = {}
        for offset_range in offset_ranges(batch.rows).drop("null_values").collect():
            partition = offset_range.topic, offset_range.partition_no
            start = self.offsets.get(partition, offset_range.from_offset)
            if start < offset_range.until_offset:
                ranges[partition] = start, offset_range.until_offset
        now = datetime.now(UTC).replace(tzinfo=None)
        commits = [
            (self._name, *partition, *offset_range, now)
            for partition, offset_range in ranges.items()
        ]
        commits_df = create_report_df(
            self._warehouse.spark, commits, COMMIT_SCHEMA
        ).coalesce(1)
        commit_batch(
            batch, self._warehouse, {**rows_by_table, OFFSET_COMMITS: commits_df}
        )
        self.offsets |= {partition: end for partition, (_, end) in ranges.items()}

"""Process a stream in micro-batches with exactly-once commits.

Spark checkpoints a batch as complete only after its handler returns, and replays the batch if
anything fails before then. Each batch has a load ID that is stable across replays, and a table
accepts each load ID only once.
"""

from __future__ import annotations

import contextlib
import functools
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from longshore.files import SharedPath
from longshore.frames import cached, observe_row_count
from longshore.warehouses.base import RowsByTable, Warehouse


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. A restarted job resumes from it.
        interval: Trigger interval for a job that runs until it is stopped.
        drain: Process all currently available data and return, ignoring ``interval``.
        cache: Cache each batch on the executors while it is loaded. Some jobs read a batch more
            than once, which is cheap for files but adds load on a broker.
    """

    checkpoint: str
    interval: timedelta = timedelta(seconds=60)
    drain: bool = False
    cache: bool = False


@dataclass(frozen=True)
class Batch:
    """A non-empty micro-batch. Batch numbers reset with a new checkpoint; load IDs stay unique."""

    rows: DataFrame
    number: int
    load_id: str
    record_count: int

    @property
    def notes(self) -> dict[str, int]:
        """Metadata recorded with the batch's commit."""
        return {"batch_no": self.number, "record_count": self.record_count}


def run_batches(
    stream_df: DataFrame, handler: Callable[[Batch], object], schedule: Schedule
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each non-empty batch and stops if it raises."""
    errors: list[Exception] = []

    @functools.cache
    def get_query_id() -> str:
        metadata_path = (
            SharedPath(stream_df.sparkSession, schedule.checkpoint) / "metadata"
        )
        return json.loads(metadata_path.read_text())["id"]

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        try:
            with cached(batch_df) if schedule.cache else contextlib.nullcontext():
                if record_count := _count_rows(batch_df):
                    handler(
                        Batch(
                            batch_df,
                            batch_no,
                            f"{get_query_id()}-{batch_no:010d}",
                            record_count,
                        )
                    )
        except Exception as error:
            errors.append(error)
            raise

    interval_trigger = {
        "processingTime": f"{schedule.interval // timedelta(milliseconds=1)} milliseconds"
    }
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", schedule.checkpoint)
        .trigger(**({"availableNow": True} if schedule.drain else interval_trigger))
        .start()
    )
    if schedule.drain:
        try:
            query.awaitTermination()
        except StreamingQueryException as query_error:
            if errors:
                raise errors[0] from query_error
            raise
        finally:
            query.stop()
    return query


def commit_batch(
    batch: Batch, warehouse: Warehouse, rows_by_table: RowsByTable
) -> None:
    """Stage each table's rows and commit them atomically with the batch's record count."""
    warehouse.load_together(rows_by_table, batch.load_id, batch.notes)


def _count_rows(df: DataFrame) -> int:
    """Count rows in a single stage, unlike ``DataFrame.count``."""
    observed_df, observation = observe_row_count(df.select())
    observed_df.write.format("noop").mode("append").save()
    return observation.get["rows"]

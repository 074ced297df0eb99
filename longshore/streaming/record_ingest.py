"""Load streams of records or COPY lines into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from longshore.layout import Layout
from longshore.loading.quarantine import create_target_and_reject_tables
from longshore.names import Names, Table
from longshore.operators.copy_lines import validate_lines
from longshore.operators.offsets import offset_ranges
from longshore.operators.screening import ValidatedRows
from longshore.sources.topics import filter_from_offsets, subscribe
from longshore.streaming.batches import Batch, Schedule, commit_batch, run_batches
from longshore.streaming.positions import get_stored_offsets
from longshore.warehouses.base import Warehouse


def ingest_rows(
    source: DataFrame, warehouse: Warehouse, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append a stream's rows unchanged, creating the table if it does not exist."""
    warehouse.create_table(table, source.schema)
    return run_batches(
        source,
        lambda batch: commit_batch(batch, warehouse, {table: batch.rows}),
        schedule,
    )


def ingest_screened(
    validated: ValidatedRows,
    warehouse: Warehouse,
    table: Table,
    schedule: Schedule,
    layout: Layout = Layout(),
) -> StreamingQuery:
    """Commit each batch's valid and rejected rows atomically, creating both tables if needed."""
    create_target_and_reject_tables(validated, warehouse, table, layout)

    def load_batch(batch: Batch) -> None:
        commit_batch(batch, warehouse, {table: ValidatedRows(batch.rows)})

    return run_batches(validated.rows, load_batch, schedule)


def ingest_copy_lines(
    source: DataFrame,
    schema: StructType,
    warehouse: Warehouse,
    table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Decode and load COPY ``line_text``, retaining ``file_name`` on valid and rejected rows."""
    validated = validate_lines(source, schema, "line_text", keep=["file_name"])
    return ingest_screened(validated, warehouse, table, schedule)


def ingest_with_offset_ledger(
    source: DataFrame,
    warehouse: Warehouse,
    table: Table,
    ledger_table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Append each batch's records, plus counts and offsets per topic partition, in one commit."""

    def build_outputs(records_df: DataFrame, batch_no: int) -> dict[Table, DataFrame]:
        ranges_df = offset_ranges(records_df).withColumn(
            "batch_no", F.lit(batch_no).cast("bigint")
        )
        return {table: records_df, ledger_table: ranges_df}

    def load_batch(batch: Batch) -> None:
        commit_batch(batch, warehouse, build_outputs(batch.rows, batch.number))

    for name, df in build_outputs(source, 0).items():
        warehouse.create_table(name, df.schema)
    return run_batches(source, load_batch, schedule)


def ingest_from_offsets(
    source: DataFrame,
    topics: Names,
    commits_df: DataFrame,
    group_name: str,
    warehouse: Warehouse,
    table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Resume ingestion from a consumer group's highest committed offset in each partition.

    Partitions without a commit start at the earliest offset. After that, the schedule's checkpoint
    tracks progress. File sources skip consumed data using file statistics; for a Kafka source, pass
    the same ``get_stored_offsets`` result as its ``start``.
    """
    unconsumed_df = filter_from_offsets(
        subscribe(source, topics), get_stored_offsets(commits_df, group_name)
    )
    return ingest_rows(unconsumed_df, warehouse, table, schedule)

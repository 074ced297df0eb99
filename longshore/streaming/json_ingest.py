"""Load JSON messages from topics into tables, quarantining invalid records in a reject table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from longshore.functions.value_parsing import parse_utc_second
from longshore.layout import Layout, Range
from longshore.loading.json_tables import Infer, NewKeys, validate_with_inferred_schema
from longshore.loading.quarantine import create_target_and_reject_tables
from longshore.names import Names, Table, TableName
from longshore.operators.json_rows import json_field, validate_json
from longshore.operators.json_schema import infer_schema
from longshore.operators.screening import ValidatedRows
from longshore.records import POSITION
from longshore.sources.topics import filter_from_offsets, subscribe
from longshore.streaming.batches import Batch, Schedule, commit_batch, run_batches
from longshore.streaming.positions import ReaderGroup
from longshore.streaming.record_ingest import ingest_screened
from longshore.warehouses.base import Warehouse

EVENT_TIME = "event_time"


def ingest_json(
    source: DataFrame,
    topics: Names,
    schema: StructType,
    warehouse: Warehouse,
    table: Table,
    schedule: Schedule,
    layout: Layout = Layout(),
    *,
    group_name: str | None = None,
) -> StreamingQuery:
    """Load messages from comma-separated topics into a table with an explicit schema.

    If ``group_name`` is set, rows retain their topic, partition and offset. Each commit also stores
    the batch's offset ranges for that group, and ingestion resumes from its committed offsets.
    """

    def validate(df: DataFrame) -> ValidatedRows:
        return validate_json(df, schema, keep=POSITION if group_name else ())

    records_df = subscribe(source, topics)
    if not group_name:
        return ingest_screened(validate(records_df), warehouse, table, schedule, layout)
    create_target_and_reject_tables(validate(records_df), warehouse, table, layout)
    return _ingest(records_df, validate, warehouse, table, schedule, group_name)


def ingest_inferred_json(
    source: DataFrame,
    topics: Names,
    warehouse: Warehouse,
    table: Table,
    schedule: Schedule,
    layout: Layout = Layout(),
    *,
    new_keys: NewKeys = "error",
    infer: Infer = infer_schema,
    group_name: str | None = None,
) -> StreamingQuery:
    """Load messages using schema inference. The first non-empty batch defines the table schema.

    The schema is inferred for each batch and matched to the table's columns by name; see
    ``validate_with_inferred_schema`` for ``new_keys``. With ``infer=text_schema`` all columns are
    strings, which avoids type mismatches. ``group_name`` commits offsets as in ``ingest_json``.
    """

    def validate_and_create_tables(df: DataFrame) -> ValidatedRows:
        validated = validate_with_inferred_schema(
            df, warehouse, table, new_keys, layout, infer
        )
        create_target_and_reject_tables(validated, warehouse, table)
        return validated

    return _ingest(
        subscribe(source, topics),
        validate_and_create_tables,
        warehouse,
        table,
        schedule,
        group_name,
    )


def _ingest(
    records_df: DataFrame,
    validate: Callable[[DataFrame], ValidatedRows],
    warehouse: Warehouse,
    table: Table,
    schedule: Schedule,
    group_name: str | None,
) -> StreamingQuery:
    group = ReaderGroup(warehouse, group_name) if group_name else None

    def load_batch(batch: Batch) -> None:
        rows_by_table = {table: validate(batch.rows)}
        if group:
            group.commit(batch, rows_by_table)
        else:
            commit_batch(batch, warehouse, rows_by_table)

    return run_batches(
        filter_from_offsets(records_df, group.offsets if group else {}),
        load_batch,
        schedule,
    )


def ingest_per_topic(
    source: DataFrame,
    schemas: Mapping[str, StructType],
    warehouse: Warehouse,
    schedule: Schedule,
) -> StreamingQuery:
    """Load each topic, in order, into a table of the same name, using one commit per batch."""

    def validate_by_topic(df: DataFrame) -> dict[TableName, ValidatedRows]:
        return {
            TableName(warehouse.namespace, topic): validate_json(
                subscribe(df, [topic]), schema
            )
            for topic, schema in schemas.items()
        }

    def load_batch(batch: Batch) -> None:
        commit_batch(batch, warehouse, validate_by_topic(batch.rows))

    for table, validated in validate_by_topic(source).items():
        create_target_and_reject_tables(validated, warehouse, table)
    return run_batches(subscribe(source, schemas.keys()), load_batch, schedule)


def ingest_by_event_time(
    source: DataFrame,
    topics: Names,
    time_key: str,
    ranges: list[Range],
    warehouse: Warehouse,
    table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Store raw records, range-partitioned by the UTC event time in the JSON field ``time_key``.

    No watermark is applied, so late records are always written to their matching partition. Records
    with a missing or unparseable timestamp go to the default partition.
    """
    time_field = json_field(time_key, "string", StringType())
    validated = validate_json(
        subscribe(source, topics), StructType([time_field]), keep=source.columns
    )
    parsed_df = validated.rows.withColumn(
        time_field.name, parse_utc_second(F.col(time_field.name))
    )
    validated_events = ValidatedRows(
        parsed_df.withColumnRenamed(time_field.name, EVENT_TIME)
    )
    layout = Layout(partition_by=EVENT_TIME, ranges=ranges)
    return ingest_screened(validated_events, warehouse, table, schedule, layout)

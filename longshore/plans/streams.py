"""Streaming ingestion jobs that read a stored table and run until all input is processed.

Most jobs stream the table's files directly. Jobs that exercise cross-batch behavior replay the
table in three deliveries, restarting from the checkpoint and warehouse state for each one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.files import work_folder
from longshore.layout import PARTITION_NAME, calendar_ranges
from longshore.loading.quarantine import read_rejects
from longshore.operators.json_rows import describe_json_table
from longshore.operators.json_schema import text_schema
from longshore.operators.offsets import compute_consumer_lag
from longshore.operators.screening import REASON
from longshore.plans.common import (
    DELIVERED_POSTING_SCHEMA,
    NULL_SEGMENT,
    PLANNED_SEGMENTS,
    amount_total,
    union_with_labels,
    create_warehouse,
)
from longshore.records import POSITION, TOPIC_PARTITION
from longshore.sources.copy_files import read_segment_files
from longshore.sources.replay import Replay
from longshore.sources.tables import read_table, stream_table
from longshore.sources.topics import subscribe
from longshore.streaming import json_ingest, record_ingest
from longshore.streaming.archive import archive_deduplicated
from longshore.streaming.batches import Schedule
from longshore.streaming.latest import ingest_latest
from longshore.streaming.positions import OFFSET_COMMITS
from longshore.streaming.segment_export import export_segment_batches
from longshore.warehouses.parquet import ParquetWarehouse

_PAYMENT_SCHEMA = StructType().add("id", "long").add("amount", "double")
_NAMED_PAYMENT_SCHEMA = StructType([*_PAYMENT_SCHEMA]).add("name", "string")
_REFUND_SCHEMA = StructType([*_PAYMENT_SCHEMA]).add("payment_id", "long")


def stream_json_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments and refunds into one table, staging and committing each micro-batch."""
    return (
        _ingest_payments(spark, data_dir)
        .read("payments")
        .select("amount", "id", "name")
    )


def stream_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment load's rejected records with their broker position and reject reason."""
    rejected_df = read_rejects(_ingest_payments(spark, data_dir), "payments")
    return rejected_df.select(*POSITION, "msg_value", REASON)


def stream_topic_fanout_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments and refunds into separate tables with a single commit per micro-batch."""
    warehouse = create_warehouse(spark)
    schemas = {"payments": _PAYMENT_SCHEMA, "refunds": _REFUND_SCHEMA}
    stream_df = stream_table(spark, data_dir, "topic_records")
    json_ingest.ingest_per_topic(
        stream_df, schemas, warehouse, _drain_schedule(warehouse)
    )
    return union_with_labels(dict(zip(schemas, warehouse.snapshot(*schemas))))


def stream_late_rows_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition payments by event date, regardless of how late they arrive."""
    daily_ranges = calendar_ranges(
        [date(2025, 6, 21) + timedelta(n) for n in range(11)], "p%Y_%m_%d"
    )
    warehouse = create_warehouse(spark)
    stream_df = stream_table(spark, data_dir, "topic_records")
    json_ingest.ingest_by_event_time(
        stream_df,
        "payments",
        "ts",
        daily_ranges,
        warehouse,
        "payments",
        _drain_schedule(warehouse),
    )
    partitioned_df = warehouse.read_placed("payments")
    return partitioned_df.select(
        PARTITION_NAME, "partition_no", "msg_offset", json_ingest.EVENT_TIME
    )


def stream_from_stored_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume three topics from the offsets committed by the ``warehouse_loader`` group."""
    warehouse = create_warehouse(spark)
    record_ingest.ingest_from_offsets(
        stream_table(spark, data_dir, "topic_records"),
        "payments,refunds,devices",
        read_table(spark, data_dir, "offset_commits"),
        "warehouse_loader",
        warehouse,
        "records",
        _drain_schedule(warehouse),
    )
    return warehouse.read("records").select(*POSITION, "msg_key", "msg_value")


def stream_published_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a JSON load in a second loader using only the offsets published by the first.

    Returns the committed offset coverage and loaded, rejected and pending counts per topic partition.
    """
    topics = "payments,refunds"
    warehouse = create_warehouse(spark)
    records_df = subscribe(read_table(spark, data_dir, "topic_records"), topics)
    string_schema = StructType.fromDDL("id string, amount string, name string")
    with Replay(records_df, deliveries=4, by_offset=True) as replay:
        for _, loader in zip(replay, ("first", "first", "second", "second")):
            schedule = Schedule(f"{warehouse.root}/{loader}-checkpoint", drain=True)
            ingest_args = (
                replay.stream,
                topics,
                string_schema,
                warehouse,
                "messages",
                schedule,
            )
            json_ingest.ingest_json(*ingest_args, group_name="json_loader")
    tables = OFFSET_COMMITS, "messages", warehouse.reject_table("messages")
    commits_df, loaded_df, rejected_df = warehouse.snapshot(*tables)
    offset_count = F.col("until_offset").cast("decimal(20)") - F.col("from_offset")
    metric_dfs = {
        "covered_offsets": commits_df.withColumn("n", offset_count),
        "loaded_rows": loaded_df.select(*TOPIC_PARTITION, F.lit(1).alias("n")),
        "rejected_rows": rejected_df.select(*TOPIC_PARTITION, F.lit(1).alias("n")),
        "pending_records": compute_consumer_lag(records_df, commits_df).withColumn(
            "n", F.col("pending_records")
        ),
    }
    totals = (
        F.sum(F.when(F.col("figure") == name, F.col("n")).otherwise(0))
        .try_cast("long")
        .alias(name)
        for name in metric_dfs
    )
    offset_bounds = F.min("from_offset").alias("from_offset"), F.max(
        "until_offset"
    ).alias("until_offset")
    return (
        union_with_labels(metric_dfs, "figure")
        .groupBy(TOPIC_PARTITION)
        .agg(*offset_bounds, *totals)
    )


def stream_segment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each micro-batch as per-segment COPY files, hashed by message key; return all lines."""
    folder = work_folder(spark, "export")
    mask = "records_<SEGID>.txt"
    export_segment_batches(
        stream_table(spark, data_dir, "topic_records").select("msg_key", "msg_value"),
        "msg_key",
        PLANNED_SEGMENTS,
        f"{folder}/batches",
        mask,
        Schedule(f"{folder}/checkpoint", drain=True),
        null_segment=NULL_SEGMENT,
    )
    return read_segment_files(spark, f"{folder}/batches", mask)


def stream_inferred_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments and refunds with an inferred schema and describe the resulting table.

    The first batch creates the table. Later batches match columns by name and add a column for each
    new key. Values with a mismatched type go to a separate column, so every JSON object loads.
    """
    topics = "payments,refunds"
    warehouse = _run_replay(
        subscribe(read_table(spark, data_dir, "topic_records"), topics),
        lambda stream_df, warehouse, schedule: json_ingest.ingest_inferred_json(
            stream_df, topics, warehouse, "messages", schedule, new_keys="widen"
        ),
    )
    return _describe_if_created(warehouse, "messages")


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments as strings, adding a column per new key; return non-null and null counts."""
    warehouse = _run_replay(
        subscribe(read_table(spark, data_dir, "topic_records"), "payments"),
        lambda stream_df, warehouse, schedule: json_ingest.ingest_inferred_json(
            stream_df,
            "payments",
            warehouse,
            "payments",
            schedule,
            new_keys="add",
            infer=text_schema,
        ),
    )
    field_stats_df = _describe_if_created(warehouse, "payments")
    return field_stats_df.select("field_name", "filled_rows", "null_rows")


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all records with a per-batch offset ledger; aggregate the ledger by topic partition."""
    warehouse = _run_replay(
        read_table(spark, data_dir, "topic_records"),
        lambda stream_df, warehouse, schedule: record_ingest.ingest_with_offset_ledger(
            stream_df, warehouse, "records", "batches", schedule
        ),
    )
    return (
        warehouse.read("batches")
        .groupBy(TOPIC_PARTITION)
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("null_values").alias("null_values"),
            F.min("from_offset").alias("from_offset"),
            F.max("until_offset").alias("until_offset"),
        )
    )


def stream_dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics, deduplicating by topic, partition and offset, and return the archive."""
    warehouse = _run_replay(
        read_table(spark, data_dir, "topic_records"),
        lambda stream_df, warehouse, schedule: archive_deduplicated(
            stream_df, warehouse, "archive", schedule
        ),
    )
    return warehouse.read("archive")


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest payment and device message per key, treating null values as tombstones."""
    topics = "payments,devices"
    warehouse = _run_replay(
        subscribe(read_table(spark, data_dir, "topic_records"), topics),
        lambda stream_df, warehouse, schedule: ingest_latest(
            stream_df, topics, warehouse, "latest", schedule
        ),
    )
    return warehouse.read("latest").select(
        "topic", "msg_key", "appended_at", "msg_value"
    )


def stream_copy_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of COPY lines and return the loaded and rejected row counts per file."""
    warehouse = _run_replay(
        read_table(spark, data_dir, "copy_lines"),
        lambda stream_df, warehouse, schedule: record_ingest.ingest_copy_lines(
            stream_df, DELIVERED_POSTING_SCHEMA, warehouse, "postings", schedule
        ),
    )
    loaded_df, rejected_df = warehouse.snapshot("postings", "postings_rejects")
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col(REASON).isNull()).alias("loaded_rows"),
            F.count(REASON).alias("rejected_rows"),
            amount_total(),
        )
    )


def _drain_schedule(warehouse: ParquetWarehouse) -> Schedule:
    return Schedule(f"{warehouse.root}/checkpoint", drain=True)


def _ingest_payments(spark: SparkSession, data_dir: str) -> ParquetWarehouse:
    warehouse = create_warehouse(spark)
    stream_df = stream_table(spark, data_dir, "topic_records")
    json_ingest.ingest_json(
        stream_df,
        "payments,refunds",
        _NAMED_PAYMENT_SCHEMA,
        warehouse,
        "payments",
        _drain_schedule(warehouse),
    )
    return warehouse


def _run_replay(
    df: DataFrame, ingest: Callable[[DataFrame, ParquetWarehouse, Schedule], object]
) -> ParquetWarehouse:
    """Run the ingestion job once per delivery, restarting from persisted state each time."""
    warehouse = create_warehouse(df.sparkSession)
    with Replay(df) as replay:
        for _ in replay:
            reopened_warehouse = ParquetWarehouse(df.sparkSession, str(warehouse.root))
            ingest(
                replay.stream, reopened_warehouse, _drain_schedule(reopened_warehouse)
            )
    return warehouse


def _describe_if_created(warehouse: ParquetWarehouse, table: str) -> DataFrame:
    """Describe the table's fields, or return no rows if an empty stream never created it."""
    df = (
        warehouse.read(table)
        if warehouse.table_exists(table)
        else warehouse.spark.range(0)
    )
    return describe_json_table(df)

"""Reconciliation, repair and maintenance jobs for previously loaded tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.frames import materialize
from longshore.layout import Layout
from longshore.loading import maintenance
from longshore.loading.backfill import stage_extracts
from longshore.loading.quarantine import load_with_quarantine
from longshore.operators.json_rows import validate_json, screen_json_leniently
from longshore.operators.offsets import find_skipped_records
from longshore.operators.placement import summarize_segment_moves
from longshore.operators.reconcile import compare_checksums, reconcile
from longshore.operators.screening import REASON
from longshore.operators.segments import SEGMENT_ID
from longshore.plans.common import (
    STORED_SEGMENTS,
    create_warehouse,
    create_warehouse_with_empty_table,
    create_warehouse_with_rows,
)
from longshore.records import POSITION
from longshore.sources.tables import read_table
from longshore.sources.topics import subscribe

EXPANDED_SEGMENTS = 36
SMALL_LOAD_ROWS = 10_000_000

_POSTING_VALUE_COLUMNS = ["account_id", "branch", "posted_at", "amount", "memo"]
_POSTING_COLUMNS = ["posting_id", *_POSTING_VALUE_COLUMNS]


def source_target_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report postings that are missing, extra or changed in the target, or differ in row count."""
    source = read_table(spark, data_dir, "postings")
    target = read_table(spark, data_dir, "stored_postings")
    return reconcile(source, target, "posting_id", _POSTING_VALUE_COLUMNS)


def daily_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and stored postings by daily checksum, without shuffling individual rows."""
    source, target = (
        read_table(spark, data_dir, name).withColumn(
            "posted_on", F.col("posted_at").cast("date")
        )
        for name in ("postings", "stored_postings")
    )
    return compare_checksums(source, target, "posted_on", _POSTING_COLUMNS)


def small_load_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each postings extract, compact the small loads into one, and return the table."""
    postings = read_table(spark, data_dir, "postings")
    warehouse = create_warehouse_with_empty_table("postings", postings)
    for load in stage_extracts(postings, warehouse, "postings", "extract_no"):
        load.commit()
    maintenance.compact_loads(warehouse, "postings", SMALL_LOAD_ROWS)
    return warehouse.read("postings")


def missing_rows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill postings missing from the stored table. Runs twice to demonstrate idempotency."""

    def read_with_backfill_flag(table: str, backfilled: bool) -> DataFrame:
        postings = read_table(spark, data_dir, table)
        return postings.select(*_POSTING_COLUMNS, F.lit(backfilled).alias("backfilled"))

    stored = read_with_backfill_flag("stored_postings", False)
    source = read_with_backfill_flag("postings", True)
    warehouse = create_warehouse_with_rows("postings", stored, Layout(append_only=True))
    for _ in range(2):
        maintenance.backfill_missing(source, warehouse, "postings", "posting_id")
    return warehouse.read("postings")


def replay_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored table to deduplicate identical postings, keeping the earliest loaded."""
    stored = read_table(spark, data_dir, "stored_postings").select(
        *_POSTING_COLUMNS, "load_id"
    )
    warehouse = create_warehouse_with_rows("postings", stored, Layout(append_only=True))
    maintenance.deduplicate_table(
        warehouse, "postings", _POSTING_COLUMNS, keep_least="load_id"
    )
    return warehouse.read("postings")


def staged_upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest update into the accounts table. The commit is idempotent."""
    accounts = read_table(spark, data_dir, "accounts")
    warehouse = create_warehouse_with_rows(
        "accounts", accounts.select("account_id", "account_name", "branch", "parent_id")
    )
    warehouse.add_columns(
        "accounts", StructType.fromDDL("update_id bigint, change_kind string")
    )
    updates = read_table(spark, data_dir, "account_updates")
    staged_loads = maintenance.stage_upsert(
        updates,
        warehouse,
        "accounts",
        keys="account_id",
        order_by="changed_at,update_id",
    )
    warehouse.commit(*staged_loads)
    warehouse.commit(*staged_loads)
    warehouse.drop_replaced("accounts")
    return warehouse.read("accounts")


def misplaced_rows_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings onto their stored segments, then move each to its account's segment."""
    stored = read_table(spark, data_dir, "stored_postings")
    layout = Layout("account_id", segments=STORED_SEGMENTS)
    warehouse = create_warehouse_with_empty_table(
        "postings", stored.drop("stored_segment"), layout
    )
    as_stored = stored.withColumnRenamed("stored_segment", SEGMENT_ID).hint(
        "rebalance", SEGMENT_ID
    )
    warehouse.append(as_stored, "postings", routed=True)
    maintenance.repair_placement(warehouse, "postings")
    repaired = warehouse.read_placed("postings")
    return repaired.select(
        "posting_id", "account_id", "load_id", SEGMENT_ID, maintenance.MOVED_FROM
    )


def cluster_expansion_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute postings over 36 segments and report row movement from old to new segments."""
    stored = read_table(spark, data_dir, "stored_postings")
    warehouse = create_warehouse_with_rows(
        "postings", stored, Layout("account_id", segments=EXPANDED_SEGMENTS)
    )
    move_summary = summarize_segment_moves(
        warehouse.read_placed("postings"), "stored_segment", "account_id"
    )
    return move_summary.withColumnRenamed("key_count", "account_count")


def skipped_batch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill records the loader permanently skipped. Runs twice to demonstrate idempotency."""
    records = read_table(spark, data_dir, "topic_records").select(
        *POSITION, "msg_key", "msg_value"
    )
    commits = read_table(spark, data_dir, "offset_commits")
    skipped = materialize(find_skipped_records(records, commits, "warehouse_loader"))
    warehouse = create_warehouse_with_empty_table("recovered", skipped)
    for _ in range(2):
        maintenance.backfill_missing(skipped, warehouse, "recovered", POSITION)
    return warehouse.read("recovered")


def reject_retry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments with strict validation, then retry the rejects, allowing quoted numbers.

    Returns every payment: loaded rows with their values and rejected rows with their ``reason``.
    """
    payments = subscribe(read_table(spark, data_dir, "topic_records"), "payments")
    warehouse = create_warehouse(spark)
    schema = StructType.fromDDL("id bigint, amount double")
    load_with_quarantine(validate_json(payments, schema), warehouse, "payments")
    maintenance.retry_rejects(
        warehouse, "payments", partial(screen_json_leniently, schema=schema)
    )
    loaded, rejected = warehouse.snapshot(
        "payments", warehouse.reject_table("payments")
    )
    return loaded.unionByName(rejected.select(REASON), allowMissingColumns=True)

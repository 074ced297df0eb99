"""Recovery drills that abort loads or inject failures to show no rows are lost or duplicated."""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshore.errors import LoadError, LoadTimeoutError, NotStagedError
from longshore.files import work_folder
from longshore.frames import create_report_df
from longshore.functions.copy_text import DELIMITER, LINE_END
from longshore.loading.backfill import stage_extracts
from longshore.loading.connections import stage_via_copy
from longshore.plans.common import (
    amount_total,
    control_totals,
    row_count,
    split_at_extract,
    create_warehouse_with_empty_table,
    create_warehouse_with_rows,
)
from longshore.sinks.copy_attempt import ATTEMPT_PROPERTY
from longshore.sinks.landing import LandingConnection
from longshore.sources.replay import Replay
from longshore.sources.tables import read_table
from longshore.streaming.batches import Batch, Schedule, commit_batch, run_batches
from longshore.streaming.record_ingest import ingest_rows
from longshore.warehouses.base import bulk_append
from longshore.warehouses.parquet import ParquetLoad, ParquetWarehouse

_MIN_PARTITIONS = 4
_SHORT_TIMEOUT = timedelta(seconds=2)


class PlannedFailure(LoadError):
    """A failure raised deliberately by a recovery drill."""


class BreakingConnection(LandingConnection):
    """Fails halfway through the write containing the given row, on the first attempt only."""

    def __init__(self, row_id: int, failure_count: Accumulator, folder_uri: str):
        super().__init__(folder_uri)
        self._row_id, self._breaks = row_id, failure_count
        self._first_attempt = (
            TaskContext.get().getLocalProperty(ATTEMPT_PROPERTY) == "1"
        )

    def write(self, data: memoryview) -> None:
        if self._first_attempt and _contains_row(data, self._row_id):
            super().write(data[: len(data) // 2])
            self._breaks.add(1)
            raise PlannedFailure("the connection broke off")
        super().write(data)


class HangingConnection(LandingConnection):
    """Blocks the write containing the given row until cancelled, on every attempt."""

    def __init__(self, row_id: int, folder_uri: str):
        super().__init__(folder_uri)
        self._row_id = row_id
        self._cancelled = threading.Event()

    def write(self, data: memoryview) -> None:
        if _contains_row(data, self._row_id):
            self._cancelled.wait()
            raise PlannedFailure("the statement was cancelled")
        super().write(data)

    def cancel(self) -> None:
        self._cancelled.set()


class FailingCommitWarehouse(ParquetWarehouse):
    """Fails the next commit at ``failing_table``, after attaching the preceding loads."""

    failing_table: str | None = None

    def _attach(self, load: ParquetLoad, locations: list[dict]) -> None:
        if load.table.name == self.failing_table:
            self.failing_table = None
            raise PlannedFailure(f"{load.table} is not available")
        super()._attach(load, locations)


def staged_load_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, abort, restage and commit a load, reporting what is visible in each phase."""
    existing_df, new_df = split_at_extract(
        read_table(spark, data_dir, "postings"), first_new=5
    )
    warehouse = create_warehouse_with_rows("postings", existing_df)
    report = []

    def record_phase(phase: str) -> None:
        staging = (
            spark.table(warehouse.catalog_name(name))
            for name in warehouse.staging_tables()
        )
        staged_rows = sum(table.count() for table in staging)
        report.append((phase, *control_totals(warehouse.read("postings")), staged_rows))

    record_phase("before")
    aborted_load = warehouse.stage(new_df, "postings")
    record_phase("staged")
    aborted_load.abort()
    with _expect_failure(NotStagedError):
        aborted_load.commit()
    record_phase("aborted")
    load = warehouse.stage(new_df, "postings")
    record_phase("restaged")
    load.commit()
    record_phase("committed")
    schema = "phase string, visible_rows long, visible_amount decimal(22,2), staged_rows long"
    return create_report_df(spark, report, schema)


def chain_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a two-table commit on its second load, then retry with the same staged loads."""
    accounts = read_table(spark, data_dir, "accounts")
    is_root = F.col("parent_id").isNull()
    splits_by_table = {
        "accounts": (accounts.filter(is_root), accounts.filter(~is_root)),
        "postings": split_at_extract(
            read_table(spark, data_dir, "postings"), first_new=5
        ),
    }
    key_columns = {"accounts": "account_id", "postings": "posting_id"}
    warehouse = FailingCommitWarehouse(spark, str(work_folder(spark, "warehouse")))
    staged_loads, report = [], []
    for table, (existing_df, new_df) in splits_by_table.items():
        bulk_append(existing_df, warehouse, table)
        staged_loads.append(warehouse.stage(new_df, table))

    def record_phase(phase: str) -> None:
        for (table, key), df in zip(
            key_columns.items(), warehouse.snapshot(*key_columns)
        ):
            report.append(
                (phase, table, *df.agg(row_count(), F.count_distinct(key)).first())
            )

    record_phase("staged")
    warehouse.failing_table = "postings"
    with _expect_failure(PlannedFailure, has_rows=staged_loads[-1].rows_sent > 0):
        warehouse.commit(*staged_loads)
    record_phase("failed")
    warehouse.commit(*staged_loads)
    record_phase("committed")
    schema = "phase string, table_name string, row_count long, distinct_ids long"
    return create_report_df(spark, report, schema)


def retry_safe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail one partition's connection mid-write. Only its second attempt is published."""
    postings = read_table(spark, data_dir, "postings")
    df = _ensure_min_partitions(
        postings.select("posting_id", "account_id", "amount", "memo")
    )
    warehouse = create_warehouse_with_empty_table("postings", df)
    first_id = _first_posting_id(postings)
    failure_count = spark.sparkContext.accumulator(0)
    connection_factory = partial(BreakingConnection, first_id, failure_count)
    stage_via_copy(df, warehouse, "postings", receiver=connection_factory).commit()
    if first_id is not None and not failure_count.value:
        raise LoadError("the drill proves nothing: no connection broke")
    return warehouse.read("postings")


def load_deadline_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a healthy load, then one whose connection hangs and times out without adding rows."""
    postings = read_table(spark, data_dir, "postings")
    healthy_df, stalled_df = split_at_extract(postings, first_new=5)
    warehouse = create_warehouse_with_empty_table("postings", postings)

    def try_load(name: str, df: DataFrame, **copy_options: object) -> tuple:
        try:
            partitioned_df = _ensure_min_partitions(df)
            result = stage_via_copy(
                partitioned_df, warehouse, "postings", **copy_options
            ).commit()
            outcome = "committed" if result.rows_loaded else "empty"
        except LoadTimeoutError:
            outcome = "timed_out"
        return name, outcome, df.count(), warehouse.read("postings").count()

    connection_factory = partial(HangingConnection, _first_posting_id(stalled_df))
    report = [
        try_load("healthy", healthy_df),
        try_load(
            "stalled", stalled_df, timeout=_SHORT_TIMEOUT, receiver=connection_factory
        ),
    ]
    schema = "load_name string, outcome string, rows_offered long, target_rows long"
    return create_report_df(spark, report, schema)


def extract_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill halfway, with a load still staged, then rerun it from the start.

    Returns each extract's totals in the target table and the run that committed it.
    """
    postings = read_table(spark, data_dir, "postings")
    first_run = create_warehouse_with_empty_table("postings", postings)
    midpoint = postings.select("extract_no").distinct().count() // 2
    for index, load in enumerate(
        stage_extracts(postings, first_run, "postings", "extract_no")
    ):
        if index == midpoint:
            break
        first_run.commit(load, notes={"run_no": 1})

    second_run = ParquetWarehouse(spark, str(first_run.root))
    for load in stage_extracts(postings, second_run, "postings", "extract_no"):
        second_run.commit(load, notes={"run_no": 2})

    runs_df = second_run.ledger.history().select(
        F.substring_index("load_id", "=", -1).cast("int").alias("extract_no"),
        F.col("notes")["run_no"].cast("int").alias("run_no"),
    )
    totals_df = (
        second_run.read("postings")
        .groupBy("extract_no")
        .agg(row_count(), amount_total())
    )
    return totals_df.join(runs_df, "extract_no", "left")


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a stream that fails just after or before a commit; each record loads exactly once."""
    records = read_table(spark, data_dir, "topic_records")
    root = str(create_warehouse_with_empty_table("records", records).root)
    schedule = Schedule(f"{root}/checkpoint", drain=True)

    def fail_after_commit(batch: Batch) -> None:
        commit_batch(batch, ParquetWarehouse(spark, root), {"records": batch.rows})
        raise PlannedFailure("stopped before the position was saved")

    def fail_after_staging(batch: Batch) -> None:
        ParquetWarehouse(spark, root).stage(batch.rows, "records", batch.load_id)
        raise PlannedFailure("stopped before the commit")

    failing_handlers = {0: fail_after_commit, 1: fail_after_staging}
    with Replay(records) as replay:
        for batch_no in replay:
            if batch_no in failing_handlers:
                with _expect_failure(
                    PlannedFailure, has_rows=replay.has_rows(batch_no)
                ):
                    run_batches(replay.stream, failing_handlers[batch_no], schedule)
            ingest_rows(
                replay.stream, ParquetWarehouse(spark, root), "records", schedule
            )
    loaded_df = ParquetWarehouse(spark, root).read("records")
    return loaded_df.select("topic", "partition_no", "msg_offset", "msg_value")


@contextlib.contextmanager
def _expect_failure(expected: type[LoadError], has_rows: bool = True) -> Iterator[None]:
    """Require the block to raise ``expected`` and suppress it. An empty load need not raise."""
    try:
        yield
    except expected:
        return
    if has_rows:
        raise LoadError(f"the drill proves nothing: there was no {expected.__name__}")


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition only below ``_MIN_PARTITIONS``, so that larger inputs avoid a shuffle."""
    if df.rdd.getNumPartitions() >= _MIN_PARTITIONS:
        return df
    return df.repartition(_MIN_PARTITIONS, "posting_id")


def _first_posting_id(postings: DataFrame) -> int | None:
    """Return the lowest posting ID. Faults target a row, as partitions vary with cluster size."""
    return postings.agg(F.min("posting_id")).first()[0]


def _contains_row(lines: memoryview, row_id: int) -> bool:
    return f"{LINE_END}{row_id}{DELIMITER}".encode() in LINE_END.encode() + lines

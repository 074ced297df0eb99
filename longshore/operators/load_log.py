"""Analyze the load log, which has one row per attempt to load a partition."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.frames import materialize
from longshore.functions.wall_time import to_epoch_minutes
from longshore.operators.skew import (
    exact_medians,
    lookup_join,
    sum_of,
    with_preceding_aggregates,
)

ATTEMPT_KEY = ["load_id", "partition_no", "attempt_no"]

_MAX_PLAUSIBLE_DURATION = timedelta(days=1)


def deduplicate_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Return distinct attempts with the given columns, as the log may contain duplicate rows."""
    return log.select(*ATTEMPT_KEY, *columns).distinct()


def has_valid_duration() -> Column:
    """Check that an attempt finished in a positive, finite time. In Spark, NaN exceeds infinity."""
    seconds = F.col("task_seconds")
    return ~F.col("timed_out") & (seconds > 0) & (seconds < float("inf"))


def aggregate_load_totals(log: DataFrame) -> DataFrame:
    """Compute each load's totals and status from the latest attempt of each partition.

    The status is the first match among timed_out, mismatch, empty and complete. A mismatch means
    that a partition lost or gained rows without raising an error.
    """
    sum_cols = ["rows_sent", "rows_loaded", "task_seconds"]
    latest_attempts = log.groupBy("load_id", "partition_no").agg(
        (F.min("attempt_no") < F.max("attempt_no")).alias("retried"),
        *(
            F.max_by(name, "attempt_no").alias(name)
            for name in (*sum_cols, "timed_out")
        ),
    )
    status = (
        F.when(F.bool_or("timed_out"), "timed_out")
        .when(F.bool_or(F.col("rows_sent") != F.col("rows_loaded")), "mismatch")
        .when(F.sum("rows_sent") == 0, "empty")
        .otherwise("complete")
    )
    return latest_attempts.groupBy("load_id").agg(
        F.count("*").alias("partition_count"),
        F.count_if("retried").alias("retried_partitions"),
        *(F.sum(name).alias(name) for name in sum_cols),
        status.alias("status"),
    )


def audit_stored_counts(
    log: DataFrame, target_df: DataFrame, target_table: str
) -> DataFrame:
    """Reconcile a table's logged and stored counts per load: unlogged, lost, surplus or match."""
    attempts = deduplicate_attempts(
        log.filter(F.col("target_table") == target_table), "rows_loaded"
    )
    logged_counts = attempts.groupBy("load_id").agg(
        F.sum("rows_loaded").alias("logged_rows")
    )
    joined = logged_counts.join(target_df.groupBy("load_id").count(), "load_id", "full")
    logged_rows = F.col("logged_rows")
    stored_rows = F.coalesce("count", F.lit(0))
    verdict = (
        F.when(logged_rows.isNull(), "unlogged")
        .when(stored_rows < logged_rows, "lost")
        .when(stored_rows > logged_rows, "surplus")
        .otherwise("match")
    )
    return joined.select(
        "load_id",
        logged_rows,
        stored_rows.alias("stored_rows"),
        verdict.alias("verdict"),
    )


def find_stragglers(
    log: DataFrame,
    slowdown_factor: float = 3,
    skew_factor: float = 2,
    min_attempts: int = 4,
) -> DataFrame:
    """Return attempts that took more than ``slowdown_factor`` times their load's median duration.

    The cause is ``skew`` if they also sent over ``skew_factor`` times its median rows, else ``slow``.
    Loads with fewer than ``min_attempts`` finished, non-empty attempts have no reliable median and
    are skipped.
    """
    finished = log.filter(has_valid_duration() & (F.col("rows_sent") > 0))
    attempts = materialize(
        deduplicate_attempts(finished, "worker", "rows_sent", "task_seconds")
    )
    medians = exact_medians(attempts, "load_id", ["task_seconds", "rows_sent"])
    baselines = medians.filter(F.col("row_count") >= min_attempts)
    seconds = F.col("task_seconds")
    median_seconds = F.col("median_task_seconds")
    is_skewed = F.col("rows_sent") > skew_factor * F.col("median_rows_sent")
    return (
        lookup_join(attempts, baselines, ["load_id"], "inner")
        .filter(seconds > slowdown_factor * median_seconds)
        .select(
            *ATTEMPT_KEY,
            "worker",
            (seconds / median_seconds).alias("slowdown"),
            F.when(is_skewed, "skew").otherwise("slow").alias("cause"),
        )
    )


def daily_peak_connections(log: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each day's connections opened, peak concurrency, and when the peak was first reached.

    An attempt holds its connection for its duration rounded up to whole seconds, or for ``timeout``
    if it timed out. Attempts that span midnight are exploded into one row per day, so each day can
    be processed independently.
    """
    seconds = F.col("task_seconds")
    start = F.col("started_at")
    day = F.col("load_day")
    is_plausible = (seconds > 0) & (seconds <= _MAX_PLAUSIBLE_DURATION.total_seconds())
    timeout_seconds = timeout // timedelta(seconds=1)
    duration = F.when(F.col("timed_out"), timeout_seconds).when(
        is_plausible, F.ceil(seconds)
    )
    with_end_time = log.withColumn(
        "ended_at", F.timestamp_add("SECOND", duration, start)
    )
    intervals = deduplicate_attempts(with_end_time, "started_at", "ended_at").dropna(
        subset="ended_at"
    )

    def build_event(timestamp: Column, delta: int, is_new: Column) -> Column:
        return F.struct(
            timestamp.alias("at"), F.lit(delta).alias("step"), is_new.alias("opens")
        )

    days = F.sequence(start.cast("date"), F.col("ended_at").cast("date"))
    start_event = build_event(
        F.greatest(start, day.cast("timestamp_ntz")), 1, start.cast("date") == day
    )
    deltas = (
        intervals.withColumn("load_day", F.explode(days))
        .select(
            day,
            F.inline(
                F.array(start_event, build_event(F.col("ended_at"), -1, F.lit(False)))
            ),
        )
        .groupBy(day, "at")
        .agg(F.sum("step").alias("step"), F.count_if("opens").alias("opened"))
    )
    running_totals = with_preceding_aggregates(
        deltas,
        ["load_day"],
        "at",
        to_epoch_minutes(F.col("at")),
        open_before=sum_of(F.col("step")),
    )
    open_connections = F.col("open_before") + F.col("step")
    return (
        running_totals.filter(F.col("opened") > 0)
        .groupBy(day)
        .agg(
            F.sum("opened").alias("opened"),
            F.max(open_connections).alias("peak_open"),
            F.min_by("at", F.struct(-open_connections, "at")).alias("peak_at"),
        )
    )

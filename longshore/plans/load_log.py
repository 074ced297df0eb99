"""Jobs that analyze the load log for data loss, straggler partitions and capacity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.frames import materialize
from longshore.operators import load_log
from longshore.operators.load_time import LoadTimeModel, select_training_attempts
from longshore.sinks.copy_connection import DEFAULT_TIMEOUT
from longshore.sources.tables import read_table

FIRST_TEST_DAY = "2025-05-15"

log = logging.getLogger(__name__)


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's totals and status to detect silent data loss."""
    return load_log.aggregate_load_totals(read_table(spark, data_dir, "load_attempts"))


def logged_vs_stored_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logged and stored row counts for each postings load."""
    attempts = read_table(spark, data_dir, "load_attempts")
    stored_df = read_table(spark, data_dir, "stored_postings")
    return load_log.audit_stored_counts(attempts, stored_df, "public.postings")


def load_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find straggler partitions and classify the cause as data skew or slow execution."""
    return load_log.find_stragglers(read_table(spark, data_dir, "load_attempts"))


def peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peak concurrent connections, to compare with the warehouse's limit."""
    attempts = read_table(spark, data_dir, "load_attempts")
    return load_log.daily_peak_connections(attempts, DEFAULT_TIMEOUT)


def load_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier attempts and predict partition load times for the later, held-out ones.

    The model's test error is logged and saved alongside that of a median baseline.
    """
    attempts = select_training_attempts(read_table(spark, data_dir, "load_attempts"))
    is_test = F.col("started_at") >= F.lit(FIRST_TEST_DAY).cast("timestamp_ntz")
    model = LoadTimeModel.fit(attempts.filter(~is_test))
    scored_df = model.predict(attempts.filter(is_test))

    output_dir = work_folder(spark, "load-time")
    output_df = scored_df.select(
        *load_log.ATTEMPT_KEY, "task_seconds", "predicted_seconds"
    )
    predictions = materialize(output_df, output_dir / "predictions")
    metrics_json = model.errors(predictions).select(F.to_json(F.struct("*"))).first()[0]
    (output_dir / "errors.json").write_text(metrics_json)
    log.info("load time model: %s", metrics_json)
    return predictions

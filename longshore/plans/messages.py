"""Batch jobs on stored topics: JSON schemas, batch sizes and consumer offsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.frames import materialize
from longshore.loading.json_tables import load_json
from longshore.loading.quarantine import load_with_quarantine
from longshore.operators import offsets
from longshore.operators.json_rows import OVERFLOW, describe_json_table, validate_json
from longshore.operators.json_schema import infer_fields, detect_schema_drift
from longshore.operators.screening import ValidatedRows
from longshore.operators.skew import sum_of, with_preceding_aggregates
from longshore.plans.common import create_warehouse
from longshore.sources.tables import read_table
from longshore.sources.topics import subscribe

_DEVICE_MESSAGE_SCHEMA = """
    id bigint, device struct<os:string, build:bigint>, tags array<string>, battery double
"""


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each topic's fields and types as the basis for its table schema."""
    return infer_fields(read_table(spark, data_dir, "topic_records"), by=["topic"])


def json_inferred_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all refunds into a table with an inferred schema and describe its fields."""
    warehouse = create_warehouse(spark)
    refunds = subscribe(read_table(spark, data_dir, "topic_records"), "refunds")
    load_json(refunds, warehouse, "refunds")
    stored_df = warehouse.read("refunds")
    fields = describe_json_table(stored_df).drop("null_rows")
    return _assign_ordinals_by_name(fields) if OVERFLOW in stored_df.columns else fields


def _assign_ordinals_by_name(df: DataFrame) -> DataFrame:
    """Number fields in name order, since keys in the overflow column share one position."""
    ranges_df = df.repartitionByRange("field_name").withColumn(
        "range", F.spark_partition_id()
    )
    ranked_df = with_preceding_aggregates(
        materialize(ranges_df),
        [],
        "field_name",
        F.col("range"),
        earlier=sum_of(F.lit(1)),
    )
    return ranked_df.withColumn("ordinal", (F.col("earlier") + 1).cast("int")).select(
        df.columns
    )


def json_nested_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load device messages, flattening the device struct and keeping the tags as an array."""
    devices = subscribe(read_table(spark, data_dir, "topic_records"), "devices")
    nested = validate_json(devices, StructType.fromDDL(_DEVICE_MESSAGE_SCHEMA)).rows
    flat = nested.withColumns(
        {f"device_{key}": F.col("device")[key] for key in ("os", "build")}
    )
    warehouse = create_warehouse(spark)
    load_with_quarantine(ValidatedRows(flat.drop("device")), warehouse, "devices")
    return warehouse.read("devices").select(
        "id", "device_os", "device_build", "tags", "battery"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's JSON key sets; any drift would misalign a positional column mapping."""
    return detect_schema_drift(read_table(spark, data_dir, "topic_records"))


def minute_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record and byte counts that the payment loader must process each minute."""
    records = subscribe(
        read_table(spark, data_dir, "topic_records"), "payments,refunds"
    )
    return offsets.batch_sizes(records, timedelta(minutes=1))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's resume offset and lag per topic partition."""
    records = read_table(spark, data_dir, "topic_records")
    return offsets.compute_consumer_lag(
        records, read_table(spark, data_dir, "offset_commits")
    )


def offset_commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that each consumer skipped or processed more than once."""
    return offsets.audit_commits(read_table(spark, data_dir, "offset_commits"))

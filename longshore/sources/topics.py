"""Streaming sources for broker records, backed by Kafka or by files arriving in a directory."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.frames import create_report_df
from longshore.functions.wall_time import to_utc_wall_time
from longshore.names import Names, name_list, string_literal
from longshore.records import PAYLOAD, RECORD_SCHEMA, TOPIC_PARTITION

# Micro-batch size limit for file sources, in bytes per cluster core.
BATCH_BYTES_PER_CORE = 64 << 20

# Maximum Kafka records per micro-batch. The excess is deferred to later batches, not dropped.
BATCH_RECORDS = 5_000_000

# Maximum number of terms in a data-skipping predicate. Spark also evaluates every term for each row
# in one generated Java method, and the JVM does not JIT-compile methods larger than 8,000 bytes.
FILTER_TERMS = 16

# The next offset to read, keyed by (topic, partition number).
Offsets = Mapping[tuple[str, int], int]

_EARLIEST = -2


def kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: Names,
    options: Mapping[str, str] | None = None,
    start: Offsets | None = None,
) -> DataFrame:
    """Subscribe to topics from ``start`` or the earliest offsets. A checkpoint takes precedence.

    ``options`` are passed to Spark's Kafka source, whose connector must be on the classpath. The
    source rejects a ``start`` that omits a topic's highest-numbered partition.
    """
    reader = spark.readStream.options(**kafka_options(brokers, topics, options, start))
    return from_kafka_columns(reader.format("kafka").load())


def kafka_options(
    brokers: str,
    topics: Names,
    options: Mapping[str, str] | None = None,
    start: Offsets | None = None,
) -> dict:
    """Build the Kafka source options, with ``options`` overriding the defaults."""
    offsets_by_topic = {
        topic: {
            partition_no: start.get((topic, partition_no), _EARLIEST)
            for partition_no in range(max_partition_no + 1)
        }
        for topic, max_partition_no in dict(sorted(start or ())).items()
        if topic in name_list(topics)
    }
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(name_list(topics)),
        "startingOffsets": (
            json.dumps(offsets_by_topic) if offsets_by_topic else "earliest"
        ),
        "maxOffsetsPerTrigger": str(BATCH_RECORDS),
        **(options or {}),
    }


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the record schema, decoding the key and value as UTF-8."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        to_utc_wall_time(F.col("timestamp")).alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias(PAYLOAD),
    )


def folder_stream(
    spark: SparkSession, folder: str, schema: StructType | str = RECORD_SCHEMA
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a directory."""
    return (
        spark.readStream.schema(schema)
        .options(**batch_limit_options(spark))
        .parquet(folder)
    )


def batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return a file source's ``maxBytesPerTrigger`` option, scaled to the cluster's parallelism."""
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def subscribe(records_df: DataFrame, topics: Names) -> DataFrame:
    """Filter records to the given topics, matching names exactly."""
    return records_df.filter(F.col("topic").isin(*name_list(topics)))


def filter_from_offsets(records_df: DataFrame, start: Offsets) -> DataFrame:
    """Drop records before their partition's starting offset, if the partition has one.

    A bounded predicate is pushed down to the file scan. If it cannot cover every partition, a
    broadcast anti join filters the rest, so per-record cost is independent of the partition count.
    """
    if start:
        records_df = records_df.filter(
            f"NOT ({_build_consumed_offsets_predicate(start)})"
        )
    if len(start) <= FILTER_TERMS:
        return records_df
    offset_rows = ((*partition, offset) for partition, offset in start.items())
    offsets_df = create_report_df(
        records_df.sparkSession,
        offset_rows,
        "topic string, partition_no int, start long",
    )
    partition_conditions = [
        records_df[name] == offsets_df[name] for name in TOPIC_PARTITION
    ]
    is_consumed = records_df["msg_offset"] < offsets_df["start"]
    return records_df.join(
        F.broadcast(offsets_df), [*partition_conditions, is_consumed], "anti"
    )


def build_partition_predicate(partitions: Iterable[tuple[str, int]]) -> str:
    """Build a SQL predicate that covers the given topic partitions.

    It is exact for consecutive partitions of one topic, but may otherwise match extra partitions.
    """
    topics, partition_numbers = zip(*partitions)
    return (
        f"topic IN ({', '.join(map(string_literal, sorted(set(topics))))}) "
        f"AND partition_no >= {min(partition_numbers):d} AND partition_no <= {max(partition_numbers):d}"
    )


def _build_consumed_offsets_predicate(start: Offsets) -> str:
    """Build a SQL predicate for consumed offsets in the largest groups of consecutive partitions.

    Each term matches offsets below the minimum starting offset of its group.
    """
    partition_groups = defaultdict(list)
    for index, (topic, partition_no) in enumerate(sorted(start)):
        partition_groups[
            topic, partition_no - index, index * FILTER_TERMS // len(start)
        ].append((topic, partition_no))
    return " OR ".join(
        f"{build_partition_predicate(group)} AND msg_offset < {min(map(start.get, group))}L"
        for group in heapq.nlargest(FILTER_TERMS, partition_groups.values(), key=len)
    )

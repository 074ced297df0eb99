"""Jobs that route rows to segments and validate placement against the distribution key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longshore.frames import materialize
from longshore.functions.copy_text import has_line_break
from longshore.operators import placement
from longshore.operators.copy_lines import LINE
from longshore.operators.segments import (
    SEGMENT_ID,
    key_hash,
    pack_segments_round_robin,
    pack_segments_by_size,
    repartition_by_segment,
    segment_of_hash,
    with_segment,
)
from longshore.plans.common import (
    DELIVERED_POSTING_SCHEMA,
    NULL_SEGMENT,
    PLANNED_SEGMENTS,
    STORED_SEGMENTS,
    amount_total,
    row_count,
    create_warehouse_with_rows,
)
from longshore.records import POSITION
from longshore.sinks.segment_files import export_routed_lines
from longshore.sources.copy_files import read_segment_files
from longshore.sources.tables import read_table

NUM_WRITERS = 16

_KEY_FIELD_INDEX = DELIVERED_POSTING_SCHEMA.names.index("account_id")


def segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's key hash and assigned segment."""
    records = read_table(spark, data_dir, "topic_records").select(*POSITION, "msg_key")
    segment = segment_of_hash(F.col("key_hash"), PLANNED_SEGMENTS, NULL_SEGMENT)
    hashed = records.withColumn("key_hash", key_hash(records, "msg_key"))
    return hashed.withColumn(SEGMENT_ID, segment)


def segment_assign_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to a segment using a composite distribution key of branch and account."""
    postings = read_table(spark, data_dir, "postings").select(
        "posting_id", "branch", "account_id"
    )
    return with_segment(postings, "branch,account_id", PLANNED_SEGMENTS, NULL_SEGMENT)


def segment_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition line items into one partition per segment and report per-partition statistics."""
    routed = with_segment(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", PLANNED_SEGMENTS
    )
    repartitioned = repartition_by_segment(routed, PLANNED_SEGMENTS)
    return (
        repartitioned.withColumn("partition_index", F.spark_partition_id())
        .groupBy("partition_index")
        .agg(
            F.min(SEGMENT_ID).alias("min_segment"),
            F.max(SEGMENT_ID).alias("max_segment"),
            row_count(),
            F.count_distinct("l_orderkey").alias("order_count"),
        )
    )


def segment_pack_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign posting segments round-robin to one wave of writer tasks and report the assignment."""
    postings = read_table(spark, data_dir, "postings")
    routed = with_segment(postings, "account_id", PLANNED_SEGMENTS, NULL_SEGMENT)
    packed = pack_segments_round_robin(routed, NUM_WRITERS).withColumn(
        "writer_no", F.spark_partition_id()
    )
    return packed.groupBy(SEGMENT_ID, "writer_no").agg(row_count(), amount_total())


def balanced_writer_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance record segments across writers by payload size and report each writer's bytes."""
    records = read_table(spark, data_dir, "topic_records")
    sized = records.withColumn(
        "bytes", F.coalesce(F.octet_length("msg_value"), F.lit(0))
    )
    routed = with_segment(sized, "msg_key", PLANNED_SEGMENTS, NULL_SEGMENT)
    packed = pack_segments_by_size(routed, NUM_WRITERS, F.col("bytes"))
    return (
        packed.withColumn("writer_no", F.spark_partition_id())
        .groupBy(SEGMENT_ID, "writer_no")
        .agg(row_count(), F.sum("bytes").alias("payload_bytes"))
        .withColumn(
            "writer_bytes", F.sum("payload_bytes").over(Window.partitionBy("writer_no"))
        )
        .select(SEGMENT_ID, "row_count", "payload_bytes", "writer_no", "writer_bytes")
    )


def placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each segment's stored postings whose account hashes to a different segment."""
    stored = read_table(spark, data_dir, "stored_postings")
    audit = placement.audit_placement(
        stored,
        "account_id",
        STORED_SEGMENTS,
        "stored_segment",
        "posting_id",
        NULL_SEGMENT,
    )
    return audit.withColumnRenamed("misplaced_keys", "misplaced_accounts")


def hash_rule_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the hash variant that best matches each previous load's row placement."""
    stored = read_table(spark, data_dir, "stored_postings")
    return placement.diagnose_hash_rule(
        stored, "account_id", STORED_SEGMENTS, "stored_segment", by="load_id"
    )


def segment_file_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered file is safe to load directly onto the segment in its name."""
    return placement.preflight_segment_files(
        read_table(spark, data_dir, "copy_lines"),
        mask="_seg<SEGID>.txt",
        key_field=_KEY_FIELD_INDEX,
        segments=STORED_SEGMENTS,
        null_segment=NULL_SEGMENT,
    )


def segment_file_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reroute delivered lines into one valid file per segment, regardless of their source file.

    Lines with an unparsable key or an unescaped line break go to a reject table. Returns every
    line with its output file's segment, which is null for rejected lines.
    """
    delivered = read_table(spark, data_dir, "copy_lines")
    routed = placement.route_delivered_lines(
        delivered, _KEY_FIELD_INDEX, STORED_SEGMENTS, NULL_SEGMENT
    )
    routed = materialize(routed.withColumnRenamed("line_text", LINE))
    routed = routed.withColumn(
        SEGMENT_ID, F.when(~has_line_break(F.col(LINE)), F.col(SEGMENT_ID))
    )
    is_rejected = F.col(SEGMENT_ID).isNull()
    mask = "postings_seg<SEGID>.txt"
    warehouse = create_warehouse_with_rows(
        "postings_rejects", routed.filter(is_rejected)
    )
    export = export_routed_lines(
        routed.filter(~is_rejected).select(SEGMENT_ID, LINE),
        DELIVERED_POSTING_SCHEMA.names,
        STORED_SEGMENTS,
        f"{warehouse.root}/rerouted",
        mask,
    )
    rejected = warehouse.read("postings_rejects").select(SEGMENT_ID, LINE)
    return read_segment_files(spark, export.path, mask).union(rejected)


def segment_failover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's active host and the number of postings a load would route to it."""
    postings = read_table(spark, data_dir, "postings")
    routed = with_segment(postings, "account_id", STORED_SEGMENTS, NULL_SEGMENT)
    hosts = read_table(spark, data_dir, "segment_hosts")
    return placement.check_failover(routed, hosts, STORED_SEGMENTS)

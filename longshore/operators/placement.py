"""Checks on current and planned row placement. Key lookups miss rows on the wrong segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.functions import copy_text
from longshore.functions.file_masks import extract_segment_id
from longshore.functions.fnv import FNV1_SIGNED, FNV1_UNSIGNED, FNV1A_SIGNED, FnvVariant
from longshore.functions.value_parsing import is_full_match
from longshore.names import Names, all_not_null, name_list
from longshore.operators.segments import SEGMENT_ID, key_hash, with_segment

CANDIDATE_RULES = (FNV1_SIGNED, FNV1_UNSIGNED, FNV1A_SIGNED)

# The naming convention for delivered files allows a segment number of up to four digits.
_SEGMENT_NUMBER_PATTERN = r"\d{1,4}"


def audit_placement(
    stored_df: DataFrame,
    keys: Names,
    segments: int,
    stored_column: str,
    id_column: str,
    null_segment: int | None = None,
) -> DataFrame:
    """Count rows, misplaced rows and misplaced keys per segment, with the lowest misplaced ID."""
    tagged_df = stored_df.withColumn("_stored", F.col(stored_column))
    routed = with_segment(tagged_df, keys, segments, null_segment)
    is_misplaced = F.col(SEGMENT_ID) != F.col("_stored")
    misplaced_key = [F.when(is_misplaced, F.col(key)) for key in name_list(keys)]
    return routed.groupBy(F.col("_stored").alias(stored_column)).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_misplaced).alias("misplaced_rows"),
        F.count_distinct(*misplaced_key).alias("misplaced_keys"),
        F.min(F.when(is_misplaced, F.col(id_column))).alias("first_misplaced_id"),
    )


def diagnose_hash_rule(
    stored_df: DataFrame,
    keys: Names,
    segments: int,
    stored_column: str,
    by: str,
    rules: Sequence[FnvVariant] = CANDIDATE_RULES,
) -> DataFrame:
    """Count the rows per group whose stored segment matches each hash rule, and pick the best rule.

    Null keys are ignored. Ties go to the earlier rule; ``best_rule`` is null if nothing matches.
    """

    def matches_rule(rule: FnvVariant) -> Column:
        segment = F.pmod(key_hash(stored_df, keys, rule), F.lit(segments))
        return (segment == F.col(stored_column)).alias(rule.name)

    rule_names = [rule.name for rule in rules]
    has_key = all_not_null(name_list(keys)).alias("keyed_rows")
    matches = stored_df.select(by, has_key, *map(matches_rule, rules))
    counts = matches.groupBy(by).agg(
        *(F.count_if(n).alias(n) for n in ("keyed_rows", *rule_names))
    )
    max_matches = F.greatest(F.lit(1), *rule_names)
    return counts.withColumn(
        "best_rule",
        F.coalesce(*(F.when(F.col(n) == max_matches, n) for n in rule_names)),
    )


def summarize_segment_moves(
    rerouted_df: DataFrame, from_column: str, key: str
) -> DataFrame:
    """Count rows and distinct keys for each pair of previous segment and new ``segment_id``."""
    segment_pair = F.col(from_column).alias("from_segment"), F.col(SEGMENT_ID).alias(
        "to_segment"
    )
    move_counts = rerouted_df.groupBy(*segment_pair).agg(
        F.count("*").alias("row_count"), F.count_distinct(key).alias("key_count")
    )
    return move_counts.withColumn("moves", F.col("from_segment") != F.col("to_segment"))


def check_failover(routed: DataFrame, hosts: DataFrame, segments: int) -> DataFrame:
    """Return each segment's serving host, state (normal, moved or down) and row count.

    ``hosts`` lists each segment's instances with their preferred and acting roles.
    """
    active_primaries = (
        hosts.filter(F.col("is_up") & (F.col("acting_role") == "primary"))
        .groupBy(F.col("segment_no").alias(SEGMENT_ID))
        .agg(
            F.min_by(F.struct("host_name", "preferred_role"), "instance_id").alias(
                "host"
            )
        )
    )
    counts = routed.groupBy(SEGMENT_ID).count()
    all_segments = routed.sparkSession.range(segments, numPartitions=1).select(
        F.col("id").cast("int").alias(SEGMENT_ID)
    )
    state = (
        F.when(F.col("host").isNull(), "down")
        .when(F.col("host.preferred_role") == "primary", "normal")
        .otherwise("moved")
    )
    return (
        all_segments.join(active_primaries, SEGMENT_ID, "left")
        .join(counts, SEGMENT_ID, "left")
        .select(
            SEGMENT_ID,
            "host.host_name",
            state.alias("state"),
            F.coalesce("count", F.lit(0)).alias("row_count"),
        )
    )


def route_delivered_lines(
    lines: DataFrame, key_field: int, segments: int, null_segment: int
) -> DataFrame:
    """Add the target ``segment_id`` for each ``line_text``, or null if its key cannot be parsed.

    The key is the integer at zero-based field index ``key_field``, hashed as its raw text.
    """
    key_text = F.col("_text")
    keyed_df = lines.withColumn(
        "_text", F.get(copy_text.split_fields(F.col("line_text")), key_field)
    )
    keyed_df = keyed_df.withColumn(
        "_key", F.when(is_full_match(key_text, r"-?\d+"), key_text)
    )
    segment = F.coalesce(
        F.pmod(key_hash(keyed_df, ["_key"]), F.lit(segments)),
        F.when(key_text == copy_text.NULL_MARKER, null_segment),
    )
    return keyed_df.withColumn(SEGMENT_ID, segment).drop("_text", "_key")


def preflight_segment_files(
    lines: DataFrame, mask: str, key_field: int, segments: int, null_segment: int
) -> DataFrame:
    """Check per file that every ``line_text`` routes to the segment in its ``file_name``.

    ``verdict`` is bad_name, misplaced, unreadable or ready, in that order of precedence.
    """
    per_segment = (
        route_delivered_lines(lines, key_field, segments, null_segment)
        .groupBy("file_name", SEGMENT_ID)
        .count()
        .withColumn(
            "file_segment",
            extract_segment_id(F.col("file_name"), mask, _SEGMENT_NUMBER_PATTERN),
        )
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_readable = F.col(SEGMENT_ID).isNotNull()
    file_segment = F.col("file_segment")
    per_file = per_segment.groupBy("file_name", "file_segment").agg(
        F.sum("count").alias("line_count"),
        count_lines_if(~is_readable).alias("unreadable_lines"),
        count_lines_if(is_readable & ~file_segment.eqNullSafe(F.col(SEGMENT_ID))).alias(
            "misplaced_lines"
        ),
    )
    verdict = (
        F.when(file_segment.isNull() | (file_segment >= segments), "bad_name")
        .when(F.col("misplaced_lines") > 0, "misplaced")
        .when(F.col("unreadable_lines") > 0, "unreadable")
        .otherwise("ready")
    )
    return per_file.withColumn("verdict", verdict)

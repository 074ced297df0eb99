"""Infer the schema of JSON messages from the full dataset rather than a sample."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from longshore.files import work_folder
from longshore.frames import materialize
from longshore.functions import json_nodes
from longshore.functions.json_kinds import JsonKind, infer_common_type, infer_kind
from longshore.functions.wall_time import to_epoch_minutes
from longshore.operators.json_rows import json_field
from longshore.operators.skew import lookup_join, sum_of, with_preceding_aggregates
from longshore.records import PAYLOAD

# Column limit per table in a PostgreSQL-style warehouse, including the overflow column.
MAX_COLUMNS = 1600

# A value that exceeds these limits has dynamic keys or is a tree, so it is kept as JSON text.
MAX_STRUCT_PATHS = 200
MAX_STRUCT_DEPTH = 12

# Metadata keys of an inferred field: the JSON kinds of its values, and whether most are numeric.
KINDS = "kinds"
MOSTLY_NUMBERS = "mostly_numbers"


class InferredSchema(NamedTuple):
    """An inferred schema, and whether it has a column for every top-level key in the messages."""

    schema: StructType
    has_all_keys: bool = True


_VALUE = "struct<field_path: string, key: string, cuts: array<int>, node: string>"
_SCALAR_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}


def infer_fields(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each ``field_path`` per group, with its ``data_type`` and non-null ``value_count``.

    Only JSON object payloads are considered. Struct fields have the path ``path.key`` and array
    elements ``path[]``; within a key, a backslash, dot or bracket is escaped with a backslash.
    The number of Spark jobs does not depend on nesting depth.
    """
    paths = materialize(
        _aggregate_field_paths(records, by, json_nodes.parse_entries(F.col("outline")))
    )
    has_containers = (
        F.col("kinds").bitwiseAND((JsonKind.STRUCT | JsonKind.ARRAY).value) != 0
    )
    mixed_paths = paths.filter(has_containers & (F.col("data_type") == "string"))
    mixed_paths = mixed_paths.select(
        F.struct(*by, F.col("field_path").alias("path")).alias("above")
    )
    ancestor_key = F.struct(*by, F.left("field_path", "cut").alias("path"))
    ancestors = paths.withColumn("cut", F.explode_outer("cuts")).withColumn(
        "above", ancestor_key
    )
    return (
        lookup_join(
            ancestors, mixed_paths.withColumn("is_mixed", F.lit(True)), ["above"]
        )
        .groupBy(*by, "field_path", "data_type", "value_count")
        .agg(F.count("is_mixed").alias("mixed_above"))
        .filter(F.col("mixed_above") == 0)
        .drop("mixed_above")
    )


def infer_schema(records: DataFrame) -> InferredSchema:
    """Infer a schema from the JSON object payloads, with keys sorted by code point.

    No message can make inference fail. A message that exceeds the column limit contributes to type
    inference but adds no columns. If the remaining messages together exceed the limit, the most
    frequent keys are selected.
    """
    entries = json_nodes.parse_entries(F.col("outline"))
    root = F.coalesce(F.left("field_path", F.get("cuts", 0)), "field_path").alias(
        "root"
    )
    depth = F.size("cuts")
    with work_folder(records.sparkSession, "json-fields") as work_dir:
        paths = materialize(
            _aggregate_field_paths(records, (), entries), work_dir / "paths"
        )
        top_level_fields = paths.groupBy(root).agg(
            F.min_by(F.struct("*"), depth).alias("top"),
            (
                (F.count("*") <= MAX_STRUCT_PATHS) & (F.max(depth) <= MAX_STRUCT_DEPTH)
            ).alias("fits"),
        )
        columns, has_all_keys = _select_top_keys(
            top_level_fields.select("top.*", "fits")
        )
        roots_to_expand = [
            c.field_path
            for c in columns
            if c.fits and c.data_type in ("struct", "array")
        ]
        nested_fields = (
            paths.filter((depth > 0) & root.isin(roots_to_expand)).collect()
            if roots_to_expand
            else []
        )
    children = defaultdict(list)
    for field in sorted(columns + nested_fields, key=lambda f: f.key or ""):
        children[field.field_path[: field.cuts[-1]] if field.cuts else None].append(
            field
        )

    def build_struct(path: str | None) -> StructType:
        return StructType(list(map(build_field, children[path])))

    def build_field(field: Row) -> StructField:
        struct_field = json_field(field.key, field.data_type, resolve_type(field))
        mostly_numbers = 2 * field.number_count > field.value_count
        struct_field.metadata |= {KINDS: field.kinds, MOSTLY_NUMBERS: mostly_numbers}
        return struct_field

    def resolve_type(field: Row) -> DataType:
        """Return the Spark type, or string if none fits (empty structs, numbers over 38 digits)."""
        child_fields = children[field.field_path]
        if field.data_type == "struct" and child_fields:
            return build_struct(field.field_path)
        if field.data_type == "array":
            return ArrayType(
                resolve_type(child_fields[0]) if child_fields else StringType()
            )
        if field.data_type == "decimal" and not field.kinds & JsonKind.BEYOND_DECIMAL:
            return DecimalType(38, 0)
        return _SCALAR_TYPES.get(field.data_type, StringType())

    return InferredSchema(build_struct(None), has_all_keys)


def text_schema(records: DataFrame) -> InferredSchema:
    """Like ``infer_schema``, but with only string columns, so type drift cannot break it."""
    key_counts = (
        records.select(json_nodes.parse_keys(F.col(PAYLOAD)).alias("keys"))
        .select("keys", _fits_column_limit(F.col("keys")).alias("claims"))
        .select(F.explode_outer("keys").alias("key"), "claims")
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count_if("claims").alias("uses"))
    )
    columns, has_all_keys = _select_top_keys(key_counts)
    fields = [json_field(key, "string", StringType()) for key, _ in sorted(columns)]
    return InferredSchema(StructType(fields), has_all_keys)


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """List each topic's distinct top-level key sets in arrival order, diffed against the first."""
    arrival = F.struct("appended_at", "partition_no", "msg_offset")
    key_sets = materialize(
        records.groupBy(
            "topic", json_nodes.parse_keys(F.col(PAYLOAD)).alias("key_list")
        ).agg(
            F.count("*").alias("record_count"),
            F.min(arrival).alias("arrival"),
            F.max("appended_at").alias("last_seen"),
        )
    ).filter(F.col("key_list").isNotNull())
    baselines = key_sets.groupBy("topic").agg(
        F.min_by("key_list", "arrival").alias("first_keys")
    )
    first_seen = F.col("arrival.appended_at")
    numbered = with_preceding_aggregates(
        lookup_join(key_sets, baselines, ["topic"]),
        ["topic"],
        "arrival",
        to_epoch_minutes(first_seen),
        earlier_shapes=sum_of(F.lit(1)),
    )
    return numbered.select(
        "topic",
        (F.col("earlier_shapes") + 1).cast("int").alias("shape_no"),
        "key_list",
        F.array_except("key_list", "first_keys").alias("added_keys"),
        F.array_except("first_keys", "key_list").alias("missing_keys"),
        "record_count",
        first_seen.alias("first_seen"),
        "last_seen",
    )


def _fits_column_limit(members: Column) -> Column:
    """Check that a message is within the column limit; exceeding it indicates dynamic keys."""
    return F.size(members) < MAX_COLUMNS


def _select_top_keys(keys: DataFrame) -> tuple[list[Row], bool]:
    """Return the top rows by ``uses`` within the column limit, and whether they cover all keys."""
    rows = keys.orderBy(F.desc("uses"), "key").take(MAX_COLUMNS)
    selected = [row for row in rows if row.uses][: MAX_COLUMNS - 1]
    return selected, len(selected) == len(rows)


def _aggregate_field_paths(
    records: DataFrame, by: Sequence[str], entries: Column
) -> DataFrame:
    """Compute the type and counts of every path in the ``entries`` of each distinct ``outline``."""
    node = F.col("node")
    record_count = F.col("copies")
    max_depth = F.regexp_count("outline", F.lit(r"[\[{]"))
    return (
        records.groupBy(*by, json_nodes.outline(F.col(PAYLOAD)).alias("outline"))
        .agg(F.count("*").alias("copies"))
        .withColumn("entries", entries)
        .withColumn("claims", _fits_column_limit(F.col("entries")))
        .select(
            *by,
            "copies",
            "claims",
            F.inline(_flatten_values(F.col("entries"), max_depth)),
        )
        .groupBy(*by, "field_path", "key", "cuts")
        .agg(
            F.bit_or(infer_kind(node)).alias("kinds"),
            F.sum(F.when(F.col("claims"), record_count).otherwise(0)).alias("uses"),
            F.sum(F.when(node.isNotNull(), record_count).otherwise(0)).alias(
                "value_count"
            ),
            F.sum(F.when(json_nodes.is_number(node), record_count).otherwise(0)).alias(
                "number_count"
            ),
        )
        .withColumn("data_type", infer_common_type(F.col("kinds")))
    )


def _flatten_values(entries: Column, max_depth: Column) -> Column:
    """Flatten a message's values at every depth. ``cuts`` holds the lengths of ancestor paths."""

    def build_value(*parts: Column) -> Column:
        return F.struct(*parts).cast(_VALUE)

    def get_children(parent: Column) -> Column:
        path, node = parent["field_path"], parent["node"]
        prefix_lengths = F.array_append(parent["cuts"], F.length(path))

        def build_member(entry: Column) -> Column:
            child_path = F.concat(path, F.lit("."), _escape_key(entry["key"]))
            return build_value(child_path, entry["key"], prefix_lengths, entry["node"])

        def build_element(element: Column) -> Column:
            return build_value(
                F.concat(path, F.lit("[]")), F.lit(None), prefix_lengths, element
            )

        members = F.transform(json_nodes.object_entries(node), build_member)
        return F.coalesce(
            members,
            F.transform(json_nodes.array_elements(node), build_element),
            F.array(),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        last_level = F.element_at(levels, -1)
        extended = F.array_append(
            levels, F.flatten(F.transform(last_level, get_children))
        )
        return F.when(F.size(last_level) > 0, extended).otherwise(levels)

    def build_root(entry: Column) -> Column:
        return build_value(
            _escape_key(entry["key"]), entry["key"], F.array(), entry["node"]
        )

    levels = F.array(F.transform(entries, build_root))
    return F.flatten(
        F.aggregate(F.sequence(F.lit(1), max_depth), levels, append_next_level)
    )


def _escape_key(key: Column) -> Column:
    for character in "\\.[":
        key = F.replace(key, F.lit(character), F.lit("\\" + character))
    return key

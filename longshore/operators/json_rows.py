"""Parse JSON messages into typed rows, with a rejection reason for each invalid message."""

from __future__ import annotations

import functools
import hashlib
import json
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from longshore.frames import aggregate_to_rows, create_report_df
from longshore.functions import json_nodes
from longshore.functions.evaluation import let
from longshore.functions.json_kinds import infer_common_type, infer_kind
from longshore.functions.value_parsing import parse_value
from longshore.functions.value_text import TEXT_TYPES
from longshore.names import column
from longshore.operators.screening import ValidatedRows
from longshore.records import PAYLOAD

# Column metadata flag: an object is incompatible with the column if it has members the struct lacks.
ALL_MEMBERS = "all_members"

# Catch-all column for members without a column of their own. It holds a JSON object as text, which
# every warehouse can store and which preserves value types. No JSON key maps to this name.
OVERFLOW = "overflow__"

_NUMERIC_KINDS = ("bigint", "decimal", "double")
_PLAIN_NAME = re.compile(r"(?!.*__)[a-z][a-z0-9_]{0,62}")
_STRICTLY_PARSED = (
    StringType(),
    BooleanType(),
    IntegerType(),
    LongType(),
    DoubleType(),
)
_KEY_COMMENT = re.compile(r'JSON (\w+) (".*")')


def json_field(key: str, kind: str, data_type: DataType) -> StructField:
    """Build the field for a JSON key, recording the original key and JSON kind in its comment.

    Catalogs are case-insensitive and restrict names, while ``amount`` and ``Amount`` are different
    keys. Any key that is not a plain lower-case name therefore gets a hash in its column name.
    """
    name = key
    if not _PLAIN_NAME.fullmatch(key):
        slug = "_".join(re.findall(r"[a-z0-9]+", key.lower()))[:40] or "key"
        name = f"{slug}__{hashlib.sha256(key.encode()).hexdigest()[:12]}"
    return StructField(
        name, data_type, metadata={"comment": f"JSON {kind} {json.dumps(key)}"}
    )


def json_key(field: StructField) -> str:
    """Return the source key recorded by ``json_field``, falling back to the field name."""
    match = _KEY_COMMENT.fullmatch(field.metadata.get("comment", ""))
    return json.loads(match[2]) if match else field.name


def json_kind(field: StructField) -> str | None:
    """Return the kind recorded by ``json_field``, or None if the field is not from a JSON key."""
    match = _KEY_COMMENT.fullmatch(field.metadata.get("comment", ""))
    return match and match[1]


def validate_json(
    records: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    *,
    closed: bool = False,
) -> ValidatedRows:
    """Parse each payload once into the schema's columns, passing through the ``keep`` columns.

    Missing and null members become null, and a string column accepts any value as its JSON text. A
    decimal column accepts only numbers it can represent exactly. If a key has several columns, its
    value goes to the first compatible one, with text columns tried last.

    An invalid record is rejected as ``empty``, ``malformed``, ``not_object`` or ``bad_<column>``
    for the first member with no compatible column. Unknown keys are ignored unless the schema is
    ``closed``, in which case the record is rejected as ``too_many_keys``.
    """
    parsed = records.withColumn("_parsed", _parse(F.col(PAYLOAD), schema))
    *values, reason = (
        json_nodes.member(F.col("_parsed"), i) for i in range(len(schema) + 1)
    )
    if closed:
        extra_keys = F.array_except(
            json_nodes.parse_keys(F.col(PAYLOAD)), _key_array(schema)
        )
        reason = F.coalesce(reason, F.when(F.size(extra_keys) > 0, "too_many_keys"))
    output_cols = [
        *map(column, keep),
        *(value.alias(name) for value, name in zip(values, schema.names)),
    ]
    return ValidatedRows.of(
        parsed, reason, output_cols, list(map(column, records.columns))
    )


def validate_json_with_overflow(
    records: DataFrame, schema: StructType, *, misfits: bool = False
) -> ValidatedRows:
    """Like ``validate_json``, but store unknown keys in ``OVERFLOW`` (null if there are none).

    With ``misfits``, values with no compatible column go there too, so every JSON object loads.
    """
    parsed = records.withColumn("_parsed", _parse(F.col(PAYLOAD), schema))
    *values, reason = (
        json_nodes.member(F.col("_parsed"), i) for i in range(len(schema) + 1)
    )
    mapped_keys = schema_keys = _key_array(schema)
    if misfits:
        populated_keys = (
            F.when(value.isNotNull(), json_key(f)) for value, f in zip(values, schema)
        )
        mapped_keys = F.when(reason.isNull(), schema_keys).otherwise(
            F.array_compact(F.array(*populated_keys))
        )
        reason = F.when(~reason.startswith("bad_"), reason)

    def get_overflow_entries(mapped_keys: Column) -> Column:
        def is_overflow(entry: Column) -> Column:
            excluded_keys = F.when(entry["node"].isNull(), schema_keys).otherwise(
                mapped_keys
            )
            return ~F.array_contains(excluded_keys, entry["key"])

        return F.filter(json_nodes.parse_entries(F.col(PAYLOAD)), is_overflow)

    overflow = let(
        json_nodes.entries_to_json(let(mapped_keys, get_overflow_entries)),
        lambda o: F.when(o != "{}", o),
    )
    output_cols = [
        *(value.alias(f.name) for value, f in zip(values, schema)),
        overflow.alias(OVERFLOW),
    ]
    return ValidatedRows.of(
        parsed, reason, output_cols, list(map(column, records.columns))
    )


def screen_json_leniently(records: DataFrame, schema: StructType) -> ValidatedRows:
    """Like ``validate_json`` for a flat schema, but accept quoted values for any column type."""
    string_fields = [
        StructField(f.name, StringType(), metadata=f.metadata) for f in schema
    ]
    parsed = records.withColumn(
        "_parsed", _parse(F.col(PAYLOAD), StructType(string_fields))
    )
    *texts, reason = (
        json_nodes.member(F.col("_parsed"), i) for i in range(len(schema) + 1)
    )
    values, reasons = [], [reason]
    for text, field in zip(texts, schema):
        value = parse_value(text, field.dataType, lenient=True)
        values.append(value.alias(field.name))
        reasons.append(F.when(_conversion_failed(text, value), f"bad_{field.name}"))
    return ValidatedRows.of(
        parsed, F.coalesce(*reasons), values, list(map(column, records.columns))
    )


def describe_json_table(table: DataFrame) -> DataFrame:
    """Compute control totals for each JSON-derived column, reported under its original key.

    A key's values in ``OVERFLOW`` count towards its column of the same type, or else its text
    column. If it has neither, they are reported in a separate row with the ordinal of ``OVERFLOW``.
    """

    def build_metrics(ordinal: int, field: StructField) -> Column:
        value, kind = column(field.name), json_kind(field)
        numeric_value = value if kind in _NUMERIC_KINDS else F.lit(None)
        return F.struct(
            F.lit(json_key(field)).alias("field_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(kind).cast("string").alias("data_type"),
            F.count(value).alias("filled_rows"),
            F.count_if(value.isNull()).alias("null_rows"),
            F.sum(numeric_value.cast("double")).alias("number_total"),
        )

    metrics = (
        build_metrics(ordinal, field)
        for ordinal, field in enumerate(table.schema, start=1)
    )
    column_stats = aggregate_to_rows(table, metrics).filter(
        F.col("data_type").isNotNull()
    )
    if OVERFLOW not in table.columns:
        return column_stats
    return (
        column_stats.drop("null_rows")
        .unionByName(_describe_overflow(table))
        .groupBy("field_name", "ordinal", "data_type")
        .agg(*(F.sum(name).alias(name) for name in ("filled_rows", "number_total")))
        .crossJoin(table.agg(F.count("*").alias("all_rows")))
        .withColumn("null_rows", F.col("all_rows") - F.col("filled_rows"))
        .select(column_stats.columns)
    )


def _describe_overflow(table: DataFrame) -> DataFrame:
    """Compute totals for each key in ``OVERFLOW`` and resolve the column they count towards."""
    node = F.col("node")
    data_type = F.col("data_type")
    totals = (
        table.select(F.inline(json_nodes.parse_entries(F.col(OVERFLOW))))
        .groupBy(F.col("key").alias("field_name"))
        .agg(
            infer_common_type(F.bit_or(infer_kind(node))).alias("data_type"),
            F.count(node).alias("filled_rows"),
            F.sum(json_nodes.as_number(node, "double")).alias("total"),
        )
    )
    schema_rows = (
        (json_key(f), i, json_kind(f)) for i, f in enumerate(table.schema, start=1)
    )
    columns_by_key = (
        create_report_df(
            table.sparkSession,
            schema_rows,
            "field_name string, ordinal int, kind string",
        )
        .groupBy("field_name")
        .agg(
            F.array_agg(F.struct("ordinal", F.col("kind").alias("data_type"))).alias(
                "homes"
            )
        )
    )

    def find_target_column(kind: Column | str) -> Column:
        return F.array_min(
            F.filter("homes", lambda candidate: candidate["data_type"] == kind)
        )

    fallback = F.struct(
        F.lit(table.columns.index(OVERFLOW) + 1).alias("ordinal"), data_type
    )
    target = F.coalesce(
        find_target_column(data_type), find_target_column("string"), fallback
    )
    return (
        totals.join(F.broadcast(columns_by_key), "field_name", "left")
        .select("field_name", "filled_rows", "total", F.inline(F.array(target)))
        .withColumn(
            "number_total", F.when(data_type.isin(*_NUMERIC_KINDS), F.col("total"))
        )
        .drop("total")
    )


def _parse(message: Column, schema: StructType) -> Column:
    """Parse a message into a struct of the schema's values followed by any rejection reason.

    Most messages take the fast path through Spark's typed parser. The rest are parsed per member.
    """
    fields_by_key: dict[str, list[StructField]] = {}
    for field in schema:
        fields_by_key.setdefault(json_key(field), []).append(field)
    result_schema = json_nodes.build_positional_schema(
        [*(field.dataType for field in schema), StringType()]
    )

    def convert_members(members: Column) -> Column:
        values, reason = {}, F.when(
            members.isNull(), json_nodes.non_object_reason(message)
        )
        for index, fields in enumerate(fields_by_key.values()):
            node = json_nodes.member(members, index)
            assigned = _assign_to_first_compatible_column(node, fields)
            reason = reason.when(
                _conversion_failed(node, *assigned.values()), f"bad_{fields[0].name}"
            )
            values |= assigned
        return F.struct(*(values[name] for name in schema.names), reason)

    def null_if_reserialized(values: Column) -> Column:
        return F.when(_may_be_reserialized(values, result_schema), None).otherwise(
            values
        )

    slow_path = let(
        json_nodes.parse_object(message, list(fields_by_key)), convert_members
    ).cast(result_schema)
    if parser_schema := _to_parser_type(schema):
        fast_path = json_nodes.parse_typed(message, parser_schema).cast(result_schema)
        return F.coalesce(let(fast_path, null_if_reserialized), slow_path)
    return slow_path


def _assign_to_first_compatible_column(
    node: Column, fields: list[StructField]
) -> dict[str, Column]:
    """Return the value for each of a key's columns. Integers never fall back to a double column."""
    values: dict[str, Column] = {}
    for field in sorted(fields, key=lambda f: isinstance(f.dataType, TEXT_TYPES)):
        value = _convert(node, field.dataType, field.metadata.get(ALL_MEMBERS, False))
        if values and isinstance(field.dataType, DoubleType):
            value = F.when(~json_nodes.is_integer(node), value)
        values[field.name] = (
            F.when(_conversion_failed(node, *values.values()), value)
            if values
            else value
        )
    return values


def _may_be_reserialized(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda element: _may_be_reserialized(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        field_checks = (
            _may_be_reserialized(value[field.name], field.dataType)
            for field in data_type
        )
        return functools.reduce(operator.or_, field_checks, F.lit(False))
    return (
        json_nodes.may_be_reserialized(value)
        if data_type == StringType()
        else F.lit(False)
    )


def _to_parser_type(data_type: DataType) -> DataType | None:
    """Return the type with JSON keys as field names, or None if Spark does not parse it strictly.

    For example, Spark accepts quoted numbers as decimals and numbers as timestamps.
    """
    if isinstance(data_type, ArrayType):
        element_type = _to_parser_type(data_type.elementType)
        return ArrayType(element_type) if element_type else None
    if isinstance(data_type, StructType):
        members = {json_key(f): _to_parser_type(f.dataType) for f in data_type}
        rejects_extra_keys = any(field.metadata.get(ALL_MEMBERS) for field in data_type)
        if (
            len(members) < len(data_type)
            or rejects_extra_keys
            or not all(members.values())
        ):
            return None
        return StructType([StructField(*member) for member in members.items()])
    return data_type if data_type in _STRICTLY_PARSED else None


def _convert(node: Column, data_type: DataType, reject_extra_keys: bool) -> Column:
    """Convert a node to ``data_type``, returning null on a type mismatch at any depth."""
    if isinstance(data_type, TEXT_TYPES):
        return json_nodes.as_text(node)
    if isinstance(data_type, BooleanType):
        return F.when(json_nodes.is_boolean(node), node == "true")
    if isinstance(data_type, (FloatType, DoubleType)):
        return json_nodes.as_number(node, data_type)
    if isinstance(data_type, DecimalType) and data_type.scale:
        is_exact = json_nodes.decimal_places(node) <= data_type.scale
        return F.when(is_exact, json_nodes.as_number(node, data_type))
    if isinstance(data_type, NumericType):
        return F.when(
            json_nodes.is_integer(node), json_nodes.as_number(node, data_type)
        )
    if isinstance(data_type, ArrayType):
        return let(
            json_nodes.array_elements(node),
            lambda nodes: _convert_array(nodes, data_type, reject_extra_keys),
        )
    if not isinstance(data_type, StructType):
        return parse_value(json_nodes.as_text(node), data_type)
    members = json_nodes.object_members(node, [json_key(field) for field in data_type])
    value = let(
        members, lambda nodes: _convert_struct(nodes, data_type, reject_extra_keys)
    )
    if not reject_extra_keys:
        return value
    extra_keys = F.array_except(
        json_nodes.object_entries(node)["key"], _key_array(data_type)
    )
    return F.when(F.size(extra_keys) == 0, value)


def _convert_array(
    nodes: Column, data_type: ArrayType, reject_extra_keys: bool
) -> Column:
    def null_if_any_failed(values: Column) -> Column:
        return F.when(
            F.size(F.array_compact(values)) == F.size(F.array_compact(nodes)), values
        )

    elements = F.transform(
        nodes, lambda node: _convert(node, data_type.elementType, reject_extra_keys)
    )
    return let(elements, null_if_any_failed)


def _convert_struct(
    members: Column, data_type: StructType, reject_extra_keys: bool
) -> Column:
    nodes = {
        name: json_nodes.member(members, index)
        for index, name in enumerate(data_type.names)
    }

    def null_if_any_failed(values: Column) -> Column:
        is_valid = members.isNotNull()
        for name, node in nodes.items():
            is_valid &= ~_conversion_failed(node, values[name])
        return F.when(is_valid, values)

    converted = (
        _convert(nodes[f.name], f.dataType, reject_extra_keys).alias(f.name)
        for f in data_type
    )
    return let(F.struct(*converted), null_if_any_failed)


def _key_array(schema: StructType) -> Column:
    return F.from_json(F.lit(json.dumps(list(map(json_key, schema)))), "array<string>")


def _conversion_failed(node: Column, *values: Column) -> Column:
    return functools.reduce(
        operator.and_, (value.isNull() for value in values), node.isNotNull()
    )

"""Load JSON messages into tables, with schema inference and schema evolution."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Literal, get_args

from pyspark.sql import DataFrame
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

from longshore.errors import SchemaMismatchError
from longshore.functions.json_kinds import NUMERIC_KINDS, JsonKind
from longshore.layout import Layout
from longshore.loading.quarantine import ValidatedLoadResult, load_with_quarantine
from longshore.names import Table
from longshore.operators import json_schema
from longshore.operators.json_rows import (
    ALL_MEMBERS,
    OVERFLOW,
    json_field,
    json_key,
    validate_json,
    validate_json_with_overflow,
)
from longshore.operators.json_schema import (
    KINDS,
    MOSTLY_NUMBERS,
    InferredSchema,
    infer_schema,
)
from longshore.operators.screening import ValidatedRows
from longshore.warehouses.base import Warehouse

NewKeys = Literal["error", "drop", "add", "widen"]
Infer = Callable[[DataFrame], InferredSchema]

# A table needs at least one column, even if all of its messages are empty objects.
_PLACEHOLDER_SCHEMA = StructType().add("no_keys__", "string")

# The JSON value kinds that each column type accepts.
_ACCEPTED_KINDS = {
    LongType(): JsonKind.BIGINT,
    DecimalType(38, 0): JsonKind.BIGINT | JsonKind.DECIMAL,
    DoubleType(): NUMERIC_KINDS,
    BooleanType(): JsonKind.BOOLEAN,
}

# The variant column types a key can have, and the JSON value kinds that require each.
_VARIANT_COLUMN_KINDS = {
    DecimalType(38, 0): JsonKind.BIGINT | JsonKind.DECIMAL,
    DoubleType(): JsonKind.DOUBLE,
    StringType(): ~(JsonKind.BIGINT | JsonKind.DECIMAL | JsonKind.DOUBLE),
}


def load_json(
    records: DataFrame,
    warehouse: Warehouse,
    table: Table,
    *,
    new_keys: NewKeys = "error",
    load_id: str | None = None,
) -> ValidatedLoadResult:
    """Infer a batch's schema, create the table if it does not exist, then stage and commit."""
    validated = validate_with_inferred_schema(records, warehouse, table, new_keys)
    return load_with_quarantine(validated, warehouse, table, load_id)


def validate_with_inferred_schema(
    records: DataFrame,
    warehouse: Warehouse,
    table: Table,
    new_keys: NewKeys,
    layout: Layout = Layout(),
    infer: Infer = infer_schema,
) -> ValidatedRows:
    """Create or evolve the table as needed, and parse the messages into its columns.

    The first batch defines the schema, and column types never change. ``new_keys`` controls how
    keys without a matching column are handled:

    * ``error``: raise ``SchemaMismatchError``.
    * ``drop``: ignore them.
    * ``add``: add top-level keys as new columns.
    * ``widen``: like ``add``, but also write each value that does not match its column's type to
      a variant column, such as ``fee__double`` or ``fee__string``. Matching values stay in the
      base column. The other policies reject records with such a type mismatch.

    The last slot under the column limit is reserved for ``OVERFLOW``. It is added on demand and
    stores keys and variant values that have no column, unless the policy is ``drop``. ``error``
    never alters a table, so it rejects records that need an overflow column if there is none.
    """
    if new_keys not in get_args(NewKeys):
        raise ValueError(f"new_keys must be one of {', '.join(get_args(NewKeys))}")
    inferred, has_all_keys = infer(records)
    target = warehouse.schema(table) if warehouse.table_exists(table) else StructType()
    if new_keys == "widen":
        inferred = StructType(
            [
                expanded
                for field in inferred
                for expanded in _with_variant_columns(field, target)
            ]
        )
    can_add_columns = not target or new_keys in ("add", "widen")
    existing_names = set(target.names)
    free_slots = max(json_schema.MAX_COLUMNS - len(existing_names | {OVERFLOW}), 0)
    new_fields = [field for field in inferred if field.name not in existing_names]
    if can_add_columns or OVERFLOW in existing_names:
        overflow_names = {field.name for field in new_fields[free_slots:]}
        has_all_keys &= not overflow_names
        inferred = StructType(
            [field for field in inferred if field.name not in overflow_names]
        )
    if can_add_columns:
        new_columns = StructType(new_fields[:free_slots])
        if not has_all_keys and OVERFLOW not in existing_names and new_keys != "drop":
            new_columns.add(OVERFLOW, "string")
        if not target:
            warehouse.create_table(table, new_columns or _PLACEHOLDER_SCHEMA, layout)
        elif new_columns:
            warehouse.add_columns(table, new_columns)
        target = warehouse.schema(table)
    has_overflow = OVERFLOW in target.names
    target = StructType([field for field in target if field.name != OVERFLOW])
    if new_keys == "drop":
        validated = validate_json(records, _with_key_metadata(target, inferred))
        return _with_null_overflow(validated, has_overflow)
    if new_keys != "widen" and (
        unknown_keys := list(_find_unknown_keys(inferred, target))
    ):
        raise SchemaMismatchError(
            f"{table} has no column for the keys {', '.join(unknown_keys)}"
        )
    compatibility = {
        field.name: _is_type_compatible(target[field.name].dataType, field.dataType)
        for field in inferred
    }
    schema = StructType()
    for field in _with_key_metadata(target, inferred):
        # A key that was too rare to be inferred may have values of any shape.
        checks = {ALL_MEMBERS: not compatibility.get(field.name, has_all_keys)}
        schema.add(field.name, field.dataType, metadata=field.metadata | checks)
    if has_overflow and not has_all_keys:
        return validate_json_with_overflow(records, schema, misfits=new_keys == "widen")
    return _with_null_overflow(
        validate_json(records, schema, closed=not has_all_keys), has_overflow
    )


def _with_null_overflow(validated: ValidatedRows, has_overflow: bool) -> ValidatedRows:
    if not has_overflow:
        return validated
    return ValidatedRows(
        validated.rows.withColumn(OVERFLOW, F.lit(None).cast("string"))
    )


def _with_variant_columns(
    inferred: StructField, target: StructType
) -> Iterator[StructField]:
    """Yield a key's base column, then its existing or newly required variant columns."""
    key = json_key(inferred)
    kinds = JsonKind(inferred.metadata.get(KINDS, JsonKind.STRING))
    base_field = inferred
    if inferred.dataType == StringType() and inferred.metadata.get(MOSTLY_NUMBERS):
        numeric_type = DoubleType() if JsonKind.DOUBLE in kinds else LongType()
        base_field = json_field(key, numeric_type.simpleString(), numeric_type)
    yield base_field
    base_type = (
        target[base_field.name] if base_field.name in target.names else base_field
    ).dataType
    mismatched_kinds = (
        JsonKind(0)
        if _is_type_compatible(base_type, inferred.dataType)
        else kinds & ~_ACCEPTED_KINDS.get(base_type, JsonKind(0))
    )
    for data_type, variant_kinds in _VARIANT_COLUMN_KINDS.items():
        variant_field = json_field(key, data_type.typeName(), data_type)
        variant_field.name = f"{base_field.name[-54:]}__{data_type.typeName()}"
        if mismatched_kinds & variant_kinds or variant_field.name in target.names:
            yield variant_field


def _is_type_compatible(target: DataType, inferred: DataType) -> bool:
    """Return whether ``target`` can store every ``inferred`` value, including nested fields."""
    if isinstance(target, ArrayType) and isinstance(inferred, ArrayType):
        return _is_type_compatible(target.elementType, inferred.elementType)
    if isinstance(target, StructType) and isinstance(inferred, StructType):
        field_types = {field.name: field.dataType for field in target}
        return all(
            _is_type_compatible(field_types.get(field.name), field.dataType)
            for field in inferred
        )
    return target in (inferred, StringType()) or (target, inferred) == (
        DoubleType(),
        LongType(),
    )


def _find_unknown_keys(inferred: DataType, target: DataType) -> Iterator[str]:
    if isinstance(inferred, ArrayType) and isinstance(target, ArrayType):
        yield from _find_unknown_keys(inferred.elementType, target.elementType)
    elif isinstance(inferred, StructType) and isinstance(target, StructType):
        for field in inferred:
            if field.name in target.names:
                nested_keys = _find_unknown_keys(
                    field.dataType, target[field.name].dataType
                )
                yield from (f"{json_key(field)}.{key}" for key in nested_keys)
            else:
                yield json_key(field)


def _with_key_metadata(target: DataType, inferred: DataType) -> DataType:
    """Return the target type with the inferred key metadata, which some catalogs do not persist."""
    if isinstance(target, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(_with_key_metadata(target.elementType, inferred.elementType))
    if not (isinstance(target, StructType) and isinstance(inferred, StructType)):
        return target

    def attach_metadata(field: StructField) -> StructField:
        if field.name not in inferred.names:
            return field
        inferred_field = inferred[field.name]
        data_type = _with_key_metadata(field.dataType, inferred_field.dataType)
        return StructField(field.name, data_type, metadata=inferred_field.metadata)

    return StructType([attach_metadata(field) for field in target])

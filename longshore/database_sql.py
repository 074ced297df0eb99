"""SQL builders for a PostgreSQL-style MPP warehouse. All identifiers and literals are quoted."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from longshore.errors import SchemaMismatchError
from longshore.functions.copy_text import DELIMITER, NULL_MARKER
from longshore.functions.value_text import require_text_serializable
from longshore.layout import DEFAULT_PARTITION, Layout
from longshore.names import Table, TableName
from longshore.operators.conform import DEFAULT_METADATA_KEY
from longshore.table_rules import TableRules

# System column identifying the segment that stores a row.
SEGMENT_COLUMN = "gp_segment_id"

# Maps Spark types to warehouse type names.
_SPARK_TO_WAREHOUSE_TYPES = {
    StringType(): "TEXT",
    BooleanType(): "BOOLEAN",
    ByteType(): "SMALLINT",
    ShortType(): "SMALLINT",
    IntegerType(): "INTEGER",
    LongType(): "BIGINT",
    FloatType(): "FLOAT4",
    DoubleType(): "FLOAT8",
    DateType(): "DATE",
    TimestampNTZType(): "TIMESTAMP",
    TimestampType(): "TIMESTAMP WITH TIME ZONE",
    BinaryType(): "BYTEA",
}

# Reverse mapping, plus the type aliases that the warehouse may report.
_WAREHOUSE_TO_SPARK_TYPES = {
    name: data_type for data_type, name in _SPARK_TO_WAREHOUSE_TYPES.items()
} | {
    "BOOL": BooleanType(),
    "INT2": ShortType(),
    "INT": IntegerType(),
    "INT4": IntegerType(),
    "INT8": LongType(),
    "REAL": FloatType(),
    "DOUBLE PRECISION": DoubleType(),
    "TIMESTAMP WITHOUT TIME ZONE": TimestampNTZType(),
    "TIMESTAMPTZ": TimestampType(),
}

_TEXT_FORMAT_OPTIONS = f"DELIMITER '{DELIMITER}' NULL '{NULL_MARKER}'"
_COLUMNAR_STORAGE_CLAUSE = "WITH (appendonly=true, orientation=column)"


def identifier(name: str) -> str:
    """Quote a SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def literal(text: str) -> str:
    """Quote a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def qualify_table_name(table: Table) -> str:
    """Return the quoted, fully qualified table name. The namespace defaults to ``public``."""
    return ".".join(map(identifier, TableName.of(table)))


def format_column_list(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(identifier, columns))


def to_warehouse_type(data_type: DataType) -> str:
    """Convert a Spark type to a warehouse type. Maps and structs are stored as JSON text."""
    require_text_serializable(data_type)
    if isinstance(data_type, DecimalType):
        return f"NUMERIC({data_type.precision},{data_type.scale})"
    if isinstance(data_type, (CharType, VarcharType)):
        return data_type.simpleString().upper()
    if isinstance(data_type, ArrayType):
        return to_warehouse_type(data_type.elementType) + "[]"
    return _SPARK_TO_WAREHOUSE_TYPES.get(data_type, "TEXT")


def to_spark_type(type_name: str) -> DataType | None:
    """Convert a warehouse type to a Spark type, or return None if there is no equivalent."""
    normalized = " ".join(type_name.upper().split())
    if normalized.endswith("[]"):
        element_type = to_spark_type(normalized[:-2])
        return element_type and ArrayType(element_type)
    if decimal_match := re.fullmatch(
        r"(?:NUMERIC|DECIMAL) ?\((\d+)(?:, ?(\d+))?\)", normalized
    ):
        precision = int(decimal_match[1])
        scale = int(decimal_match[2] or 0)
        return DecimalType(precision, scale) if precision <= 38 else None
    if varchar_match := re.fullmatch(
        r"(?:VARCHAR|CHARACTER VARYING) ?\((\d+)\)", normalized
    ):
        return VarcharType(int(varchar_match[1]))
    return _WAREHOUSE_TO_SPARK_TYPES.get(normalized)


def to_spark_type_overrides(
    schema: StructType, column_types: Mapping[str, str] | None
) -> dict[str, DataType]:
    """Convert column type overrides to Spark types, for tables created by Spark."""
    overrides = {}
    for name, type_name in validate_type_overrides(schema, column_types).items():
        overrides[name] = to_spark_type(type_name)
        if overrides[name] is None:
            raise SchemaMismatchError(f"{name}: Spark has no type for {type_name}")
    return overrides


def validate_type_overrides(
    schema: StructType, column_types: Mapping[str, str] | None
) -> dict:
    """Check that every type override refers to a column in the schema, and return the overrides."""
    overrides = dict(column_types or {})
    if unknown_columns := sorted(overrides.keys() - set(schema.names)):
        raise SchemaMismatchError(
            f"type overrides for unknown columns: {', '.join(unknown_columns)}"
        )
    return overrides


def create_table_sql(
    table: Table,
    schema: StructType,
    layout: Layout = Layout(),
    column_types: Mapping[str, str] | None = None,
) -> str:
    """Build CREATE TABLE from a Spark schema. Without layout options, it is valid PostgreSQL."""
    layout.require_columns(schema)
    overrides = validate_type_overrides(schema, column_types)
    column_defs = ", ".join(
        _column_definition_sql(field, overrides.get(field.name)) for field in schema
    )
    return f"CREATE TABLE {qualify_table_name(table)} ({column_defs}) {layout_sql(layout)}".rstrip()


def layout_sql(layout: Layout) -> str:
    """Build the storage, distribution and partitioning clauses of CREATE TABLE."""
    clauses = [_COLUMNAR_STORAGE_CLAUSE] if layout.append_only else []
    if layout.distributed_by:
        clauses.append(f"DISTRIBUTED BY ({format_column_list(layout.distributed_by)})")
    if layout.partition_by:
        partitions = [
            f"PARTITION {identifier(name)} "
            f"START ({literal(start)}) INCLUSIVE END ({literal(end)}) EXCLUSIVE"
            for name, start, end in layout.ranges
        ]
        partitions.append(f"DEFAULT PARTITION {identifier(DEFAULT_PARTITION)}")
        partition_key = identifier(layout.partition_by)
        clauses.append(
            f"PARTITION BY RANGE ({partition_key}) ({', '.join(partitions)})"
        )
    return " ".join(clauses)


def constraints_and_indexes_sql(table: Table, rules: TableRules) -> list[str]:
    """Build the statements that add constraints and indexes to a new table."""
    alter_clauses = [
        f"ALTER COLUMN {identifier(name)} SET NOT NULL" for name in rules.required
    ]
    alter_clauses += [f"ADD CHECK ({check})" for check in rules.checks]
    if rules.primary_key:
        alter_clauses.append(
            f"ADD PRIMARY KEY ({format_column_list(rules.primary_key)})"
        )
    statements = [
        f"ALTER TABLE {qualify_table_name(table)} {clause}" for clause in alter_clauses
    ]
    return statements + [create_index_sql(table, columns) for columns in rules.indexes]


def create_index_sql(table: Table, columns: Iterable[str], unique: bool = False) -> str:
    """Build CREATE INDEX with a randomly generated index name."""
    index_type = "UNIQUE INDEX" if unique else "INDEX"
    index_name = identifier(f"index_{uuid.uuid4().hex}")
    return f"CREATE {index_type} {index_name} ON {qualify_table_name(table)} ({format_column_list(columns)})"


def external_load_sql(
    staging_table: TableName,
    target_schema: StructType,
    columns: Iterable[str],
    locations: Iterable[str],
) -> list[str]:
    """Build the statements that load the given staging table columns via an external table."""
    external_table = staging_table.with_suffix("_files")
    external_schema = StructType([target_schema[c] for c in columns])
    return [
        create_external_sql(external_table, external_schema, locations),
        insert_select_sql(
            staging_table, external_schema.names, qualify_table_name(external_table)
        ),
        f"DROP EXTERNAL TABLE {qualify_table_name(external_table)}",
    ]


def create_external_sql(
    table: Table, schema: StructType, locations: Iterable[str]
) -> str:
    """Build CREATE EXTERNAL TABLE over COPY text files that segments fetch from the given URLs."""
    column_defs = ", ".join(map(_column_definition_sql, schema))
    return (
        f"CREATE EXTERNAL TABLE {qualify_table_name(table)} ({column_defs}) "
        f"LOCATION ({', '.join(map(literal, locations))}) FORMAT 'TEXT' ({_TEXT_FORMAT_OPTIONS})"
    )


def create_like_sql(
    table: Table, source_table: Table, append_only: bool = False
) -> str:
    """Build CREATE TABLE ... LIKE, including the source's defaults, constraints and indexes."""
    like_options = " ".join(
        f"INCLUDING {option}" for option in ("DEFAULTS", "CONSTRAINTS", "INDEXES")
    )
    statement = f"CREATE TABLE {qualify_table_name(table)} (LIKE {qualify_table_name(source_table)} {like_options})"
    return f"{statement} {_COLUMNAR_STORAGE_CLAUSE}" if append_only else statement


def add_column_sql(table: Table, field: StructField) -> str:
    """Build ALTER TABLE ... ADD COLUMN. Append-only tables require an explicit default."""
    default_clause = "" if DEFAULT_METADATA_KEY in field.metadata else " DEFAULT NULL"
    return f"ALTER TABLE {qualify_table_name(table)} ADD COLUMN {_column_definition_sql(field)}{default_clause}"


def drop_table_sql(table: Table) -> str:
    """Build DROP TABLE IF EXISTS."""
    return f"DROP TABLE IF EXISTS {qualify_table_name(table)}"


def insert_select_sql(table: Table, columns: Iterable[str], from_clause: str) -> str:
    """Build INSERT ... SELECT, matching source and target columns by name."""
    column_list = format_column_list(columns)
    return f"INSERT INTO {qualify_table_name(table)} ({column_list}) SELECT {column_list} FROM {from_clause}"


def copy_in_sql(table: Table, columns: Iterable[str]) -> str:
    """Build COPY ... FROM STDIN for the given columns."""
    return f"COPY {qualify_table_name(table)} ({format_column_list(columns)}) FROM STDIN WITH {_TEXT_FORMAT_OPTIONS}"


def copy_out_sql(query: str) -> str:
    """Build COPY ... TO STDOUT for a query, using the database's default null marker."""
    return f"COPY ({query}) TO STDOUT WITH DELIMITER '{DELIMITER}'"


def copy_on_segment_sql(table: Table, columns: Iterable[str], path_mask: str) -> str:
    """Build COPY ... ON SEGMENT. Each segment replaces ``<SEGID>`` in the path with its own ID."""
    target = f"{qualify_table_name(table)} ({format_column_list(columns)})"
    return f"COPY {target} FROM {literal(path_mask)} WITH {_TEXT_FORMAT_OPTIONS} ON SEGMENT"


def _column_definition_sql(field: StructField, override: str | None = None) -> str:
    definition = (
        f"{identifier(field.name)} {override or to_warehouse_type(field.dataType)}"
    )
    default = field.metadata.get(DEFAULT_METADATA_KEY)
    return f"{definition} DEFAULT {default}" if default else definition

"""Parquet tables in Spark's catalog, with one partition per load."""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from longshore.database_sql import to_spark_type_overrides
from longshore.errors import SchemaMismatchError
from longshore.files import SharedPath
from longshore.layout import PARTITION_NAME, Layout
from longshore.names import quote, string_literal
from longshore.operators.conform import DEFAULT_METADATA_KEY
from longshore.operators.segments import SEGMENT_ID
from longshore.warehouses.ledger import PublishedLoad

# The partition column. A Hive metastore cannot filter on a name that starts with an underscore.
LOAD_TOKEN_COLUMN = "load__token"

_ID_PROPERTY = "longshore.table_id"
_LAYOUT_PROPERTY = "longshore.layout"
# Stores a load id and the pending layout that takes effect when that load is published.
_NEXT_LAYOUT_PROPERTY = "longshore.next_layout"

# Spark reports a VARCHAR(n) column as a string and stores its declared type under this key.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_ADAPTIVE_BLOOM_FILTER_OPTIONS = {"parquet.bloom.filter.adaptive.enabled": "true"}


@dataclass(frozen=True)
class CatalogTable:
    """A table definition from the Spark catalog. ``name`` is quoted for SQL."""

    spark: SparkSession
    name: str
    table_id: str
    layout: Layout
    folder: SharedPath

    @classmethod
    def lookup(
        cls, spark: SparkSession, name: str, is_published: Callable[[str, str], object]
    ) -> CatalogTable:
        """Read a definition from the catalog. ``is_published`` takes a table id and a load id."""
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )
        properties = metadata.get("table_properties", {})
        if _ID_PROPERTY not in properties:
            raise SchemaMismatchError(f"{name} was not created as a load target")
        table_id = properties[_ID_PROPERTY]
        layout_json = properties[_LAYOUT_PROPERTY]
        load_id, next_layout_json = json.loads(
            properties.get(_NEXT_LAYOUT_PROPERTY, "[null, null]")
        )
        if load_id and is_published(table_id, load_id):
            layout_json = next_layout_json
        location = SharedPath(spark, metadata["location"])
        return cls(spark, name, table_id, Layout.from_json(layout_json), location)

    @property
    def part_column(self) -> str | None:
        """The partition column, if any, that splits a load into independently replaceable parts."""
        return next(iter(get_partition_columns(self.layout)), None)

    @functools.cached_property
    def schema(self) -> StructType:
        """The declared schema, excluding internal partition columns."""
        internal_columns = {LOAD_TOKEN_COLUMN, *get_partition_columns(self.layout)}
        full_schema = self.spark.table(self.name).schema
        return StructType(
            [field for field in full_schema if field.name not in internal_columns]
        )

    def rows(self, tokens: Iterable[str]) -> DataFrame:
        """Read the given loads, including internal columns. Other partitions are pruned."""
        tokens_sql = ", ".join(map(string_literal, tokens)) or "''"
        return self.spark.table(self.name).filter(
            f"{LOAD_TOKEN_COLUMN} IN ({tokens_sql})"
        )

    def published_rows(self, loads: Sequence[PublishedLoad]) -> DataFrame:
        """Like ``rows``, but read only the remaining parts of partially replaced loads."""
        df = self.rows(load.token for load in loads)
        predicates = [
            f"({LOAD_TOKEN_COLUMN} != {string_literal(load.token)} OR CAST({self.part_column} AS STRING) "
            f"IN ({', '.join(map(string_literal, load.parts))}))"
            for load in loads
            if not load.is_whole
        ]
        return df.filter(" AND ".join(predicates)) if predicates else df

    def create_clone(
        self,
        name: str,
        location: SharedPath,
        layout: Layout,
        *extra_columns: StructField,
    ) -> CatalogTable:
        """Create an empty table with the same columns and defaults, expected at ``location``."""
        schema = StructType([*self.schema, *extra_columns])
        table_id = uuid.uuid4().hex
        self.spark.sql(create_table_sql(name, schema, layout, table_id=table_id))
        return CatalogTable(self.spark, name, table_id, layout, location)

    def announce_layout(self, layout: Layout, load_id: str) -> None:
        """Record a pending layout that takes effect only once the given load is published."""
        properties = {
            _LAYOUT_PROPERTY: self.layout.to_json(),
            _NEXT_LAYOUT_PROPERTY: json.dumps([load_id, layout.to_json()]),
        }
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES {_pairs_sql(properties)}"
        )

    def add_columns(self, columns: StructType) -> None:
        """Add columns to the schema without rewriting data files."""
        columns_sql = ", ".join(map(_column_sql, columns))
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_sql})")

    def insert(self, df: DataFrame, token: str) -> None:
        """Insert ``df`` as one load. Declared columns must precede the layout's partition columns."""
        load_spec = f"{LOAD_TOKEN_COLUMN} = {string_literal(token)}"
        partition_spec = ", ".join([load_spec, *get_partition_columns(self.layout)])
        target = f"{self.name} PARTITION ({partition_spec})"
        df.sparkSession.sql(f"INSERT INTO {target} SELECT * FROM {{rows}}", rows=df)

    def insert_each(self, df: DataFrame) -> None:
        """Insert with dynamic partitioning by load token. ``df`` must have all stored columns."""
        df.sparkSession.sql(
            f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}", rows=df
        )

    def register_load(
        self, token: str, partition_specs: Iterable[Mapping[str, object]]
    ) -> None:
        """Register the partitions of a load whose files are already in the table directory."""
        partitions_sql = " ".join(
            _partition_sql({LOAD_TOKEN_COLUMN: token, **spec})
            for spec in partition_specs
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions_sql}")

    def stored_loads(self) -> list[str]:
        """Return the tokens of all loads that have files, whether or not visible to readers."""
        return [
            name.removeprefix(f"{LOAD_TOKEN_COLUMN}=") for name in self.folder.names()
        ]

    def stored_parts(self, token: str) -> set[str]:
        """Return the ``part_column`` values for which a load has files."""
        return {name.partition("=")[2] for name in self.load_folder(token).names()}

    def drop_load(self, token: str, parts: Collection[str] | None = None) -> None:
        """Drop a load's partitions, optionally restricted to ``parts``.

        Uses full partition specs because not every catalog supports partial ones.
        """
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_sql({LOAD_TOKEN_COLUMN: token})}"
        )
        partition_names = (row.partition for row in partitions_df.collect())
        specs = [
            dict(pair.split("=") for pair in name.split("/"))
            for name in partition_names
        ]
        if specs_to_drop := [
            spec for spec in specs if parts is None or spec[self.part_column] in parts
        ]:
            partitions_sql = ", ".join(map(_partition_sql, specs_to_drop))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partitions_sql}")

    def load_folder(self, token: str) -> SharedPath:
        """Return the load's partition directory."""
        return self.folder / f"{LOAD_TOKEN_COLUMN}={token}"


def create_table_sql(
    name: str,
    schema: StructType,
    layout: Layout,
    column_types: Mapping[str, str] | None = None,
    table_id: str | None = None,
) -> str:
    """Build the Spark SQL CREATE TABLE statement for a load target."""
    layout.require_columns(schema)
    if layout.distributed_by and not (layout.segments or layout.buckets):
        raise ValueError("a distribution key needs a number of segments or buckets")
    overrides = to_spark_type_overrides(schema, column_types)
    partition_columns = {LOAD_TOKEN_COLUMN: "STRING", **get_partition_columns(layout)}
    columns = [_column_sql(field, overrides.get(field.name)) for field in schema]
    columns += [
        f"{column} {data_type}" for column, data_type in partition_columns.items()
    ]
    properties = {
        _ID_PROPERTY: table_id or uuid.uuid4().hex,
        _LAYOUT_PROPERTY: layout.to_json(),
    }
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) USING parquet",
        f"PARTITIONED BY ({', '.join(partition_columns)})",
        f"TBLPROPERTIES {_pairs_sql(properties)}",
    ]
    if bloom_options := {
        f"parquet.bloom.filter.enabled#{key}": "true" for key in layout.rules.indexed
    }:
        clauses.append(
            f"OPTIONS {_pairs_sql(bloom_options | _ADAPTIVE_BLOOM_FILTER_OPTIONS)}"
        )
    if layout.buckets:
        bucket_keys = ", ".join(map(quote, layout.distributed_by))
        clauses.append(f"CLUSTERED BY ({bucket_keys}) INTO {layout.buckets:d} BUCKETS")
    return " ".join(clauses)


def get_partition_columns(layout: Layout) -> dict[str, str]:
    """Return the layout's range and segment partition columns, mapped to their SQL types."""
    columns = {PARTITION_NAME: "STRING"} if layout.partition_by else {}
    return columns | ({SEGMENT_ID: "INT"} if layout.segments else {})


def _pairs_sql(values: Mapping[str, str]) -> str:
    pairs = (" = ".join(map(string_literal, pair)) for pair in values.items())
    return f"({', '.join(pairs)})"


def _partition_sql(values: Mapping[str, object]) -> str:
    pairs = (f"{name} = {string_literal(str(value))}" for name, value in values.items())
    return f"PARTITION ({', '.join(pairs)})"


def _column_sql(field: StructField, override: DataType | None = None) -> str:
    char_varchar_type = (
        None if override else field.metadata.get(_CHAR_VARCHAR_METADATA_KEY)
    )
    clauses = [
        quote(field.name),
        char_varchar_type or _type_sql(override or field.dataType),
    ]
    if DEFAULT_METADATA_KEY in field.metadata:
        clauses.append(f"DEFAULT {field.metadata[DEFAULT_METADATA_KEY]}")
    if "comment" in field.metadata:
        clauses.append(f"COMMENT {string_literal(field.metadata['comment'])}")
    return " ".join(clauses)


def _type_sql(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (
            f"{quote(field.name)}: {_type_sql(field.dataType)}" for field in data_type
        )
        return f"STRUCT<{', '.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"MAP<{_type_sql(data_type.keyType)}, {_type_sql(data_type.valueType)}>"
    return "STRING" if isinstance(data_type, NullType) else data_type.simpleString()

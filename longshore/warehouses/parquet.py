"""Write-audit-publish (WAP) for Spark-managed Parquet tables.

A load is written to a staging table cloned from its target, where its row count is audited. Its
directory is then moved into the target as a new partition, so no data is copied. A single ledger
record makes all loads in a commit visible at once. That record provides the atomic multi-table
commits that Spark lacks, and allows duplicate loads to be detected.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from longshore.errors import (
    CommitConflictError,
    CountMismatchError,
    LoadError,
    NotStagedError,
)
from longshore.files import SharedPath
from longshore.layout import Layout
from longshore.names import (
    DEFAULT_NAMESPACE,
    Table,
    TableName,
    column,
    quote,
    string_literal,
)
from longshore.operators.screening import REJECT, ValidatedRows
from longshore.operators.segments import SEGMENT_ID
from longshore.results import LoadResult
from longshore.warehouses.base import (
    STAGING_PREFIX,
    StagedLoad,
    Warehouse,
    new_load_id,
    staging_name,
)
from longshore.warehouses.catalog import (
    LOAD_TOKEN_COLUMN,
    CatalogTable,
    create_table_sql,
    get_partition_columns,
)
from longshore.warehouses.enforcing import enforce_constraints
from longshore.warehouses.ledger import Ledger, PublishedLoad
from longshore.warehouses.parquet_files import (
    Audit,
    WrittenLoad,
    audit_loads,
    read_rejects,
    write_load,
    write_screened,
)

BUCKET_NO = "bucket_no"

log = logging.getLogger(__name__)


@dataclass(eq=False)
class ParquetLoad(StagedLoad):
    """A staged load with the metadata needed to commit it."""

    target: CatalogTable = field(repr=False)
    written: WrittenLoad = field(repr=False)
    replaces: Sequence[PublishedLoad] = field(default=(), repr=False)
    result: LoadResult | None = None

    @property
    def new_layout(self) -> Layout | None:
        """The layout this load applies to its target, or None if unchanged."""
        layout = self.written.table.layout
        return layout if layout != self.target.layout else None


class ParquetWarehouse(Warehouse):
    """Parquet tables stored under ``root`` and registered in the session catalog.

    Each namespace is a database whose name starts with ``database_prefix``. By default the prefix
    is derived from the root, so warehouses never share tables. The file system must support atomic
    directory renames, and tables outlive the process only with a persistent catalog such as a
    metastore. Writes to a table with a primary key must not run concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        database_prefix: str | None = None,
    ):
        super().__init__(spark, namespace)
        self.root = SharedPath(spark, SharedPath(spark, root).uri)
        self.ledger = Ledger(self.root / "ledger")
        digest = hashlib.sha256(str(self.root).encode()).hexdigest()
        self._prefix = (
            f"w{digest[:12]}_" if database_prefix is None else database_prefix
        )

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name, quoted for Spark SQL."""
        namespace, name = self.resolve(table)
        return f"{self._database(namespace)}.{quote(name)}"

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace's database if it does not exist."""
        location = string_literal(str(self.root / f"{namespace}.db"))
        database = self._database(namespace)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")

    def table_exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.catalog_name(table))

    def schema(self, table: Table) -> StructType:
        return self._lookup(table).schema

    def layout(self, table: Table) -> Layout:
        """Return the table's layout."""
        return self._lookup(table).layout

    def create_table(
        self,
        table: Table,
        schema: StructType,
        layout: Layout = Layout(),
        column_types: Mapping[str, str] | None = None,
    ) -> None:
        statement = create_table_sql(
            self.catalog_name(table), schema, layout, column_types
        )
        if not self.table_exists(table):
            self.create_namespace(self.resolve(table).namespace)
            self.spark.sql(statement)

    def create_table_like(self, table: Table, source_table: Table) -> None:
        self.create_namespace(self.resolve(table).namespace)
        source = self._lookup(source_table)
        self.spark.sql(
            create_table_sql(self.catalog_name(table), source.schema, source.layout)
        )

    def add_columns(self, table: Table, columns: StructType) -> None:
        self._lookup(table).add_columns(columns)

    def drop_table(self, table: Table) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(table)}")

    def read(self, table: Table) -> DataFrame:
        return self.snapshot(table)[0]

    def snapshot(self, *tables: Table) -> list[DataFrame]:
        """Read a consistent snapshot of several tables as of the same commit."""
        catalog_tables = [self._lookup(table) for table in tables]
        live_loads = self.ledger.live_loads(
            *(table.table_id for table in catalog_tables)
        )
        return [
            _drop_internal_columns(table, table.published_rows(loads))
            for table, loads in zip(catalog_tables, live_loads)
        ]

    def read_placed(
        self, table: Table, loads: Sequence[PublishedLoad] | None = None
    ) -> DataFrame:
        """Read committed rows along with the layout's partition and bucket columns.

        These are ``partition_name``, ``segment_id`` and ``bucket_no``, where applicable. Filters on
        the first two use partition pruning. ``loads`` restricts the read to the given live loads.
        """
        catalog_table = self._lookup(table)
        loads = (
            self.ledger.live_loads(catalog_table.table_id)[0]
            if loads is None
            else loads
        )
        df = catalog_table.published_rows(loads)
        if catalog_table.layout.buckets:
            bucket_suffix = F.substring_index(
                F.substring_index("_metadata.file_name", ".", 1), "_", -1
            )
            df = df.withColumn(BUCKET_NO, bucket_suffix.cast("int"))
        return df.drop(LOAD_TOKEN_COLUMN)

    def live_loads(
        self, table: Table, parts: Collection[str] | None = None
    ) -> list[PublishedLoad]:
        """Return the loads in the table's current snapshot, oldest first.

        ``parts`` restricts them to the given range partitions, or segments if there are no ranges.
        """
        loads = self.ledger.live_loads(self._lookup(table).table_id)[0]
        return (
            loads
            if parts is None
            else [pruned for load in loads if (pruned := load.within(parts)).parts]
        )

    def read_loads(self, table: Table, loads: Sequence[PublishedLoad]) -> DataFrame:
        """Read the rows of the given live loads."""
        catalog_table = self._lookup(table)
        return _drop_internal_columns(
            catalog_table, catalog_table.published_rows(loads)
        )

    def is_committed(self, table: Table, load_id: str) -> bool:
        if not self.ledger.knows(load_id):
            return False
        return self.ledger.find(self._lookup(table).table_id, load_id) is not None

    def append(
        self,
        df: DataFrame,
        table: Table,
        *,
        routed: bool = False,
        per_partition: bool = False,
    ) -> LoadResult:
        """Write directly to the table. Concurrent writers must use staging instead.

        With ``routed``, each row is written to the segment given by its ``segment_id``, without
        validating that id or shuffling, as when loading segments directly. With
        ``per_partition``, the result includes per-partition metrics as well as totals.
        """
        target = self._lookup(table)
        table_name = self.resolve(table)
        written = write_load(df, target, routed, per_partition)
        [audit] = audit_loads([written])
        try:
            _validate_row_count(table_name, audit.result.rows_sent, audit)
            self._enforce_rules(table_name, target, [written])
        except LoadError:
            target.drop_load(written.token)
            raise
        if audit.places:
            self.ledger.record(
                [
                    _build_published_load(
                        table_name, target, written.token, written, audit
                    )
                ]
            )
        log.info("appended to %s: %s", table_name, audit.result)
        return audit.result

    def stage(
        self,
        df: DataFrame,
        table: Table,
        load_id: str | None = None,
        *,
        routed: bool = False,
    ) -> ParquetLoad:
        return self._stage(table, load_id, partial(write_load, df, routed=routed))

    def stage_rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
        *,
        loads: Sequence[PublishedLoad] | None = None,
        routed: bool = False,
        layout: Layout | None = None,
    ) -> ParquetLoad:
        """Stage ``transform(existing rows)``, which atomically replaces those rows on commit.

        The existing rows are read from ``loads`` (the whole table by default) and include their
        ``partition_name`` and ``segment_id``, if any. Concurrent appends are preserved, while a
        competing rewrite causes a commit conflict. Pass ``layout`` to also change the table's
        range partitions on commit.
        """
        target = self._lookup(table)
        replaced_loads = (
            self.ledger.live_loads(target.table_id)[0] if loads is None else loads
        )
        columns = [*target.schema.names, SEGMENT_ID] if routed else target.schema.names
        df = transform(
            target.published_rows(replaced_loads).drop(LOAD_TOKEN_COLUMN)
        ).select(*map(column, columns))
        load = self._stage(
            table, load_id, partial(write_load, df, routed=routed), layout=layout
        )
        load.replaces = replaced_loads
        return load

    def drop_replaced(self, table: Table) -> None:
        """Delete data superseded by rewrites. Call this only when no readers are still using it."""
        catalog_table = self._lookup(table)
        live_by_token = {
            load.token: load
            for load in self.ledger.live_loads(catalog_table.table_id)[0]
        }
        for token in catalog_table.stored_loads():
            if token not in live_by_token and self.ledger.was_replaced(token):
                catalog_table.drop_load(token)
        for token, load in live_by_token.items():
            if not load.is_whole and (
                stale_parts := catalog_table.stored_parts(token) - load.parts.keys()
            ):
                catalog_table.drop_load(token, stale_parts)

    def read_staged(self, load: ParquetLoad) -> DataFrame:
        """Read a staged load's rows for validation before commit."""
        return _read_written_rows(load.written)

    def staged_parts(self, load: ParquetLoad) -> dict[str, int]:
        """Return staged row counts per range partition, or per segment if there are no ranges."""
        return audit_loads([load.written])[0].parts

    def count_staged(self, load: ParquetLoad) -> int:
        return self.read_staged(load).count() if self.table_exists(load.staging) else 0

    def staging_tables(self, namespace: str | None = None) -> list[TableName]:
        """List a namespace's staging tables, for both running and abandoned loads."""
        namespace = namespace or self.namespace
        self.create_namespace(namespace)
        query = f"SHOW TABLES IN {self._database(namespace)} LIKE '{STAGING_PREFIX}*'"
        return [
            TableName(namespace, row.tableName)
            for row in self.spark.sql(query).collect()
        ]

    def commit(
        self, *loads: ParquetLoad, notes: Mapping | None = None
    ) -> list[LoadResult]:
        pending = [
            load for load in dict.fromkeys(loads) if not self._already_committed(load)
        ]
        for load in pending:
            self._require_committable(load)
        audits = dict(zip(pending, audit_loads([load.written for load in pending])))
        for load, audit in audits.items():
            _validate_row_count(load.table, load.rows_sent, audit)
        for table, target in {load.table: load.target for load in pending}.items():
            table_loads = [load for load in pending if load.table == table]
            replaced_loads = [
                replaced for load in table_loads for replaced in load.replaces
            ]
            self._enforce_rules(
                table, target, [load.written for load in table_loads], replaced_loads
            )
        changes = {
            load: audit
            for load, audit in audits.items()
            if audit.places or load.replaces or load.new_layout
        }
        if changes:
            self._publish(changes, notes)
        for load, audit in audits.items():
            load.result = audit.result
            log.info(
                "committed load %s to %s: %s", load.load_id, load.table, load.result
            )
        for load in loads:
            self.drop_table(load.staging)
        return [load.result for load in loads]

    @contextmanager
    def _stage_accepted(
        self, validated: ValidatedRows, table: Table, load_id: str | None
    ) -> Iterator[tuple[ParquetLoad, DataFrame | None]]:
        write = partial(write_screened, validated)
        load = self._stage(table, load_id, write, validated.rows.schema[REJECT])
        yield load, (
            read_rejects(load.written) if load.written.meter.rows_set_aside else None
        )

    def _stage(
        self,
        table: Table,
        load_id: str | None,
        write: Callable[[CatalogTable], WrittenLoad],
        *extra_columns: StructField,
        layout: Layout | None = None,
    ) -> ParquetLoad:
        target = self._lookup(table)
        table_name = self.resolve(table)
        load_id = load_id or new_load_id()
        staging = staging_name(table_name, load_id)
        location = target.folder.parent / staging.name
        if self.table_exists(staging):
            self.drop_table(staging)
        clone_args = (
            self.catalog_name(staging),
            location,
            layout or target.layout,
            *extra_columns,
        )
        try:
            written = write(target.create_clone(*clone_args))
        except Exception:
            self.drop_table(staging)
            raise
        return ParquetLoad(
            self, table_name, load_id, staging, written.meter.rows_sent, target, written
        )

    def _already_committed(self, load: ParquetLoad) -> bool:
        if load.result is None:
            published = self.ledger.find(load.target.table_id, load.load_id)
            load.result = published and published.result
        return load.result is not None

    def _require_committable(self, load: ParquetLoad) -> None:
        staging = load.written.table
        has_files = staging.load_folder(load.written.token).exists()
        if not (has_files or self._is_current(load.staging, staging)):
            raise NotStagedError(
                f"the load {load.load_id} of {load.table} is no longer staged"
            )
        if not self._is_current(load.table, load.target):
            raise CommitConflictError(
                f"{load.table} was redefined after the load was staged"
            )

    def _is_current(self, table: TableName, expected: CatalogTable) -> bool:
        current = self._lookup(table) if self.table_exists(table) else None
        return bool(current) and (current.table_id, current.layout) == (
            expected.table_id,
            expected.layout,
        )

    def _enforce_rules(
        self,
        table_name: TableName,
        target: CatalogTable,
        written_loads: Sequence[WrittenLoad],
        replaced_loads: Sequence[PublishedLoad] = (),
    ) -> None:
        def read_retained_rows() -> DataFrame:
            replaced_part_ids = {
                part_id for load in replaced_loads for part_id in load.pieces
            }
            retained_loads = [
                load.within(
                    [
                        part
                        for part in load.parts
                        if f"{load.token}/{part}" not in replaced_part_ids
                    ]
                )
                for load in self.ledger.live_loads(target.table_id)[0]
                if not replaced_part_ids.issuperset(load.pieces)
            ]
            return target.published_rows(retained_loads)

        rules = target.layout.rules
        if rules.required or rules.checks:
            columns = list(map(column, target.schema.names))
            new_df = reduce(
                DataFrame.union,
                (_read_written_rows(load).select(columns) for load in written_loads),
            )
            enforce_constraints(rules, table_name, new_df, read_retained_rows)

    def _publish(self, audits: dict[ParquetLoad, Audit], notes: Mapping | None) -> None:
        entries = [
            _build_published_load(
                load.table,
                load.target,
                load.load_id,
                load.written,
                audit,
                load.replaces,
            )
            for load, audit in audits.items()
        ]
        try:
            for load, audit in audits.items():
                self._attach(load, audit.places)
                if load.new_layout:
                    load.target.announce_layout(load.new_layout, load.load_id)
            self.ledger.record(entries, notes)
        except Exception:
            # The ledger write may have succeeded despite the error, so check before rolling back.
            recorded = self.ledger.find(entries[0].table_id, entries[0].load_id)
            if not (recorded and recorded.token == entries[0].token):
                for load in audits:
                    self._detach(load)
            raise

    def _attach(self, load: ParquetLoad, partition_specs: list[dict]) -> None:
        """Move staged files into the target. They stay invisible until recorded in the ledger."""
        token = load.written.token
        if partition_specs:
            load.written.table.load_folder(token).move_to(
                load.target.load_folder(token)
            )
            load.target.register_load(token, partition_specs)

    def _detach(self, load: ParquetLoad) -> None:
        """Roll back ``_attach`` by moving the load's files back to its staging table."""
        token = load.written.token
        if load.target.load_folder(token).exists():
            load.target.load_folder(token).move_to(
                load.written.table.load_folder(token)
            )
            load.target.drop_load(token)

    def _database(self, namespace: str) -> str:
        return quote(self._prefix + namespace)

    def _lookup(self, table: Table) -> CatalogTable:
        return CatalogTable.lookup(
            self.spark, self.catalog_name(table), self.ledger.find
        )


def _validate_row_count(table: TableName, rows_sent: int, audit: Audit) -> None:
    if audit.result.rows_loaded != rows_sent:
        raise CountMismatchError(str(table), rows_sent, audit.result.rows_loaded)


def _build_published_load(
    table_name: TableName,
    target: CatalogTable,
    load_id: str,
    written: WrittenLoad,
    audit: Audit,
    replaced_loads: Sequence[PublishedLoad] = (),
) -> PublishedLoad:
    identifiers = str(table_name), target.table_id, load_id, written.token
    totals = audit.result.rows_sent, audit.result.rows_loaded, audit.result.task_seconds
    replaced_part_ids = [part_id for load in replaced_loads for part_id in load.pieces]
    return PublishedLoad(*identifiers, *totals, replaced_part_ids, audit.parts)


def _read_written_rows(written: WrittenLoad) -> DataFrame:
    return _drop_internal_columns(written.table, written.table.rows([written.token]))


def _drop_internal_columns(table: CatalogTable, df: DataFrame) -> DataFrame:
    return df.drop(LOAD_TOKEN_COLUMN, *get_partition_columns(table.layout))

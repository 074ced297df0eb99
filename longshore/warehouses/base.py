"""Base warehouse interface: table management, direct appends, and atomic staged commits."""

from __future__ import annotations

import hashlib
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from longshore.frames import cached
from longshore.layout import Layout
from longshore.names import DEFAULT_NAMESPACE, Table, TableName
from longshore.operators.screening import ValidatedRows
from longshore.results import LoadResult

STAGING_PREFIX = "longshore_staging_"

# Rows to add to each table in one commit. ValidatedRows also populate the table's reject table.
RowsByTable = Mapping[Table, DataFrame | ValidatedRows]


@dataclass(eq=False)
class StagedLoad:
    """A load held in its own staging table, not yet visible to readers of the target table."""

    warehouse: Warehouse = field(repr=False)
    table: TableName
    load_id: str
    staging: TableName
    rows_sent: int

    @property
    def rows_loaded(self) -> int:
        """The staging table's current row count, recomputed on every access."""
        return self.warehouse.count_staged(self)

    def commit(self) -> LoadResult:
        """Commit only this load. Use ``Warehouse.commit`` to commit several atomically."""
        return self.warehouse.commit(self)[0]

    def abort(self) -> None:
        """Drop the staged rows, after which the load cannot be committed."""
        self.warehouse.abort(self)


class Warehouse(ABC):
    """A collection of namespaced tables. Unqualified table names resolve to ``namespace``.

    Input columns are matched to table columns by name. Missing columns get their default value or
    null, and columns that are not in the table raise an error.
    """

    def __init__(self, spark: SparkSession, namespace: str = DEFAULT_NAMESPACE):
        self.spark = spark
        self.namespace = namespace

    def resolve(self, table: Table) -> TableName:
        """Return the namespace-qualified table name."""
        return TableName.of(table, self.namespace)

    def reject_table(self, table: Table) -> TableName:
        """Return the name of the table that stores rejected rows: ``<table>_rejects``."""
        return self.resolve(table).with_suffix("_rejects")

    @abstractmethod
    def table_exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def schema(self, table: Table) -> StructType:
        """Return the table's schema."""

    @abstractmethod
    def create_table(
        self,
        table: Table,
        schema: StructType,
        layout: Layout = Layout(),
        column_types: Mapping[str, str] | None = None,
    ) -> None:
        """Create an empty table if it does not exist.

        ``column_types`` overrides column types with warehouse types, such as ``NUMERIC(18,4)``.
        """

    @abstractmethod
    def create_table_like(self, table: Table, source_table: Table) -> None:
        """Create an empty table, if absent, with the source's columns, defaults and constraints."""

    @abstractmethod
    def add_columns(self, table: Table, columns: StructType) -> None:
        """Add nullable columns, which are null for existing rows."""

    @abstractmethod
    def drop_table(self, table: Table) -> None:
        """Drop the table and its data if it exists. Its load ids can then be reused."""

    @abstractmethod
    def append(self, df: DataFrame, table: Table) -> LoadResult:
        """Write all partitions directly to the table, in parallel and without staging."""

    @abstractmethod
    def stage(
        self, df: DataFrame, table: Table, load_id: str | None = None
    ) -> StagedLoad:
        """Write to a new staging table with the target's schema, leaving the target unchanged.

        Each ``load_id`` is committed at most once per table, which makes reruns idempotent. Any
        staging table left by a previous run with the same id is replaced.
        """

    @abstractmethod
    def count_staged(self, load: StagedLoad) -> int:
        """Return the row count of the load's staging table."""

    @abstractmethod
    def commit(
        self, *loads: StagedLoad, notes: Mapping | None = None
    ) -> list[LoadResult]:
        """Atomically publish staged loads in order and drop their staging tables.

        Each load's staged row count must match the number of rows sent. On failure, the loads
        remain staged. Already committed loads and empty loads are no-ops.
        ``notes`` are stored with the commit record.
        """

    @abstractmethod
    def is_committed(self, table: Table, load_id: str) -> bool:
        """Return whether a load with this id has been committed to the table."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return the table's committed rows."""

    def abort(self, load: StagedLoad) -> None:
        """Drop the load's staging table. Aborting a committed load is a no-op."""
        self.drop_table(load.staging)

    def finish_if_committed(self, load_id: str | None, *tables: Table) -> bool:
        """Return whether this load is already committed to any of the tables and must be skipped.

        If so, also drop its staging tables, in case the previous run crashed before cleaning up.
        """
        if not (load_id and any(self.is_committed(table, load_id) for table in tables)):
            return False
        for table in tables:
            self.drop_table(staging_name(self.resolve(table), load_id))
        return True

    @contextmanager
    def staged(
        self, rows: RowsByTable, load_id: str | None = None
    ) -> Iterator[list[StagedLoad]]:
        """Stage each table's rows and yield the loads, aborting all of them on error.

        Tables that have already committed ``load_id`` are skipped. A reject table may also be
        skipped if there are no rejected rows.
        """
        loads: list[StagedLoad] = []
        try:
            for table, table_rows in rows.items():
                if not isinstance(table_rows, ValidatedRows):
                    if not self.finish_if_committed(load_id, table):
                        loads.append(self.stage(table_rows, table, load_id))
                elif not self.finish_if_committed(
                    load_id, table, self.reject_table(table)
                ):
                    with self._stage_accepted(table_rows, table, load_id) as (
                        accepted_load,
                        rejected_df,
                    ):
                        loads.append(accepted_load)
                        if rejected_df is not None:
                            loads.append(
                                self.stage(
                                    rejected_df, self.reject_table(table), load_id
                                )
                            )
            yield loads
        except Exception:
            for load in loads:
                load.abort()
            raise

    def load_together(
        self,
        rows: RowsByTable,
        load_id: str | None = None,
        notes: Mapping | None = None,
    ) -> Mapping[TableName, LoadResult]:
        """Stage each table's rows and commit atomically. A repeated load reports zero counts."""
        with self.staged(rows, load_id) as loads:
            results = self.commit(*loads, notes=notes)
        return defaultdict(LoadResult, zip((load.table for load in loads), results))

    def load(
        self,
        df: DataFrame,
        table: Table,
        load_id: str | None = None,
        notes: Mapping | None = None,
    ) -> LoadResult:
        """Stage a DataFrame and commit it."""
        return self.load_together({table: df}, load_id, notes)[self.resolve(table)]

    @contextmanager
    def _stage_accepted(
        self, validated: ValidatedRows, table: Table, load_id: str | None
    ) -> Iterator[tuple[StagedLoad, DataFrame | None]]:
        """Stage valid rows and yield the load and any rejects, without rescanning the input."""
        with cached(validated.rows):
            yield self.stage(validated.accepted, table, load_id), validated.rejected


def bulk_append(
    df: DataFrame, warehouse: Warehouse, table: str, namespace: str | None = None
) -> LoadResult:
    """Append a DataFrame without staging, creating the table from its schema if needed."""
    table_name = TableName.of(table, namespace or warehouse.namespace)
    warehouse.create_table(table_name, df.schema)
    return warehouse.append(df, table_name)


def new_load_id() -> str:
    """Generate a random id for a load that will not be resubmitted."""
    return uuid.uuid4().hex


def staging_name(table: TableName, load_id: str) -> TableName:
    """Return a staging table name that is stable across retries and short enough for any database."""
    digest = hashlib.sha256(f"{table}\0{load_id}".encode()).hexdigest()
    return TableName(table.namespace, STAGING_PREFIX + digest[:32])

"""Load valid rows and quarantine rejected rows in a single commit, so no row is dropped."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from longshore.layout import Layout
from longshore.names import Table
from longshore.operators.screening import ValidatedRows
from longshore.results import LoadResult
from longshore.warehouses.base import Warehouse


class ValidatedLoadResult(NamedTuple):
    """Load results for the target and reject tables, which together cover every input row."""

    loaded: LoadResult
    rejected: LoadResult


def read_rejects(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the committed rows of a table's reject table."""
    return warehouse.read(warehouse.reject_table(table))


def create_target_and_reject_tables(
    validated: ValidatedRows,
    warehouse: Warehouse,
    table: Table,
    layout: Layout = Layout(),
) -> None:
    """Create the target and reject tables from the rows' schemas if they do not exist."""
    warehouse.create_table(table, validated.accepted.schema, layout)
    warehouse.create_table(warehouse.reject_table(table), validated.rejected.schema)


def load_with_quarantine(
    validated: ValidatedRows,
    warehouse: Warehouse,
    table: Table,
    load_id: str | None = None,
) -> ValidatedLoadResult:
    """Load accepted rows into the table and rejected rows into its reject table in one commit."""
    create_target_and_reject_tables(validated, warehouse, table)
    results = warehouse.load_together({table: validated}, load_id)
    return ValidatedLoadResult(
        results[warehouse.resolve(table)], results[warehouse.reject_table(table)]
    )

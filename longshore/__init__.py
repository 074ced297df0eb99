"""Bulk load tables and streams into a sharded warehouse with Spark."""

import sys

from pyspark import cloudpickle

from longshore.errors import (
    CommitConflictError,
    ConstraintError,
    CountMismatchError,
    LoadError,
    LoadTimeoutError,
    NotStagedError,
    SchemaMismatchError,
)
from longshore.layout import Layout, Range
from longshore.names import TableName
from longshore.results import LoadResult
from longshore.streaming.batches import Schedule
from longshore.table_rules import TableRules
from longshore.warehouses.base import StagedLoad, Warehouse, bulk_append
from longshore.warehouses.opening import open_warehouse
from longshore.warehouses.parquet import ParquetWarehouse

# Pickle the helpers that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "CommitConflictError",
    "ConstraintError",
    "CountMismatchError",
    "Layout",
    "LoadError",
    "LoadResult",
    "LoadTimeoutError",
    "NotStagedError",
    "ParquetWarehouse",
    "Range",
    "Schedule",
    "SchemaMismatchError",
    "StagedLoad",
    "TableName",
    "TableRules",
    "Warehouse",
    "bulk_append",
    "open_warehouse",
]

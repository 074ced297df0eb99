"""Table maintenance jobs. Each commits atomically, so readers never see a partial change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.errors import CountMismatchError, LoadError
from longshore.names import Names, Table, all_not_null, name_list
from longshore.operators.merge import latest_per_key, merge_changes
from longshore.operators.reconcile import (
    REMOVED_COPIES,
    deduplicate_rows,
    find_missing_rows,
)
from longshore.operators.screening import REASON, ValidatedRows
from longshore.operators.segments import SEGMENT_ID, with_segment
from longshore.results import LoadResult
from longshore.warehouses.base import Warehouse, new_load_id
from longshore.warehouses.parquet import ParquetLoad, ParquetWarehouse

MOVED_FROM = "moved_from"


def backfill_missing(
    source_df: DataFrame, warehouse: Warehouse, table: Table, keys: Names
) -> LoadResult:
    """Append one source row for each key missing from the table. The backfill is idempotent."""
    return warehouse.load(
        find_missing_rows(source_df, warehouse.read(table), name_list(keys)), table
    )


def stage_upsert(
    changes: DataFrame,
    warehouse: ParquetWarehouse,
    table: Table,
    keys: Names,
    order_by: Names,
    load_id: str | None = None,
) -> list[ParquetLoad]:
    """Stage an upsert of the latest change per key and return the loads to commit together.

    The loads also append the change feed to ``<table>_changes`` and rows with a null key to the
    reject table. If the table has a ``change_kind`` column, it records each row's merge outcome.
    """
    if warehouse.layout(table).append_only:
        raise LoadError(f"{table} is append-only and takes no merges")
    load_id = load_id or new_load_id()
    has_key = all_not_null(name_list(keys))
    changes_by_table = {
        warehouse.resolve(table).with_suffix("_changes"): changes.filter(has_key),
        warehouse.reject_table(table): changes.filter(~has_key).withColumn(
            REASON, F.lit("null_key")
        ),
    }
    for name, df in changes_by_table.items():
        warehouse.create_table(name, df.schema)
    if warehouse.finish_if_committed(load_id, table, *changes_by_table):
        return []
    with warehouse.staged(changes_by_table, load_id) as loads:
        latest_df = latest_per_key(warehouse.read_staged(loads[0]), keys, order_by)
        merge = partial(merge_changes, changes=latest_df, keys=keys)
        merge_load = warehouse.stage_rewrite(table, merge, load_id)
    return [merge_load, *loads]


def deduplicate_table(
    warehouse: ParquetWarehouse, table: Table, columns: Sequence[str], keep_least: str
) -> LoadResult:
    """Rewrite a table with one row per distinct value of ``columns``, and drop the old rows.

    The table must consist of those columns and ``keep_least``. A ``removed_copies`` column is
    added. Its sum plus the new row count must equal the old row count before anything is replaced.
    """
    names = warehouse.schema(table).names
    if extra_columns := [
        name for name in names if name not in (*columns, keep_least, REMOVED_COPIES)
    ]:
        raise LoadError(
            f"rebuilding {table} would lose its columns {', '.join(extra_columns)}"
        )
    if REMOVED_COPIES not in names:
        warehouse.add_columns(table, StructType().add(REMOVED_COPIES, "long"))
    rewrite = warehouse.stage_rewrite(
        table, lambda df: deduplicate_rows(df, columns, keep_least)
    )
    removed_count = (
        warehouse.read_staged(rewrite).agg(F.sum(REMOVED_COPIES)).first()[0] or 0
    )
    return commit_validated_rewrite(warehouse, rewrite, removed_count)


def repair_placement(warehouse: ParquetWarehouse, table: Table) -> LoadResult:
    """Move each row to the segment its distribution key maps to, and drop the old rows.

    A ``moved_from`` column records the previous segment of each row moved by this run. Only those
    rows are shuffled.
    """
    layout = warehouse.layout(table)
    if not layout.segments:
        raise LoadError(f"{table} is not stored by segment")
    if MOVED_FROM not in warehouse.schema(table).names:
        warehouse.add_columns(table, StructType().add(MOVED_FROM, "integer"))

    def redistribute(df: DataFrame) -> DataFrame:
        with_origin_df = df.withColumn(MOVED_FROM, F.col(SEGMENT_ID))
        routed_df = with_segment(
            with_origin_df, layout.distributed_by, layout.segments, layout.null_segment
        )
        is_unchanged = F.col(MOVED_FROM) == F.col(SEGMENT_ID)
        unchanged_df = routed_df.filter(is_unchanged).withColumn(
            MOVED_FROM, F.lit(None).cast("int")
        )
        return unchanged_df.union(
            routed_df.filter(~is_unchanged).hint("rebalance", SEGMENT_ID)
        )

    return commit_validated_rewrite(
        warehouse, warehouse.stage_rewrite(table, redistribute, routed=True)
    )


def compact_loads(
    warehouse: ParquetWarehouse, table: Table, small_rows: int
) -> LoadResult:
    """Compact loads with fewer than ``small_rows`` rows into one, and delete their old files.

    Each streaming batch adds a partition of small files, which slows down reads. Large loads are
    left untouched, compacted loads keep their ids, and writers do not need to pause.
    """
    small_loads = [
        load for load in warehouse.live_loads(table) if load.rows_loaded < small_rows
    ]
    if len(small_loads) < 2:
        return LoadResult()
    rewrite = warehouse.stage_rewrite(
        table, lambda df: df.hint("rebalance"), loads=small_loads
    )
    return commit_validated_rewrite(warehouse, rewrite)


def retry_rejects(
    warehouse: ParquetWarehouse,
    table: Table,
    validate: Callable[[DataFrame], ValidatedRows],
) -> LoadResult:
    """Revalidate rejected rows, e.g. with relaxed rules, and move the valid ones into the table.

    A single commit appends them to the table and removes them from the reject table, so each row
    is always in exactly one of the two.
    """
    reject_table = warehouse.reject_table(table)
    old_loads = warehouse.live_loads(reject_table)
    validated = validate(warehouse.read_loads(reject_table, old_loads).drop(REASON))
    with warehouse.staged({table: validated}) as loads:
        if len(loads) == 1:
            loads.append(
                warehouse.stage(warehouse.read_loads(reject_table, []), reject_table)
            )
        accepted_load, rejected_load = loads
        rejected_load.replaces = old_loads
        _validate_rewrite_row_count(rejected_load, accepted_load.rows_sent)
        result, _ = warehouse.commit(accepted_load, rejected_load)
    warehouse.drop_replaced(reject_table)
    return result


def commit_validated_rewrite(
    warehouse: ParquetWarehouse, rewrite: ParquetLoad, removed_count: int = 0
) -> LoadResult:
    """Validate a rewrite's row count, commit it, and drop the replaced rows."""
    _validate_rewrite_row_count(rewrite, removed_count)
    result = rewrite.commit()
    warehouse.drop_replaced(rewrite.table)
    return result


def _validate_rewrite_row_count(rewrite: ParquetLoad, removed_count: int) -> None:
    """Abort the rewrite and raise unless its written and removed rows add up to those replaced."""
    expected_count = sum(load.rows_loaded for load in rewrite.replaces)
    if rewrite.rows_sent + removed_count != expected_count:
        rewrite.abort()
        raise CountMismatchError(
            str(rewrite.table), expected_count, rewrite.rows_sent + removed_count
        )

"""Write loads to catalog table partitions and audit the row counts of the resulting files."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from longshore.layout import Layout
from longshore.names import column, string_literal
from longshore.operators.conform import conform_strictly
from longshore.operators.screening import REJECT, ValidatedRows
from longshore.operators.segments import SEGMENT_ID, with_segment
from longshore.results import LoadResult
from longshore.warehouses.base import new_load_id
from longshore.warehouses.catalog import (
    LOAD_TOKEN_COLUMN,
    CatalogTable,
    get_partition_columns,
)
from longshore.warehouses.metering import PartitionMeter, WriteMeter

# Staging table partition for rejected rows, which are written with a load but excluded from it.
_REJECTED = "rejected"

# Up to this many rows, counting a load in a single task is faster than shuffling.
_FOOTER_AUDIT_MAX_ROWS = 1_000_000
# Up to this many files, reading the Parquet footers is faster than starting a Spark job.
_FOOTER_AUDIT_MAX_FILES = 16


@dataclass(frozen=True)
class WrittenLoad:
    """A load written to partition ``token`` of ``table``, with its write metrics."""

    table: CatalogTable
    token: str
    meter: WriteMeter


@dataclass(frozen=True)
class Audit:
    """The actual row counts of a written load and its non-empty range and segment partitions."""

    result: LoadResult
    places: list[dict]
    parts: dict[str, int]


def write_load(
    frame: DataFrame,
    table: CatalogTable,
    routed: bool = False,
    per_partition: bool = False,
) -> WrittenLoad:
    """Write the rows to a new partition. Routed rows already have a segment ID and skip the shuffle."""
    schema = table.schema.add(SEGMENT_ID, "integer") if routed else table.schema
    df = _add_partition_columns(conform_strictly(frame, schema), table.layout)
    if not routed:
        df = _rebalance_by_layout(df, table.layout)
    meter = PartitionMeter(df) if per_partition else WriteMeter(df)
    token = new_load_id()
    table.insert(meter.rows, token)
    return WrittenLoad(table, token, meter)


def write_screened(screened: ValidatedRows, staging: CatalogTable) -> WrittenLoad:
    """Write valid rows as a load and rejected rows for ``read_rejects`` in a single pass.

    The table must have a ``_reject`` column. Separate writes would require parsing the input twice
    or caching all of it on the executors.
    """
    is_valid = F.col(REJECT).isNull()
    token = new_load_id()
    data_columns = (
        F.when(is_valid, column(name)).alias(name) for name in screened.accepted.columns
    )
    conformed_df = conform_strictly(
        screened.rows.select(*data_columns, REJECT), staging.schema
    )
    df = _add_partition_columns(conformed_df, staging.layout)
    meter = WriteMeter(
        _rebalance_by_layout(df, staging.layout), where=f"{REJECT} IS NULL"
    )
    staging.insert_each(
        meter.rows.withColumn(
            LOAD_TOKEN_COLUMN, F.when(is_valid, token).otherwise(_REJECTED)
        )
    )
    return WrittenLoad(staging, token, meter)


def read_rejects(load: WrittenLoad) -> DataFrame:
    """Read the rejected rows from ``write_screened``. Dropping the staging table deletes them."""
    return ValidatedRows(load.table.rows([_REJECTED])).rejected


def audit_loads(loads: list[WrittenLoad]) -> list[Audit]:
    """Count the rows actually written to each load's files, using at most one query.

    The query returns one row per load and one per partition, regardless of the number of files.
    """
    footer_stats = [_audit_from_footers(load) for load in loads]
    totals = [row for rows in footer_stats for row in rows or ()]
    if queries := [
        _audit_sql(load) for load, rows in zip(loads, footer_stats) if rows is None
    ]:
        totals += loads[0].table.spark.sql(" UNION ALL ".join(queries)).collect()

    def build_audit(load: WrittenLoad) -> Audit:
        load_totals = [row for row in totals if row.token == load.token]
        partitions = [
            (json.loads(row.place), row.rows) for row in load_totals if row.place
        ]
        rows_by_part = Counter()
        for partition, row_count in partitions if load.table.part_column else ():
            rows_by_part[str(partition[load.table.part_column])] += row_count
        result = load.meter.result([row for row in load_totals if not row.place])
        return Audit(
            result, [partition for partition, _ in partitions], dict(rows_by_part)
        )

    return [build_audit(load) for load in loads]


def _audit_from_footers(load: WrittenLoad) -> list[Row] | None:
    """Build ``_audit_sql``-style rows from Parquet footers.

    Return None unless a small number of tasks wrote one file each.
    """
    if (
        load.table.part_column
        or load.meter.tasks > _FOOTER_AUDIT_MAX_FILES
        or load.meter.needs_each_task
    ):
        return None
    load_dir = load.table.load_folder(load.token)
    files = [load_dir / name for name in load_dir.names()]
    if len(files) > load.meter.tasks:
        return None
    common_fields = {"token": load.token, "tasks": 1}
    task_stats = [
        Row(
            **common_fields,
            place=None,
            rows=file.parquet_rows(),
            finished_at=file.modified_at(),
        )
        for file in files
    ]
    row_count = sum(task.rows for task in task_stats)
    return (
        [*task_stats, Row(**common_fields, place="{}", rows=row_count)]
        if row_count
        else []
    )


def _audit_sql(load: WrittenLoad) -> str:
    """Build the query that counts a load's rows per partition.

    Rows with a null ``place`` hold the row counts and finish times of the write tasks. The scan
    reads no data columns, so it costs little more than opening the files.
    """
    partition_columns = list(get_partition_columns(load.table.layout))
    token = string_literal(load.token)
    coalesce_hint = "/*+ COALESCE(1) */"
    return f"""(
        WITH scanned AS (
            SELECT {coalesce_hint if load.meter.rows_sent <= _FOOTER_AUDIT_MAX_ROWS else ""}
                {", ".join(["_metadata.file_name", "_metadata.file_modification_time", *partition_columns])}
            FROM {load.table.name} WHERE {LOAD_TOKEN_COLUMN} = {token}
        ), files AS (
            SELECT {coalesce_hint} *, count(*) AS rows FROM scanned GROUP BY ALL
        ), named AS (
            SELECT to_json(struct({", ".join(partition_columns)})) AS place, rows,
                int(split_part(file_name, '-', 2)) AS task,
                double(unix_millis(file_modification_time)) AS finished_at
            FROM files
        ), grouped AS (
            SELECT place, task, sum(rows) AS rows, max(finished_at) AS finished_at
            FROM (SELECT inline(array((place, int(NULL) AS task), (string(NULL) AS place, task))),
                rows, finished_at FROM named)
            GROUP BY place, task
        )
        SELECT {token} AS token, place, if({load.meter.needs_each_task}, task, NULL) AS task,
            count(*) AS tasks, sum(rows) AS rows, sum(finished_at) AS finished_at
        FROM grouped GROUP BY 2, 3
    )"""


def _add_partition_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's partition columns at the end of the schema."""
    if layout.partition_by:
        df = layout.with_range_name(df)
    if layout.segments and SEGMENT_ID not in df.columns:
        df = with_segment(
            df, layout.distributed_by, layout.segments, layout.null_segment
        )
    partition_columns = get_partition_columns(layout)
    if not partition_columns:
        return df
    return df.select(
        *(column(name) for name in df.columns if name not in partition_columns),
        *partition_columns,
    )


def _rebalance_by_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance rows by target partition and bucket. A table without a layout needs no shuffle.

    Without this, every task would write a small file to every partition. Rebalancing also splits
    a skewed partition across several tasks.
    """
    partition_columns = list(get_partition_columns(layout))
    if layout.buckets:
        distribution_keys = map(column, layout.distributed_by)
        bucketed_df = df.withColumn(
            "_bucket", F.pmod(F.hash(*distribution_keys), F.lit(layout.buckets))
        )
        return bucketed_df.hint("rebalance", *partition_columns, "_bucket").drop(
            "_bucket"
        )
    return df.hint("rebalance", *partition_columns) if partition_columns else df

"""Modify individual range partitions of a table without rewriting the other partitions."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.errors import LoadError
from longshore.layout import DEFAULT_PARTITION, PARTITION_NAME, Range
from longshore.loading.maintenance import commit_validated_rewrite
from longshore.names import Table, column
from longshore.results import LoadResult
from longshore.warehouses.parquet import ParquetWarehouse


def overwrite_range_partition(
    df: DataFrame, warehouse: ParquetWarehouse, table: Table, range_name: str
) -> LoadResult:
    """Atomically overwrite one range partition. An empty DataFrame truncates the partition.

    If any row belongs to another partition, the load fails and the table is unchanged. The old
    files remain available to in-flight readers until ``drop_replaced`` is called.
    """
    partition_names = [
        DEFAULT_PARTITION,
        *(partition.name for partition in warehouse.layout(table).ranges),
    ]
    if not warehouse.layout(table).partition_by or range_name not in partition_names:
        raise ValueError(f"{table} has no range {range_name}")
    load = warehouse.stage(df, table)
    load.replaces = warehouse.live_loads(table, [range_name])
    try:
        if other_partitions := sorted(
            warehouse.staged_parts(load).keys() - {range_name}
        ):
            raise LoadError(
                f"rows for {range_name} belong in {', '.join(other_partitions)}"
            )
        return load.commit()
    except Exception:
        load.abort()
        raise


def find_months_to_split(
    warehouse: ParquetWarehouse, table: Table, min_share: float
) -> list[Range]:
    """Return the calendar months with at least ``min_share`` of the default partition's rows."""
    default_df = warehouse.read_placed(table).filter(
        F.col(PARTITION_NAME) == DEFAULT_PARTITION
    )
    total_rows = sum(
        load.rows_loaded for load in warehouse.live_loads(table, [DEFAULT_PARTITION])
    )
    month = F.trunc(column(warehouse.layout(table).partition_by).cast("date"), "month")
    monthly_counts_df = default_df.groupBy(month.alias("start")).count().dropna()
    bounds_df = monthly_counts_df.filter(
        F.col("count") / max(total_rows, 1) >= min_share
    ).select(F.col("start").cast("string"), F.add_months("start", 1).cast("string"))
    return [
        Range("p" + start[:-3].lstrip("+").replace("-", "_"), start, end)
        for start, end in sorted(bounds_df.collect())
    ]


def split_default_partition(
    warehouse: ParquetWarehouse, table: Table, ranges: Sequence[Range]
) -> LoadResult:
    """Add range partitions to the table and move their rows out of the default partition.

    The new partitions and the moved rows are committed atomically. Overlapping ranges are
    rejected, and a load staged before the split cannot be committed after it.
    """
    layout = warehouse.layout(table)
    layout = dataclasses.replace(layout, ranges=[*layout.ranges, *ranges])
    default_loads = warehouse.live_loads(table, [DEFAULT_PARTITION])
    rewrite = warehouse.stage_rewrite(
        table, lambda df: df, loads=default_loads, layout=layout
    )
    return commit_validated_rewrite(warehouse, rewrite)

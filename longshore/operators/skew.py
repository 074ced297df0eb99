"""Joins, repartitioning, running aggregates and medians that stay parallel under key skew."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from longshore.frames import can_broadcast
from longshore.names import int_array

# A key is hot when it reaches both thresholds. The minimum share allows at most 1,000 hot keys.
HOT_SHARE = 0.001
HOT_ROWS = 20_000
SALTS = 1024

# Each window partition spans 2**BLOCK_BITS consecutive positions, such as offsets or line numbers.
BLOCK_BITS = 16

_MOST_TASK_ROWS = 5_000_000
_QUANTILE_ACCURACY = 10_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys to spread them across tasks.

    Spark broadcasts a small enough lookup, which avoids a shuffle. Otherwise, a top-k sketch of
    the join keys finds the hot keys, and only their lookup rows are replicated. Adaptive query
    execution cannot be relied on here: it skips skew join optimization when the lookup is an
    aggregate, or when a later step reuses the join's partitioning.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return rows.join(lookup, keys, how)
    fingerprint = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    hot_hashes = _find_hot_key_hashes(rows, fingerprint)
    if not hot_hashes:
        return rows.join(lookup, keys, how)
    is_hot = fingerprint.isin(hot_hashes)
    # Unlike a random salt, the partition ID is stable across task retries.
    salt = F.when(is_hot, F.spark_partition_id() % SALTS).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", F.explode(salts))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_key_hashes(rows: DataFrame, fingerprint: Column) -> list[int]:
    max_hot_keys = int(1 / HOT_SHARE)
    total_rows, top_hashes = rows.agg(
        F.count("*"),
        F.call_function(
            "approx_top_k", fingerprint, F.lit(max_hot_keys), F.lit(10 * max_hot_keys)
        ),
    ).first()
    return [
        key_hash
        for key_hash, count in top_hashes
        if count >= max(HOT_SHARE * total_rows, HOT_ROWS)
    ]


def split_skewed_partitions(
    rows: DataFrame, partition_no: Column, num_partitions: int
) -> tuple[DataFrame, list[int]]:
    """Repartition to one task per logical partition, splitting large or skewed ones into several.

    Returns the repartitioned DataFrame and the logical partition number of each task.
    """
    row_counts = dict(rows.groupBy(partition_no).count().collect())
    skew_threshold = max(2 * sum(row_counts.values()) / num_partitions, HOT_ROWS)
    rows_per_task = min(skew_threshold, _MOST_TASK_ROWS)
    task_counts = [
        math.ceil(row_counts.get(partition, 1) / rows_per_task)
        for partition in range(num_partitions)
    ]
    first_task_ids = list(itertools.accumulate(task_counts, initial=0))
    salt = F.spark_partition_id() % F.get(int_array(task_counts), partition_no)
    salted_df = rows.withColumn(
        "_task", F.get(int_array(first_task_ids), partition_no) + salt
    )
    partition_by_task = [
        partition for partition, count in enumerate(task_counts) for _ in range(count)
    ]
    return (
        salted_df.repartitionById(len(partition_by_task), "_task").drop("_task"),
        partition_by_task,
    )


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged pairwise."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column) -> MergeableAggregate:
    """Return a mergeable sum that is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def max_of(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum that is null for empty input."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_of(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum that is null for empty input."""
    return MergeableAggregate(value, F.min, F.least)


def position_block(position: str) -> Column:
    """Return the block number of an integer position, for ``with_preceding_aggregates``."""
    return F.shiftright(position, BLOCK_BITS)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add a column for each aggregate, computed over the preceding rows with the same key.

    A plain window would process a whole key in one task. This partitions the window by key and
    block, then merges in earlier blocks using a second window over one row per block. ``block``
    must be non-decreasing in ``order_by``, ``order_by`` must be unique within a key, and keys must
    not be null.
    """
    block_keys = [*keys, "_block"]
    blocked_df = rows.withColumn("_block", block)
    preceding_blocks = _preceding_rows_window(
        Window.partitionBy(*keys).orderBy("_block")
    )
    preceding_rows = _preceding_rows_window(
        Window.partitionBy(*block_keys).orderBy(order_by)
    )
    prefix_aggregates = (
        blocked_df.groupBy(*block_keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(F.col(name)).over(preceding_blocks)
                for name, agg in aggregates.items()
            }
        )
    )
    merged_columns = {
        name: agg.merge(F.col(name), agg.aggregate(agg.value).over(preceding_rows))
        for name, agg in aggregates.items()
    }
    return (
        blocked_df.join(prefix_aggregates, block_keys, "left")
        .withColumns(merged_columns)
        .drop("_block")
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def exact_medians(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and the exact ``median_<column>`` per key. Columns must have no nulls.

    Spark's ``median`` holds every distinct value of a group in one task. A quantile sketch first
    finds lower and upper bounds for each group's median. Clamping values to those bounds preserves
    the median and reduces a large group's distinct values to about a thousandth of its rows.
    """
    margin = 3 / _QUANTILE_ACCURACY
    median_bounds = rows.groupBy(key).agg(
        *(
            F.percentile_approx(
                name, [0.5 - margin, 0.5 + margin], _QUANTILE_ACCURACY
            ).alias(f"_bracket_{name}")
            for name in columns
        )
    )

    def clamp_to_bounds(name: str) -> Column:
        bounds = F.col(f"_bracket_{name}")
        return F.least(F.greatest(name, bounds[0]), bounds[1])

    return (
        lookup_join(rows.select(key, *columns), median_bounds, [key])
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.median(clamp_to_bounds(name)).alias(f"median_{name}")
                for name in columns
            ),
        )
    )

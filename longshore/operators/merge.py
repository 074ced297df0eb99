"""Upsert a change feed into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.names import Names, column, name_list

CHANGE_KIND = "change_kind"


def latest_per_key(df: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls ranked lowest.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    keys = name_list(keys)
    value_struct = F.struct(*(column(name) for name in df.columns if name not in keys))
    latest = F.max_by(value_struct, F.struct(*name_list(order_by))).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def merge_changes(current: DataFrame, changes: DataFrame, keys: Names) -> DataFrame:
    """Upsert ``changes`` (one per key), setting ``change_kind`` to inserted, updated or kept.

    A change overwrites every column it shares with the table, even with null. Other columns keep
    their values, and are null in inserted rows.
    """
    keys = list(name_list(keys))
    value_cols = [name for name in current.columns if name not in (*keys, CHANGE_KIND)]
    shared_cols = [name for name in value_cols if name in changes.columns]
    change_structs = changes.select(
        *keys, F.struct(*map(column, shared_cols)).alias("_change")
    )
    has_change = F.col("_change").isNotNull()
    merged = current.withColumn("_known", F.lit(True)).join(
        change_structs, keys, "full"
    )
    updates = {
        name: F.when(has_change, F.col("_change")[name]).otherwise(column(name))
        for name in shared_cols
    }
    kind = (
        F.when(~has_change, "kept")
        .when(F.col("_known"), "updated")
        .otherwise("inserted")
    )
    return merged.withColumns(updates).select(
        *keys, *map(column, value_cols), kind.alias(CHANGE_KIND)
    )

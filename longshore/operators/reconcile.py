"""Reconcile a loaded table against its source and compute the rows needed to repair it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.frames import materialize
from longshore.names import column
from longshore.operators.skew import lookup_join

REMOVED_COPIES = "removed_copies"

_FROM_SOURCE = "_from_source"


def reconcile(
    source: DataFrame, target: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row for each key that differs between source and target.

    ``finding`` is missing, extra, changed, surplus or short, in that order of precedence, and
    ``changed_columns`` lists the columns in which any target row differs from the source. Source
    rows that share a key must be exact duplicates. Aggregating the union of both tables avoids a
    join, so even a hot key's rows are partially aggregated before the shuffle and never fan out.
    """
    source_count = F.count_if(_FROM_SOURCE)
    target_count = F.count_if(~F.col(_FROM_SOURCE))

    def name_if_changed(name: str) -> Column:
        value = column(name)
        differs = (F.min(value) != F.max(value)) | (
            F.min(value.isNull()) != F.max(value.isNull())
        )
        return F.when((source_count > 0) & differs, name)

    changed_columns = F.concat_ws(",", *map(name_if_changed, columns))
    finding = (
        F.when(target_count == 0, "missing")
        .when(source_count == 0, "extra")
        .when(changed_columns != "", "changed")
        .when(target_count > source_count, "surplus")
        .when(target_count < source_count, "short")
    )
    return (
        _union_source_and_target(source, target, [key, *columns])
        .groupBy(column(key))
        .agg(
            finding.alias("finding"),
            source_count.alias("source_rows"),
            target_count.alias("target_rows"),
            changed_columns.alias("changed_columns"),
        )
        .filter(F.col("finding").isNotNull())
    )


def compare_checksums(
    source: DataFrame, target: DataFrame, by: str, columns: Sequence[str]
) -> DataFrame:
    """Compare source and target row counts and order-independent checksums per value of ``by``.

    Each side's 64-bit row hashes are summed, so only a few numbers per group are shuffled. This is
    cheap enough to run after every load, so ``reconcile`` is only needed for mismatched groups.
    """
    values = list(map(column, columns))
    # xxhash64 skips nulls, so hash the null flags too to capture which columns are null.
    row_hash = F.xxhash64(*values, *(value.isNull() for value in values)).cast(
        "decimal(20,0)"
    )
    checksum_diff = F.sum(F.when(F.col(_FROM_SOURCE), row_hash).otherwise(-row_hash))
    return (
        _union_source_and_target(source, target, dict.fromkeys([by, *columns]))
        .groupBy(column(by))
        .agg(
            F.count_if(_FROM_SOURCE).alias("source_rows"),
            F.count_if(~F.col(_FROM_SOURCE)).alias("target_rows"),
            (checksum_diff == 0).alias("agrees"),
        )
    )


def find_missing_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one source row for each key missing from the target, using null-safe comparison.

    Only the keys are compared. As long as few are missing, no other source rows are shuffled.
    """
    join_key = F.struct(*map(column, keys)).alias("_key")
    per_key = _union_source_and_target(source, target, keys).groupBy(*map(column, keys))
    missing_keys = (
        per_key.agg(F.bool_and(_FROM_SOURCE).alias("_absent"))
        .filter("_absent")
        .select(join_key)
    )
    missing_rows = lookup_join(
        source.select("*", join_key), materialize(missing_keys), ["_key"], "semi"
    )
    return missing_rows.drop("_key").dropDuplicates(list(keys))


def deduplicate_rows(
    df: DataFrame, columns: Sequence[str], min_column: str
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum of ``min_column`` in each group.

    ``removed_copies`` is the number of duplicates dropped from the group.
    """
    return df.groupBy(*columns).agg(
        F.min(min_column).alias(min_column), (F.count("*") - 1).alias(REMOVED_COPIES)
    )


def _union_source_and_target(
    source: DataFrame, target: DataFrame, column_names: Iterable[str]
) -> DataFrame:
    columns = list(map(column, column_names))
    tagged_source = source.select(*columns, F.lit(True).alias(_FROM_SOURCE))
    return tagged_source.union(target.select(*columns, F.lit(False)))

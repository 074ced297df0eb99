"""Profile a table to choose its distribution key and range partition boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from longshore.frames import aggregate_to_rows, create_report_df
from longshore.functions.wall_time import to_epoch_microseconds
from longshore.names import all_not_null, column, name_list
from longshore.operators.segments import key_hash, segment_of_hash

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
_RANK_ERROR = 0.0005

# The frequent-items sketch error is at most 3.5 / size of the row count, or share / 20 here.
_SKETCH_SIZE_PER_SHARE = 70

_RANKING_SCHEMA = """
    candidate string, used_segments int, min_rows bigint, max_rows bigint, skew double,
    choice_rank int
"""


def rank_distribution_keys(
    df: DataFrame, candidates: Sequence[str], num_segments: int, null_segment: int
) -> DataFrame:
    """Rank candidate distribution keys by the row count of their largest segment, ascending.

    Each candidate is a comma-separated list of columns. ``skew`` is the ratio of the largest
    segment size to the mean. Rows are counted per candidate and segment in a single scan.
    """
    segment_exprs = [
        segment_of_hash(key_hash(df, keys), num_segments, null_segment)
        for keys in candidates
    ]
    segments_df = df.select(
        *(expr.alias(f"_{index}") for index, expr in enumerate(segment_exprs))
    )
    counts_df = (
        segments_df.select(F.posexplode(F.array(*segments_df.columns)))
        .groupBy("pos", "col")
        .count()
    )
    segment_sizes = [[0] * num_segments for _ in candidates]
    for index, segment, row_count in counts_df.collect():
        segment_sizes[index][segment] = row_count

    report_rows = []
    ranked = sorted(zip(candidates, segment_sizes), key=lambda pair: max(pair[1]))
    for rank, (candidate, counts) in enumerate(ranked, start=1):
        skew = max(counts) / (sum(counts) / num_segments) if any(counts) else None
        report_rows.append(
            (
                candidate,
                num_segments - counts.count(0),
                min(counts),
                max(counts),
                skew,
                rank,
            )
        )
    return create_report_df(df.sparkSession, report_rows, _RANKING_SCHEMA)


def estimate_key_cardinality(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return non-null, null and approximate distinct counts for each candidate key."""

    def build_key_stats(candidate: str) -> Column:
        key_columns = name_list(candidate)
        key_not_null = all_not_null(key_columns)
        sketch = F.hll_sketch_agg(
            F.when(key_not_null, F.xxhash64(*map(column, key_columns))), _HLL_BITS
        )
        return F.struct(
            F.lit(candidate).alias("candidate"),
            F.count_if(key_not_null).alias("keyed_rows"),
            F.count_if(~key_not_null).alias("null_rows"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return aggregate_to_rows(df, map(build_key_stats, candidates))


def find_hot_keys(df: DataFrame, key_column: str, share: float) -> DataFrame:
    """Return each key with at least ``share`` of the non-null rows, and its ``estimated_rows``.

    Builds a fixed-size sketch in a single scan. Keys slightly below the threshold may be included.
    """
    max_items_tracked = F.lit(round(_SKETCH_SIZE_PER_SHARE / share))
    top_keys_df = df.filter(column(key_column).isNotNull()).agg(
        F.count("*").alias("total"),
        F.call_function(
            "approx_top_k", column(key_column), max_items_tracked, max_items_tracked
        ).alias("heaviest"),
    )
    return (
        top_keys_df.select("total", F.inline("heaviest"))
        .filter(F.col("count") >= 0.9 * share * F.col("total"))
        .select(F.col("item").alias(key_column), F.col("count").alias("estimated_rows"))
    )


def propose_range_bounds(df: DataFrame, column_name: str, ranges: int) -> DataFrame:
    """Return boundaries that split a column's non-null rows into ranges of nearly equal size.

    The first scan computes approximate quantiles of the column's numeric representation. A second
    scan finds the smallest actual value at or above each quantile (``bound_at``) and the exact
    number of rows below it (``rows_below``).
    """
    value = F.col("value")
    position = F.col("position")
    values_df = df.select(
        column(column_name).alias("value"),
        _to_numeric_position(df.schema[column_name]).cast("double").alias("position"),
    ).filter(value.isNotNull())
    probabilities = [bound_no / ranges for bound_no in range(1, ranges)]
    quantiles = values_df.approxQuantile("position", probabilities, _RANK_ERROR)
    bounds = [
        F.struct(
            F.lit(bound_no).alias("bound_no"),
            F.min(F.when(position >= quantile, value)).alias("bound_at"),
            F.count_if(position < quantile).alias("rows_below"),
        )
        for bound_no, quantile in enumerate(quantiles or [None], start=1)
    ]
    return aggregate_to_rows(values_df, bounds).filter(F.col("bound_at").isNotNull())


def _to_numeric_position(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return to_epoch_microseconds(value)
    if isinstance(field.dataType, DateType):
        return F.unix_date(value)
    if isinstance(field.dataType, (NumericType, TimestampType)):
        return value
    raise TypeError(f"{field.name}: ranges need a number, a date or a time")

"""Tests that skew-handling operators match standard Spark results and spread work across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from longshore.operators.skew import (
    HOT_ROWS,
    exact_medians,
    lookup_join,
    max_of,
    split_skewed_partitions,
    sum_of,
    with_preceding_aggregates,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 101 END").cast("int")
    return spark.range(0, 90_000, 1, 16).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(50).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert (
        salted_df.exceptAll(expected_df).isEmpty()
        and salted_df.count() == expected_df.count()
    )


def test_lookup_join_spreads_hot_and_null_keys_across_tasks(spark, skewed, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(skewed, spark.range(50).toDF("key"), ["key"])
    grouped = joined_df.withColumn("task", F.spark_partition_id()).groupBy("key")
    tasks_per_key = dict(grouped.agg(F.count_distinct("task")).collect())
    assert tasks_per_key[0] > 4 and tasks_per_key[None] > 4 and tasks_per_key[1] == 1


def test_skewed_partition_is_split_across_dedicated_tasks(skewed):
    partition_col = F.coalesce("key", F.lit(0))
    split_df, partition_by_task = split_skewed_partitions(skewed, partition_col, 120)
    row_counts = collect_sorted_rows(
        split_df.groupBy(F.spark_partition_id(), partition_col).count()
    )
    assert set(partition_by_task) == set(range(120)) and partition_by_task.count(0) > 2
    assert all(
        partition_by_task[task] == partition and count <= HOT_ROWS
        for task, partition, count in row_counts
    )
    assert sum(count for *_, count in row_counts) == skewed.count()


def test_running_aggregates_match_window_functions(spark):
    columns = "pmod(id, 2) AS key", "id * abs(id) AS at", "id % 7 AS n"
    df = spark.range(-300, 300).selectExpr(*columns)
    value = F.nullif(F.col("n"), F.lit(0))
    result_df = with_preceding_aggregates(
        df, ["key"], "at", F.shiftright("at", 9), total=sum_of(value), top=max_of(value)
    )
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*", F.zeroifnull(F.sum(value).over(window)), F.max(value).over(window)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_exact_medians_match_builtin_median(skewed):
    df = skewed.dropna().selectExpr(
        "key", "hash(id) / 7 AS x", "pmod(hash(id, 1), 50) AS y"
    )
    expected_df = df.groupBy("key").agg(F.count("*"), F.median("x"), F.median("y"))
    assert collect_sorted_rows(
        exact_medians(df, "key", ["x", "y"])
    ) == collect_sorted_rows(expected_df)

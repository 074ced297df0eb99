"""Shared job helpers: warehouse setup, segment counts and standard control totals."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from longshore.files import work_folder
from longshore.layout import Layout
from longshore.warehouses.parquet import ParquetWarehouse

# Segment counts of the existing warehouse and of the larger one that new loads target, and the
# segment on which both store rows with a null key.
STORED_SEGMENTS = 24
PLANNED_SEGMENTS = 60
NULL_SEGMENT = 0

# Schema of the COPY files delivered by an upstream system.
DELIVERED_POSTING_SCHEMA = StructType(
    [
        StructField("posting_id", LongType()),
        StructField("account_id", LongType()),
        StructField("posted_on", DateType()),
        StructField("amount", DecimalType(12, 2)),
        StructField("memo", StringType()),
    ]
)


def create_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty warehouse in the shared work directory."""
    return ParquetWarehouse(spark, str(work_folder(spark, "warehouse")))


def create_warehouse_with_rows(
    table: str, df: DataFrame, layout: Layout = Layout()
) -> ParquetWarehouse:
    """Create a warehouse with one table and load ``df`` into it."""
    warehouse = create_warehouse_with_empty_table(table, df, layout)
    warehouse.append(df, table)
    return warehouse


def create_warehouse_with_empty_table(
    table: str, df: DataFrame, layout: Layout = Layout()
) -> ParquetWarehouse:
    """Create a warehouse with one empty table that has the schema of ``df``."""
    warehouse = create_warehouse(df.sparkSession)
    warehouse.create_table(table, df.schema, layout)
    return warehouse


def split_at_extract(
    postings: DataFrame, first_new: int
) -> tuple[DataFrame, DataFrame]:
    """Split postings into the monthly extracts before ``first_new`` and those from it onward."""
    is_new = F.col("extract_no") >= first_new
    return postings.filter(~is_new), postings.filter(is_new)


def amount_total() -> Column:
    """Return the sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_total")


def row_count() -> Column:
    """Return the row count aggregate."""
    return F.count("*").alias("row_count")


def control_totals(postings: DataFrame) -> tuple:
    """Eagerly compute the current row count and amount total."""
    return tuple(postings.agg(row_count(), amount_total()).first())


def union_with_labels(
    dfs_by_name: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a column with each one's name. Missing columns are null."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labeled_dfs
    )

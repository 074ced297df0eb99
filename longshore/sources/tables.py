"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longshore.sources.topics import folder_stream


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame without copying its files."""
    schema = read_table(spark, data_dir, name).schema
    # The file source requires a directory or glob; the braces turn a single file name into a glob.
    return folder_stream(spark, f"{data_dir}/{{{name}.parquet}}", schema)

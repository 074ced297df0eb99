"""DataFrame helpers for materialization, caching and reporting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from longshore.files import SharedPath, work_folder


def materialize(frame: DataFrame, path: SharedPath | None = None) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to shared storage and reading it back.

    The data then survives executor loss, and Spark has size statistics for join planning. If
    ``path`` is omitted, it goes to a temporary directory that is deleted on application exit.
    """
    spark = frame.sparkSession
    if path is None:
        scratch_dir = work_folder(spark, "frame")
        scratch_dir.remove_at_exit()
        path = scratch_dir / "rows"
    frame.write.parquet(str(path))
    return spark.read.schema(frame.schema).parquet(str(path))


def pin_partitions(frame: DataFrame) -> DataFrame:
    """Return a DataFrame whose rows stay in the same partitions and positions across scans.

    Otherwise, Spark recomputes file splits for each query based on the cores currently available.
    """
    spark = frame.sparkSession
    jdf = spark._jsparkSession.createDataFrame(frame._jdf.rdd(), frame._jdf.schema())
    return DataFrame(jdf, spark)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def observe_row_count(frame: DataFrame) -> tuple[DataFrame, Observation]:
    """Count rows during the next action. Read the count from ``observation.get["rows"]``."""
    observation = Observation()
    return frame.observe(observation, F.count("*").alias("rows")), observation


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the input files without running a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(frame: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(frame)
        <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def aggregate_to_rows(frame: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in a single scan."""
    return frame.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from precomputed metrics."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

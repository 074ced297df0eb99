"""Load historical data incrementally, so an interrupted backfill can be resumed by rerunning it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.names import Table, column
from longshore.warehouses.base import StagedLoad, Warehouse

_EXTRACT_HASH = "extract__hash"


def stage_extracts(
    source: DataFrame,
    warehouse: Warehouse,
    table: Table,
    by: str,
    *,
    partitioned: bool = False,
) -> Iterator[StagedLoad]:
    """Stage one load per value of column ``by``, in ascending order, for the caller to commit in turn.

    The value identifies the load. Extracts that are already committed are skipped, and staging data
    left by an interrupted run is replaced.

    Source rows are read once regardless of the number of extracts: pending extracts are first
    written to a temporary directory, partitioned by extract. Set ``partitioned`` to skip that copy
    if the source is already partitioned by the column, so a filter reads only the extract's files.
    """
    spark = source.sparkSession
    extract_col = column(by)
    hash_col = F.xxhash64(column(by))
    pending = [
        (value, extract_hash)
        for value, extract_hash in source.select(extract_col, hash_col)
        .distinct()
        .orderBy(extract_col)
        .collect()
        if not warehouse.finish_if_committed(f"{by}={value}", table)
    ]

    def stage_extract(df: DataFrame, value: object) -> StagedLoad:
        return warehouse.stage(
            df.filter(extract_col.eqNullSafe(value)), table, f"{by}={value}"
        )

    if partitioned or len(pending) < 2:
        yield from (stage_extract(source, value) for value, _ in pending)
        return
    with work_folder(spark, "extracts") as temp_dir:
        pending_df = source.withColumn(_EXTRACT_HASH, hash_col).filter(
            hash_col.isin([h for _, h in pending])
        )
        pending_df.write.partitionBy(_EXTRACT_HASH).parquet(str(temp_dir), "append")
        for value, extract_hash in pending:
            partition_path = str(temp_dir / f"{_EXTRACT_HASH}={extract_hash}")
            yield stage_extract(
                spark.read.schema(source.schema).parquet(partition_path), value
            )

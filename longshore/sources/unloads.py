"""A COPY source that replays previously unloaded lines without a database server."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.database_sql import SEGMENT_COLUMN
from longshore.files import SharedPath
from longshore.task_io import open_file_system

SLICE_BYTES = 8 << 20

_LINES_PER_READ = 1024
_PARTITION_COLUMNS = ("segment_no", "bucket")
_SLICE_PATTERN = re.compile(rf"{SEGMENT_COLUMN} = (-?\d+) AND \(bucket = (\d+)\)")


def store_unload(lines_df: DataFrame, folder: SharedPath) -> dict[int, list[str]]:
    """Write unloaded lines (``line_id``, ``segment_no``, ``line_text``) to Parquet for replay.

    Each segment is hash-partitioned by ``line_id`` into buckets of up to roughly ``SLICE_BYTES``.
    Returns a mapping from each segment to the predicates that select its buckets.
    """
    segment_bytes = F.sum(F.coalesce(F.octet_length("line_text"), F.lit(0)) + 1)
    bucket_counts_df = lines_df.groupBy("segment_no").agg(
        F.ceil(segment_bytes / SLICE_BYTES).alias("buckets")
    )
    bucket = F.pmod(F.xxhash64("line_id"), "buckets").alias("bucket")
    bucketed_df = lines_df.join(F.broadcast(bucket_counts_df), "segment_no", "left")
    bucketed_df = bucketed_df.select("segment_no", bucket, "line_text").hint(
        "rebalance", *_PARTITION_COLUMNS
    )
    bucketed_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(str(folder))
    return {
        int(segment_dir.partition("=")[2]): [
            bucket_dir.replace("=", " = ")
            for bucket_dir in (folder / segment_dir).names()
        ]
        for segment_dir in folder.names()
    }


class UnloadConnection:
    """A combined connection and cursor that serves COPY statements from stored segment buckets."""

    def __init__(self, folder_uri: str):
        self._file_system, self._folder = open_file_system(folder_uri)

    def cursor(self) -> UnloadConnection:
        """Return this connection, which also acts as the cursor."""
        return self

    def copy(self, statement: str) -> closing[Iterator[bytes]]:
        """Stream the COPY data messages for the bucket selected by ``statement``."""
        return closing(self._messages(*_SLICE_PATTERN.search(statement).groups()))

    def close(self) -> None:
        """Do nothing, since files are closed when each COPY ends."""

    def _messages(self, segment: str, bucket: str) -> Iterator[bytes]:
        selector = fs.FileSelector(
            f"{self._folder}/segment_no={segment}/bucket={bucket}"
        )
        for file_info in self._file_system.get_file_info(selector):
            if file_info.extension == "parquet":
                with pq.ParquetFile(
                    file_info.path, filesystem=self._file_system
                ) as file:
                    for batch in file.iter_batches(_LINES_PER_READ):
                        yield from (
                            f"{line}\n".encode() for line in batch.column(0).to_pylist()
                        )

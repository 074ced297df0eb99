"""A file-backed COPY sink that writes to a shared landing folder instead of a database server.

It captures exactly what a database would receive and lets Parquet tables be loaded through COPY.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import TaskContext
from pyspark.sql import DataFrame

from longshore.files import SharedPath
from longshore.results import LoadResult
from longshore.sources.copy_files import read_lines
from longshore.task_io import open_file_system


class LandingConnection:
    """A file-backed connection, cursor and COPY stream for one task attempt.

    Writes the statement to ``attempt-<id>.sql`` and the lines to ``attempt-<id>.txt``. A failed
    attempt leaves a partial file, which ``read_landed_lines`` ignores.
    """

    def __init__(self, folder_uri: str):
        self._file_system, folder = open_file_system(folder_uri)
        self._stem = f"{folder}/attempt-{TaskContext.get().taskAttemptId()}"
        self._file = None
        self.rowcount = 0

    def cursor(self) -> LandingConnection:
        """Return this connection, which also acts as the cursor."""
        return self

    @contextmanager
    def copy(self, statement: str) -> Iterator[LandingConnection]:
        """Save the COPY statement and accept writes until the context exits."""
        with self._file_system.open_output_stream(f"{self._stem}.sql") as sql_file:
            sql_file.write(statement.encode())
        with self._file_system.open_output_stream(f"{self._stem}.txt") as self._file:
            yield self

    def write(self, data: memoryview) -> None:
        """Write a chunk of COPY lines and update the row count."""
        self._file.write(data)
        self.rowcount += bytes(data).count(b"\n")

    def commit(self) -> None:
        """No-op: the file is already complete when the COPY ends."""

    def cancel(self) -> None:
        """No-op: file writes return without needing to be interrupted."""

    def close(self) -> None:
        """Close the data file if one was opened."""
        if self._file is not None:
            self._file.close()


def read_landed_lines(folder: SharedPath, result: LoadResult) -> DataFrame:
    """Read the lines written by the accepted task attempt for each partition."""
    files = [
        str(folder / f"attempt-{partition.attempt_id}.txt")
        for partition in result.partitions
    ]
    return read_lines(folder.spark, files)

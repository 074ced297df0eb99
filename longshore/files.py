"""Access the cluster's shared file system using Spark's Hadoop configuration."""

from __future__ import annotations

import functools
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from longshore.errors import LoadError

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


class SharedPath:
    """A Hadoop path for metadata operations and small files. Bulk data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self.location.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        """The parent directory."""
        return SharedPath(self.spark, self.location.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    @functools.cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @functools.cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self}")

    def names(self) -> list[str]:
        """Return sorted directory entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def modified_at(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def parquet_rows(self) -> int:
        """Return the row count from the Parquet file footer."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(
            reader_class.open(self.spark._jsc.hadoopConfiguration(), self._path)
        ) as reader:
            return reader.getRecordCount()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, destination: SharedPath) -> None:
        """Rename this path to ``destination``, which must not exist."""
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"cannot move {self} to {destination}")

    def can_splice(self) -> bool:
        """Return whether the file system supports native concat, which is zero-copy on HDFS."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def splice(self, sources: list[SharedPath]) -> None:
        """Create this file by concatenating files in the same directory, which may be deleted."""
        self.write_text("")
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        paths = self.spark.sparkContext._gateway.new_array(path_class, len(sources))
        for index, source in enumerate(sources):
            paths[index] = source._path
        self._fs.concat(self._path, paths)


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory, the only kind of path that this library deletes.

    When used as a context manager, it is deleted on exit unless it has been published.
    """

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}")
        self.make_folder()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application's JVM exits."""
        self._fs.deleteOnExit(self._path)

    def publish_as(self, destination: SharedPath) -> bool:
        """Publish the completed, non-empty directory to ``destination`` with a single rename.

        Returns False and leaves both directories unchanged if another writer created it first.
        """
        if destination.exists():
            return False
        if not self._fs.rename(self._path, destination._path):
            if destination.exists():
                return False
            raise OSError(f"cannot move {self} to {destination}")
        # If the destination was created concurrently, Hadoop moves the source inside it. Undo that.
        nested_path = destination / self.name
        if nested_path.exists():
            nested_path.move_to(self)
            return False
        return True


def work_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create a temporary directory under ``spark.checkpoint.dir``, shared by all executors."""
    return ScratchFolder(SharedPath(spark, _work_root(spark)), prefix)


def _work_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_process(spark):
        return "file://" + _get_local_temp_dir().name
    raise LoadError(
        f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="longshore-", ignore_cleanup_errors=True)

"""Low-level I/O helpers for executor tasks, where no Spark session is available."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

from longshore.session import get_settings_by_prefix

BATCH_BYTES = 1 << 20

# Factory for DB-API connections whose cursors support ``copy(statement)``, as in psycopg 3.
Connect = Callable[[], Any]

# Maps Hadoop fs.s3a settings to the equivalent Arrow S3FileSystem options.
_S3A_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "connection.ssl.enabled": "scheme",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}
_S3A_SETTING = rf"^fs\.s3a\.(bucket\..+\.)?({'|'.join(map(re.escape, _S3A_OPTIONS))})$"
_HADOOP_URI = re.compile(r"(?s)([^:/]+):(?://([^/]*))?(.*)")


def encode_line_batch(lines: pa.Array, line_ending: str) -> memoryview:
    """Encode lines as UTF-8, each followed by ``line_ending``, without a per-row Python loop."""
    string_type = pa.large_string()
    suffix = pa.scalar(line_ending, string_type)
    separator = pa.scalar("", string_type)
    terminated_lines = pc.binary_join_element_wise(
        lines.cast(string_type), suffix, separator
    )
    num_bytes = pc.sum(pc.binary_length(terminated_lines), min_count=0).as_py()
    return memoryview(terminated_lines.buffers()[2]).cast("B")[:num_bytes]


def decode_line_batches(
    chunks: Iterable[bytes], column_name: str
) -> Iterator[pa.RecordBatch]:
    """Decode an LF-delimited UTF-8 byte stream into single-column Arrow record batches."""

    def to_record_batch(data: bytearray) -> pa.RecordBatch:
        lines = pc.split_pattern(pa.array([data.decode()]), "\n").flatten()
        return pa.record_batch([lines], [column_name])

    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= BATCH_BYTES and (last_newline := buffer.rfind(b"\n")) >= 0:
            yield to_record_batch(buffer[:last_newline])
            del buffer[: last_newline + 1]
    if buffer:
        yield to_record_batch(buffer.removesuffix(b"\n"))


@dataclass(frozen=True)
class Storage:
    """Access shared storage from a task, using the same Hadoop settings as Spark's readers.

    Arrow falls back to the executor's environment for any option that is not set.
    """

    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> Storage:
        """Create a ``Storage`` from the session's S3A and ``spark.hadoop.*`` settings."""
        s3a_settings = spark._jsc.hadoopConfiguration().getValByRegex(_S3A_SETTING)
        return cls(dict(s3a_settings) | get_settings_by_prefix(spark, "spark.hadoop."))

    def open(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop URI, whose path is not percent-encoded, to an Arrow file system and path."""
        scheme, authority, path = _HADOOP_URI.fullmatch(uri).groups("")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        if scheme in ("s3", "s3a", "s3n"):
            return fs.S3FileSystem(**self._s3_options(authority)), authority + path
        if scheme in ("hdfs", "viewfs"):
            host = f"{scheme}://{authority}" if authority else "default"
            return fs.HadoopFileSystem(host, 0, extra_conf=dict(self.settings)), path
        return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")

    def _s3_options(self, bucket: str) -> dict[str, str]:
        options = {
            arrow_option: value
            for prefix in ("fs.s3a.", f"fs.s3a.bucket.{bucket}.")
            for hadoop_key, arrow_option in _S3A_OPTIONS.items()
            if (value := self.settings.get(prefix + hadoop_key))
        }
        ssl_disabled = options.get("scheme", "").lower() == "false"
        return options | {"scheme": "http" if ssl_disabled else "https"}


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Call ``Storage.open`` with default settings, for code that has no Spark session."""
    return Storage().open(uri)

"""Resize Arrow batches for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 19
CHUNK_TEXTS = 512

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few MiB, unless the session already sets a limit.

    The JVM and Python each keep several buffers sized to the largest batch, outside Spark-managed
    memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and UTF-8 texts of each consecutive chunk. Texts must not be null.

    Texts are never split: a chunk ends with the text that reaches its limit, so memory usage
    depends on the longest text rather than the batch size.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit = (end_offsets[start - 1] if start else 0) + CHUNK_BYTES
        end = min(
            int(np.searchsorted(end_offsets, byte_limit)) + 1,
            start + CHUNK_TEXTS,
            len(texts),
        )
        yield slice(start, end), texts[start:end].cast(pa.large_binary()).to_pylist()
        start = end


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes."""
    for _, chunk in iter_text_chunks(texts):
        yield from chunk


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches of narrow rows into tables of about ``target_rows`` rows."""
    pending, count = [], 0
    for batch in batches:
        pending.append(batch)
        count += batch.num_rows
        if count >= target_rows:
            yield pa.Table.from_batches(pending)
            pending, count = [], 0
    if count:
        yield pa.Table.from_batches(pending)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of all ranges ``[start, start + count)``."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())

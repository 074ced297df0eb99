"""Export each micro-batch as per-segment COPY text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from longshore.files import SharedPath
from longshore.names import Names
from longshore.sinks.exports import new_draft
from longshore.sinks.segment_files import fill_segment_files, route_lines
from longshore.streaming.batches import Batch, Schedule, run_batches


def export_segment_batches(
    source: DataFrame,
    keys: Names,
    num_segments: int,
    folder: str,
    mask: str,
    schedule: Schedule,
    *,
    null_segment: int | None = None,
) -> StreamingQuery:
    """Write each non-empty batch to ``batch-<load id>`` under ``folder``, one file per segment.

    Each completed batch directory is published with a single rename. A replayed batch is skipped
    if its directory already exists.
    """
    root = SharedPath(source.sparkSession, folder)
    root.make_folder()

    def export_batch(batch: Batch) -> None:
        batch_dir = root / f"batch-{batch.load_id}"
        if not batch_dir.exists():
            with new_draft(root) as staging_dir:
                fill_segment_files(batch.rows, num_segments, staging_dir, mask)
                staging_dir.publish_as(batch_dir)

    return run_batches(
        route_lines(source, keys, num_segments, null_segment), export_batch, schedule
    )

"""Export one COPY text file per segment so segments can load directly, bypassing the coordinator."""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from longshore.errors import CountMismatchError
from longshore.files import ScratchFolder, SharedPath
from longshore.functions.copy_text import LINE_END
from longshore.functions.file_masks import SEGMENT_PLACEHOLDER, split_mask
from longshore.names import Names
from longshore.operators.copy_lines import LINE, Converters, copy_line
from longshore.operators.segments import SEGMENT_ID, key_hash, segment_of_hash
from longshore.sinks.exports import Export, new_draft, publish_export
from longshore.sources.copy_files import read_lines
from longshore.task_io import Storage

_COPY_BUFFER_BYTES = 8 << 20


def write_segment_files(
    df: DataFrame,
    keys: Names,
    num_segments: int,
    folder: str,
    mask: str,
    *,
    null_segment: int | None = None,
    converters: Converters | None = None,
) -> Export:
    """Publish ``df`` as the folder's current export, with one file per segment.

    File names come from ``mask``, with ``<SEGID>`` replaced by the segment ID. Segments with no rows
    get an empty file, because a missing file on any segment fails the whole COPY.
    """
    lines_df = route_lines(df, keys, num_segments, null_segment, converters)
    return export_routed_lines(lines_df, df.columns, num_segments, folder, mask)


def export_routed_lines(
    lines_df: DataFrame,
    columns: Sequence[str],
    num_segments: int,
    folder: str,
    mask: str,
) -> Export:
    """Like ``write_segment_files``, for rows of ``segment_id`` and a ``line`` encoding ``columns``."""
    root = SharedPath(lines_df.sparkSession, folder)
    with new_draft(root) as staging_dir:
        row_count = fill_segment_files(lines_df, num_segments, staging_dir, mask)
        return Export(publish_export(staging_dir, root), row_count, columns)


def route_lines(
    df: DataFrame,
    keys: Names,
    num_segments: int,
    null_segment: int | None = None,
    converters: Converters | None = None,
) -> DataFrame:
    """Return the target ``segment_id`` and encoded COPY ``line`` for each row."""
    segment_id = segment_of_hash(key_hash(df, keys), num_segments, null_segment)
    return df.select(
        segment_id.alias(SEGMENT_ID), copy_line(df.schema, converters).alias(LINE)
    )


def fill_segment_files(
    lines_df: DataFrame, num_segments: int, staging_dir: ScratchFolder, mask: str
) -> int:
    """Write segment files to ``staging_dir``, verify their total size, and return the row count.

    One task per segment would cap parallelism at the segment count and send a hot key to a single
    task. Instead, the data is rebalanced and written as part files, which are concatenated as bytes.
    The files are read back only if their total size differs from the observed byte count.
    """
    split_mask(mask)
    observation, line = Observation(), F.col(LINE)
    total_bytes = F.sum(
        F.when(~line.contains(LINE_END), F.octet_length(line) + len(LINE_END))
    )
    rebalanced_df = lines_df.hint("rebalance", SEGMENT_ID).observe(
        observation,
        F.count("*").alias("rows"),
        F.coalesce(total_bytes, F.lit(0)).alias("bytes"),
    )
    with ScratchFolder(staging_dir, "parts") as parts_dir:
        rebalanced_df.write.mode("append").partitionBy(SEGMENT_ID).text(str(parts_dir))
        parts_by_file = {}
        for segment_id in range(num_segments):
            segment_dir = parts_dir / f"{SEGMENT_ID}={segment_id}"
            file = staging_dir / mask.replace(SEGMENT_PLACEHOLDER, str(segment_id))
            parts_by_file[file] = [segment_dir / name for name in segment_dir.names()]
        _merge_parts(parts_by_file, staging_dir)
    if sum(file.size() for file in parts_by_file) != observation.get["bytes"]:
        rows_written = read_lines(staging_dir.spark, str(staging_dir)).count()
        raise CountMismatchError(mask, observation.get["rows"], rows_written)
    return observation.get["rows"]


def _merge_parts(
    parts_by_file: dict[SharedPath, list[SharedPath]], staging_dir: SharedPath
) -> None:
    """Rename single parts; concatenate multiple parts natively if supported, else on executors."""
    can_concat = staging_dir.can_splice()
    copy_jobs = []
    for file, parts in parts_by_file.items():
        if not parts:
            file.write_text("")
        elif len(parts) == 1:
            parts[0].move_to(file)
        elif can_concat:
            merged_path = parts[0].parent / "joined"
            merged_path.splice(parts)
            merged_path.move_to(file)
        else:
            copy_jobs.append((file.uri, [part.uri for part in parts]))
    if copy_jobs:
        copy_fn = partial(_copy_parts, storage=Storage.of(staging_dir.spark))
        staging_dir.spark.sparkContext.parallelize(
            copy_jobs, len(copy_jobs)
        ).foreachPartition(copy_fn)


def _copy_parts(jobs: Iterable[tuple[str, list[str]]], storage: Storage) -> None:
    """Concatenate parts via a per-attempt temporary file, so failed or duplicate tasks are safe."""
    for file_uri, part_uris in jobs:
        file_system, file = storage.open(file_uri)
        parts = [storage.open(uri)[1] for uri in part_uris]
        merged_path = f"{parts[0]}.joined-{TaskContext.get().taskAttemptId()}"
        with file_system.open_output_stream(merged_path) as output:
            for part in parts:
                with file_system.open_input_stream(part) as source:
                    shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)
        file_system.move(merged_path, file)

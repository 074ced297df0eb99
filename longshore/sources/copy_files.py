"""Parallel readers for COPY text files. LF is the only line separator, so files split safely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.frames import materialize, pin_partitions
from longshore.functions.copy_text import LINE_END
from longshore.functions.file_masks import extract_segment_id
from longshore.operators.copy_lines import LINE, decode_lines_strictly
from longshore.operators.segments import SEGMENT_ID
from longshore.sinks.exports import resolve_export
from longshore.sources.topics import batch_limit_options


def read_lines(
    spark: SparkSession, paths: str | list[str], **options: str
) -> DataFrame:
    """Read text files into a ``line`` column, without the trailing LF.

    A single path to an export directory resolves to that export's current files.
    """
    reader = spark.read.schema(f"{LINE} string").options(lineSep=LINE_END, **options)
    return reader.text(
        resolve_export(spark, paths) if isinstance(paths, str) else paths
    )


def read_copy_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read well-formed COPY files as typed rows. Use ``decode_lines`` if lines may be malformed."""
    return decode_lines_strictly(read_lines(spark, path), schema)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files arriving in a directory as ``file_name`` and ``line_text``."""
    lines_df = spark.readStream.options(
        lineSep=LINE_END, **batch_limit_options(spark)
    ).text(folder)
    return lines_df.select(
        _file_name().alias("file_name"), F.col("value").alias("line_text")
    )


def read_segment_files(spark: SparkSession, path: str, mask: str) -> DataFrame:
    """Recursively read per-segment files, tagging each ``line`` with its file's segment ID."""
    lines_df = read_lines(spark, path, recursiveFileLookup="true")
    return lines_df.select(
        extract_segment_id(_file_name(), mask).alias(SEGMENT_ID), LINE
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's lines with ``file_name`` and 1-based ``line_no`` and ``line_rank``.

    ``line_rank`` is the line number across all files, ordered by file name. An initial scan counts
    the lines in each input split. Only those counts are sorted, so the lines are never copied.
    """
    split_keys = ["file_name", "_split_start"]
    lines_df = pin_partitions(
        read_lines(spark, folder).select(
            _file_name().alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_id"),
            LINE,
        )
    )
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.max("_id").alias("last_id"), F.count("*").alias("lines")
    )
    id_offsets_df = split_stats_df.select(
        *split_keys,
        *(
            (F.sum("lines").over(window.orderBy(*split_keys)) - F.col("last_id")).alias(
                name
            )
            for name, window in [
                ("_file_shift", Window.partitionBy("file_name")),
                ("_folder_shift", Window.partitionBy()),
            ]
        ),
    )
    return lines_df.join(materialize(id_offsets_df), split_keys).select(
        "file_name",
        (F.col("_id") + F.col("_file_shift")).alias("line_no"),
        (F.col("_id") + F.col("_folder_shift")).alias("line_rank"),
        LINE,
    )


def _file_name() -> Column:
    """Return the decoded source file name, which Spark reports URI-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )

"""Reassemble COPY records that were split by unescaped line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.functions.copy_text import DELIMITER, NULL_MARKER
from longshore.operators.skew import (
    max_of,
    min_of,
    position_block,
    with_preceding_aggregates,
)

STARTS_WITH_ID = rf"\A(?:\d+|{NULL_MARKER}){DELIMITER}"


def rejoin_broken_lines(
    lines: DataFrame, start_pattern: str = STARTS_WITH_ID
) -> DataFrame:
    """Combine rows of ``file_name``, ``line_no`` and ``line_text`` into one row per record.

    A record starts at a file's first line and at each line that matches ``start_pattern``. Its
    lines are joined with an escaped line break. Large files are processed in parallel blocks.
    """
    line_no = F.col("line_no")
    start_line_no = F.when(F.col("line_text").rlike(start_pattern), line_no)
    lines_with_starts = with_preceding_aggregates(
        lines.withColumn("_start", start_line_no),
        ["file_name"],
        "line_no",
        position_block("line_no"),
        _earlier_start=max_of(F.col("_start")),
        _file_start=min_of(line_no),
    )
    first_line_no = F.coalesce("_start", "_earlier_start", "_file_start", line_no)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    return lines_with_starts.groupBy(
        "file_name", first_line_no.alias("first_line_no")
    ).agg(
        F.count("*").alias("line_count"),
        F.array_join(sorted_lines["line_text"], "\\n").alias("record_text"),
    )

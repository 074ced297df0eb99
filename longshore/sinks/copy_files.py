"""Export a table as COPY text files, which also serve as a checkpoint for later loads."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.files import SharedPath
from longshore.frames import observe_row_count
from longshore.functions.copy_text import BYTE_ORDER_MARK
from longshore.operators.copy_lines import LINE, Converters, encode_lines
from longshore.sinks.exports import Export, new_draft, publish_export

_PART_NAME = re.compile(r"part-(\d+)-.*\Wc(\d+)\.txt")


def write_copy_files(
    df: DataFrame,
    folder: str,
    *,
    order_by: Sequence[str | Column] = (),
    converters: Converters | None = None,
) -> Export:
    """Publish ``df`` as the folder's current export: UTF-8, one line per row, no header.

    With ``order_by``, loading the files in name order yields globally sorted rows.
    """
    root = SharedPath(df.sparkSession, folder)
    output_df = _sort_by_range(df, order_by) if order_by else df
    lines_df, observation = observe_row_count(
        encode_lines(output_df, converters).select(_escape_leading_bom(LINE))
    )
    with new_draft(root) as staging_dir:
        lines_df.write.mode("append").text(str(staging_dir))
        if order_by:
            _renumber_files(staging_dir)
        return Export(
            publish_export(staging_dir, root), observation.get["rows"], df.columns
        )


def _escape_leading_bom(column_name: str) -> Column:
    line = F.col(column_name)
    return F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\\"), line)
    ).otherwise(line)


def _sort_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort globally, breaking ties by input partition ID to spread skewed keys across tasks."""
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.orderBy(*order_by, "_origin").drop("_origin")


def _renumber_files(folder: SharedPath) -> None:
    """Renumber part files if Spark's names sort incorrectly (100,000 tasks or 1,000 files per task)."""
    names = folder.names()
    sorted_names = sorted(
        names, key=lambda name: [*map(int, _PART_NAME.match(name).groups())]
    )
    if sorted_names != names:
        for number, name in enumerate(sorted_names, start=1):
            (folder / name).move_to(folder / f"{number:09d}.txt")

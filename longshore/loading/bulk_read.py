"""Unload a table from an MPP database, using separate connections for each segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.database_sql import SEGMENT_COLUMN
from longshore.errors import CountMismatchError
from longshore.frames import observe_row_count
from longshore.functions.copy_text import CANONICAL_UNLOAD_DIALECT
from longshore.loading.quarantine import create_target_and_reject_tables
from longshore.names import Table, int_array
from longshore.operators.copy_lines import validate_lines
from longshore.sources.copy_connection import SLICE_NO, receive_lines
from longshore.task_io import Connect
from longshore.warehouses.base import Warehouse

SEGMENT_NO = "segment_no"


def unload_table_by_segment(
    table: Table,
    schema: StructType,
    connect: Connect,
    segments: Sequence[int],
    target: Warehouse,
    slices: Mapping[int, Sequence[str]] | None = None,
) -> None:
    """Read a database table once and load it into the ``target`` warehouse under the same name.

    Each row is tagged with its source ``segment_no``. Lines that Spark's types cannot represent,
    such as those with an ``infinity`` timestamp, go to the reject table unchanged. Nothing is
    committed unless every connection succeeds and valid plus rejected rows equal the lines received.

    ``slices`` splits a large segment across several tasks and connections. It maps the segment to
    SQL predicates, such as key ranges, that together match each of its rows exactly once.
    """
    slice_segments, predicates = [], []
    for segment_no in segments:
        segment_filter = f"{SEGMENT_COLUMN} = {segment_no:d}"
        slice_filters = [
            f"{segment_filter} AND ({cond})"
            for cond in (slices or {}).get(segment_no, ())
        ] or [segment_filter]
        slice_segments += [segment_no] * len(slice_filters)
        predicates += slice_filters
    lines, observation = observe_row_count(
        receive_lines(target.spark, table, schema.names, connect, predicates)
    )
    segment_col = F.get(
        int_array(slice_segments).cast("array<int>"), F.col(SLICE_NO).cast("int")
    )
    lines = lines.withColumn(SEGMENT_NO, segment_col)
    validated = validate_lines(
        lines, schema, keep=[SEGMENT_NO], dialect=CANONICAL_UNLOAD_DIALECT
    )
    create_target_and_reject_tables(validated, target, table)
    with target.staged({table: validated}) as loads:
        staged_count = sum(load.rows_sent for load in loads)
        if segments and staged_count != observation.get["rows"]:
            raise CountMismatchError(str(table), observation.get["rows"], staged_count)
        target.commit(*loads)

"""Route rows to warehouse segments (shards) by distribution key."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.functions.fnv import FNV1_SIGNED, FnvVariant, fnv_hash
from longshore.names import Names, int_array, name_list

SEGMENT_ID = "segment_id"


def key_hash(df: DataFrame, keys: Names, rule: FnvVariant = FNV1_SIGNED) -> Column:
    """Return the FNV hash of the key columns, or null if any of them is null."""
    return fnv_hash([df.schema[key] for key in name_list(keys)], rule)


def segment_of_hash(
    hash_value: Column, segments: int, null_segment: int | None = None
) -> Column:
    """Map a key hash to its segment. A null key fails the job unless ``null_segment`` is set."""
    if segments < 1:
        raise ValueError("there must be at least one segment")
    if null_segment is None:
        fallback = F.raise_error(
            "a distribution key is null, and no null segment is declared"
        )
    elif 0 <= null_segment < segments:
        fallback = F.lit(null_segment)
    else:
        raise ValueError(f"the null segment must be from 0 to {segments - 1}")
    return F.coalesce(F.pmod(hash_value, F.lit(segments)).cast("int"), fallback)


def with_segment(
    df: DataFrame, keys: Names, segments: int, null_segment: int | None = None
) -> DataFrame:
    """Add each row's ``segment_id``."""
    segment = segment_of_hash(key_hash(df, keys), segments, null_segment)
    return df.withColumn(SEGMENT_ID, segment)


def repartition_by_segment(routed: DataFrame, segments: int) -> DataFrame:
    """Repartition so that partition i contains exactly the rows of segment i.

    Use this for sinks that require one writer per segment. A hot key makes its segment's task a
    straggler; the file exports avoid that by splitting a segment across several tasks.
    """
    return routed.repartitionById(segments, SEGMENT_ID)


def pack_segments_round_robin(routed: DataFrame, num_writers: int) -> DataFrame:
    """Assign whole segments round-robin to one partition per concurrent writer."""
    return routed.repartitionById(num_writers, F.pmod(SEGMENT_ID, F.lit(num_writers)))


def pack_segments_by_size(
    routed: DataFrame, num_writers: int, row_size: Column
) -> DataFrame:
    """Greedily assign whole segments, largest first, to the least-loaded writer partition.

    ``row_size`` is a row's weight, such as its bytes. Ties go to the lower segment and writer ID.
    """
    segment_sizes = (
        routed.groupBy(SEGMENT_ID).agg(F.coalesce(F.sum(row_size), F.lit(0))).collect()
    )
    writer_by_segment = [0] * (
        1 + max((segment for segment, _ in segment_sizes), default=0)
    )
    load_heap = [(0, writer) for writer in range(num_writers)]
    for segment, segment_size in sorted(
        segment_sizes, key=lambda row: (-row[1], row[0])
    ):
        load, writer_by_segment[segment] = load_heap[0]
        heapq.heapreplace(load_heap, (load + segment_size, writer_by_segment[segment]))
    return routed.repartitionById(
        num_writers, F.get(int_array(writer_by_segment), SEGMENT_ID)
    )

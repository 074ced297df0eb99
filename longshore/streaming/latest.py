"""Upsert a stream into a table that holds the latest message per topic and key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from longshore.frames import cached
from longshore.layout import Layout
from longshore.names import Names, Table
from longshore.operators.merge import latest_per_key
from longshore.operators.segments import SEGMENT_ID, with_segment
from longshore.records import PAYLOAD
from longshore.sources.topics import subscribe
from longshore.streaming.batches import Batch, Schedule, run_batches
from longshore.warehouses.parquet import ParquetWarehouse

_KEY_COLUMNS = ["topic", "msg_key"]
_ORDER_COLUMNS = ["appended_at", "partition_no", "msg_offset"]


def ingest_latest(
    source: DataFrame,
    topics: Names,
    warehouse: ParquetWarehouse,
    table: Table,
    schedule: Schedule,
    num_segments: int = 16,
) -> StreamingQuery:
    """Upsert each batch in a single commit, so the table always has one row per active key.

    The table is segmented by key and a batch rewrites only the affected segments, so use more
    segments for large tables. A tombstone (null value) moves its key to ``<table>_deleted``, which
    prevents an older record from restoring the key.
    """
    tombstone_table = warehouse.resolve(table).with_suffix("_deleted")
    table_filters = {
        table: F.col(PAYLOAD).isNotNull(),
        tombstone_table: F.col(PAYLOAD).isNull(),
    }

    def upsert_batch(batch: Batch) -> None:
        if warehouse.finish_if_committed(batch.load_id, *table_filters):
            return
        segmented_df = with_segment(
            batch.rows.select(_KEY_COLUMNS), _KEY_COLUMNS, layout.segments
        )
        affected_segments = {
            str(segment)
            for (segment,) in segmented_df.select(SEGMENT_ID).distinct().collect()
        }
        existing_loads = {
            name: warehouse.live_loads(name, affected_segments)
            for name in table_filters
        }
        dfs = [
            batch.rows,
            *(
                warehouse.read_loads(name, loads)
                for name, loads in existing_loads.items()
            ),
        ]
        with cached(
            latest_per_key(
                reduce(DataFrame.unionByName, dfs), _KEY_COLUMNS, _ORDER_COLUMNS
            )
        ) as latest_df:
            rows_by_table = {
                name: latest_df.filter(condition)
                for name, condition in table_filters.items()
            }
            with warehouse.staged(rows_by_table, batch.load_id) as loads:
                for load, replaced_loads in zip(loads, existing_loads.values()):
                    load.replaces = replaced_loads
                    # Drop rows replaced by the previous batch. Their readers have had one trigger
                    # interval to finish.
                    warehouse.drop_replaced(load.table)
                warehouse.commit(*loads, notes=batch.notes)

    warehouse.create_table(
        table, source.schema, Layout(_KEY_COLUMNS, segments=num_segments)
    )
    warehouse.create_table_like(tombstone_table, table)
    layout = warehouse.layout(table)
    keyed_df = subscribe(source, topics).filter(F.col("msg_key").isNotNull())
    return run_batches(keyed_df, upsert_batch, schedule)

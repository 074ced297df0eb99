"""Replay a stored table as a stream to test or backfill an ingestion job."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.frames import materialize, pin_partitions
from longshore.operators.skew import lookup_join
from longshore.records import TOPIC_PARTITION

_DELIVERY_COLUMN = "delivery__no"

# A delivery is a contiguous range of rows, so few tasks write it. Each row group is read by a
# single task, so small row groups spread the micro-batch across all cores without a shuffle.
_ROW_GROUP_BYTES = 2 << 20


class Replay:
    """Replay a table's rows unchanged through ``stream``, one micro-batch per delivery.

    Deliveries are equal-sized contiguous ranges in table order. With ``by_offset``, they are offset
    ranges within each topic partition instead, as a broker would send them. In both cases the
    boundaries depend only on the data. Each iteration releases one delivery to the stream. The
    temporary copy of the table is deleted when the ``with`` block exits.
    """

    def __init__(
        self, table: DataFrame, deliveries: int = 3, *, by_offset: bool = False
    ):
        self._table = table
        self._deliveries = deliveries
        self._numbered = (
            _assign_deliveries_by_offset
            if by_offset
            else _assign_deliveries_by_row_order
        )

    def __enter__(self) -> Replay:
        spark = self._table.sparkSession
        self._folder = work_folder(spark, "replay")
        self._waiting, self._inbox = self._folder / "waiting", self._folder / "inbox"
        self._inbox.make_folder()
        assigned_df = self._numbered(self._table, self._deliveries)
        writer = assigned_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy(_DELIVERY_COLUMN).parquet(str(self._waiting))
        reader = spark.readStream.schema(self._table.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(str(self._inbox))
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def __iter__(self) -> Iterator[int]:
        for delivery_no in range(self._deliveries):
            if (
                delivery_dir := self._waiting / f"{_DELIVERY_COLUMN}={delivery_no}"
            ).exists():
                delivery_dir.move_to(self._inbox / str(delivery_no))
            yield delivery_no

    def has_rows(self, delivery_no: int) -> bool:
        """Return whether an already released delivery contained any rows."""
        return (self._inbox / str(delivery_no)).exists()


def _assign_deliveries_by_row_order(table: DataFrame, deliveries: int) -> DataFrame:
    indexed_df = pin_partitions(
        table.withColumn(_DELIVERY_COLUMN, F.monotonically_increasing_id())
    )
    boundaries = indexed_df.agg(
        _delivery_boundaries(F.col(_DELIVERY_COLUMN), deliveries)
    ).first()[0] or [0]
    return indexed_df.withColumn(
        _DELIVERY_COLUMN,
        sum(
            (F.col(_DELIVERY_COLUMN) > boundary).cast("int") for boundary in boundaries
        ),
    )


def _assign_deliveries_by_offset(records: DataFrame, deliveries: int) -> DataFrame:
    offset = F.col("msg_offset")
    boundaries_df = records.groupBy(TOPIC_PARTITION).agg(
        _delivery_boundaries(offset, deliveries).alias(_DELIVERY_COLUMN)
    )
    delivery_no = F.size(
        F.filter(
            F.slice(_DELIVERY_COLUMN, 1, deliveries - 1),
            lambda boundary: offset > boundary,
        )
    )
    return lookup_join(records, materialize(boundaries_df), TOPIC_PARTITION).withColumn(
        _DELIVERY_COLUMN, delivery_no
    )


def _delivery_boundaries(order_col: Column, deliveries: int) -> Column:
    return F.percentile_approx(
        order_col, [(i + 1) / deliveries for i in range(deliveries)]
    )

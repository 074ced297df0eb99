"""Table distribution, storage and partitioning options."""

from __future__ import annotations

import dataclasses
import itertools
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from longshore.errors import SchemaMismatchError
from longshore.names import Names, column, name_list, string_literal
from longshore.table_rules import TableRules

PARTITION_NAME = "partition_name"
DEFAULT_PARTITION = "default"


class Range(NamedTuple):
    """A named range partition from ``start`` (inclusive) to ``end`` (exclusive).

    The bounds are stored as strings and cast to the partition column's type.
    """

    name: str
    start: object
    end: object


def calendar_ranges(bounds: Sequence[date], name_format: str) -> list[Range]:
    """Build ranges between consecutive dates, naming each from its start date with ``strftime``."""
    return [Range(a.strftime(name_format), a, b) for a, b in itertools.pairwise(bounds)]


@dataclass(frozen=True)
class Layout:
    """The layout options of a table.

    Attributes:
        distributed_by: The distribution key, as column names or one comma-separated string.
        segments: Number of warehouse segments, stored as one directory each. Rows are assigned
            with the warehouse's hash function.
        buckets: Number of Spark buckets to use instead, for joins and aggregations without a
            shuffle. A database has its own segments and ignores both counts.
        null_segment: The segment for rows with a null in their distribution key.
        append_only: Use column-oriented storage, which does not support merges.
        partition_by: The range partition column.
        ranges: The partitions, which must not overlap. Nulls and out-of-range values go to the
            ``default`` partition.
        rules: The table's constraints and indexes.
    """

    distributed_by: Names = ()
    segments: int | None = None
    buckets: int | None = None
    null_segment: int = 0
    append_only: bool = False
    partition_by: str | None = None
    ranges: Sequence[Range] = ()
    rules: TableRules = TableRules()

    def __post_init__(self) -> None:
        if not any(
            isinstance(bound, str) for _, *bounds in self.ranges for bound in bounds
        ):
            _require_disjoint_ranges(self.ranges)
        ranges = tuple(
            Range(name, str(start), str(end)) for name, start, end in self.ranges
        )
        object.__setattr__(self, "ranges", ranges)
        object.__setattr__(self, "distributed_by", name_list(self.distributed_by))
        if self.segments and self.buckets:
            raise ValueError("give a number of segments or of buckets, not both")
        if (self.segments or self.buckets) and not self.distributed_by:
            raise ValueError("segments and buckets need a distribution key")
        if ranges and not self.partition_by:
            raise ValueError("ranges need a column to partition by")
        names = [DEFAULT_PARTITION, *(partition.name for partition in ranges)]
        if len(set(names)) < len(names) or not all(
            re.fullmatch(r"\w+", n, re.A) for n in names
        ):
            raise ValueError(
                "ranges need distinct names of letters, digits and underscores"
            )

    def require_columns(self, schema: StructType) -> None:
        """Raise unless all referenced columns exist and ranges are disjoint in the column type."""
        referenced = [*self.distributed_by, *filter(None, [self.partition_by])]
        referenced += [*self.rules.required, *self.rules.indexed]
        if missing := [name for name in referenced if name not in schema.names]:
            raise SchemaMismatchError(
                f"the layout names unknown columns: {', '.join(missing)}"
            )
        if self.ranges:
            self._require_ranges_apart(schema[self.partition_by].dataType)

    def _require_ranges_apart(self, data_type: DataType) -> None:
        _require_disjoint_ranges(
            [
                (name, *(_bound_sort_key(b, data_type) for b in bounds))
                for name, *bounds in self.ranges
            ]
        )

    def with_range_name(self, df: DataFrame) -> DataFrame:
        """Add a ``partition_name`` column with each row's range partition.

        Uses binary search over a constant array of ranges, so years of daily partitions take about
        a dozen comparisons per row.
        """
        if not self.ranges:
            return df.withColumn(PARTITION_NAME, F.lit(DEFAULT_PARTITION))
        value = column(self.partition_by)
        data_type = df.schema[self.partition_by].dataType
        self._require_ranges_apart(data_type)
        entries = (
            f"({string_literal(start)}, {string_literal(end)}, '{name}')"
            for name, start, end in self.ranges
        )
        entry_type = (
            StructType()
            .add("start", data_type)
            .add("end", data_type)
            .add("name", "string")
        )
        ranges = F.sort_array(
            F.expr(f"array({', '.join(entries)})").cast(ArrayType(entry_type))
        )
        search_df = df.withColumns({"_ranges": ranges, "_at": F.lit(0)})
        index = F.col("_at")
        for power in reversed(range((len(self.ranges) - 1).bit_length())):
            can_advance = value >= F.get("_ranges", index + 2**power)["start"]
            search_df = search_df.withColumn(
                "_at", F.when(can_advance, index + 2**power).otherwise(index)
            )
        candidate = F.get("_ranges", index)
        name = F.when(
            (value >= candidate["start"]) & (value < candidate["end"]),
            candidate["name"],
        )
        result_df = search_df.withColumn(
            PARTITION_NAME, name.otherwise(DEFAULT_PARTITION)
        )
        return result_df.drop("_ranges", "_at")

    def to_json(self) -> str:
        """Serialize the layout to JSON for the table definition."""
        return json.dumps(dataclasses.asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Layout:
        """Deserialize a layout written by ``to_json``."""
        options = json.loads(text)
        return cls(**options | {"rules": TableRules(**options.get("rules", {}))})


def _require_disjoint_ranges(ranges: Sequence[tuple]) -> None:
    sorted_ranges = sorted(ranges, key=lambda partition: partition[1])
    for (name, _, end), (next_name, start, _) in itertools.pairwise(sorted_ranges):
        if start < end:
            raise ValueError(f"the ranges {name} and {next_name} overlap")
    if empty := [name for name, start, end in ranges if start >= end]:
        raise ValueError(f"a range must start before it ends: {', '.join(empty)}")


def _bound_sort_key(bound: str, data_type: DataType) -> object:
    """Return a sort key that orders the bound according to the column's type."""
    if isinstance(data_type, NumericType):
        return Decimal(bound)
    if not data_type.typeName().startswith(("date", "timestamp")):
        return bound
    # Spark supports years outside Python's range, so shift by the 400-year Gregorian cycle.
    year, rest = re.split(r"(?<=\d)-", bound, maxsplit=1)
    cycles, year = divmod(int(year), 400)
    time = datetime.fromisoformat(f"{2000 + year}-{rest}")
    offset = time.replace(tzinfo=time.tzinfo or UTC) - datetime(2000, 1, 1, tzinfo=UTC)
    return offset + cycles * (date(2400, 1, 1) - date(2000, 1, 1))

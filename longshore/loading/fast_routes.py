"""The two load routes that bypass the database coordinator, from export to commit in one call."""

from __future__ import annotations

from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore import database_sql as sql
from longshore.errors import LoadError
from longshore.functions.file_masks import SEGMENT_PLACEHOLDER
from longshore.layout import Layout
from longshore.loading.external_table import external_table
from longshore.names import Table
from longshore.operators.copy_lines import decode_lines_strictly
from longshore.operators.segments import SEGMENT_ID, key_hash, segment_of_hash
from longshore.results import LoadResult
from longshore.sinks.copy_files import write_copy_files
from longshore.sinks.exports import Export
from longshore.sinks.segment_files import write_segment_files
from longshore.sources.copy_files import read_segment_files
from longshore.warehouses.base import StagedLoad, Warehouse
from longshore.warehouses.database import DatabaseWarehouse
from longshore.warehouses.parquet import ParquetWarehouse

Route = Literal["external", "segment"]

SEGMENT_MASK = f"segment_{SEGMENT_PLACEHOLDER}.txt"


class RouteReport(NamedTuple):
    """The load result and the SQL statements a database runs to populate its staging table."""

    result: LoadResult
    statements: list[str]


def load_by_route(
    df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    route: Route,
    folder: str,
    *,
    location: str | None = None,
    layout: Layout | None = None,
    load_id: str | None = None,
) -> RouteReport:
    """Export the DataFrame to a folder, stage it from the exported files only, and commit.

    With ``external``, all segments read the files through an external table. With ``segment``,
    each segment reads its own file, and rows are distributed by ``layout``, which is required
    except for Parquet tables. ``location`` is the URL or path the database uses to access the
    files, if it differs from the export path. If a file is missing or assigned to the wrong
    segment, nothing is committed and the staging data is removed.
    """
    if route not in get_args(Route):
        raise ValueError(f"the route must be one of {', '.join(get_args(Route))}")
    if not isinstance(warehouse, (DatabaseWarehouse, ParquetWarehouse)):
        raise LoadError(
            "a database that is reached over JDBC cannot read exported files"
        )
    if warehouse.finish_if_committed(load_id, table):
        return RouteReport(LoadResult(), [])
    if route == "external":
        export = write_copy_files(df, folder)
    else:
        layout = (
            warehouse.layout(table)
            if isinstance(warehouse, ParquetWarehouse)
            else layout
        )
        if not (layout and layout.segments):
            raise ValueError(
                "the segment route needs a distribution key and a number of segments"
            )
        routing_args = layout.distributed_by, layout.segments, folder, SEGMENT_MASK
        export = write_segment_files(
            df, *routing_args, null_segment=layout.null_segment
        )
    return load_export(export, df.schema, warehouse, table, route, location, load_id)


def load_export(
    export: Export,
    schema: StructType,
    warehouse: DatabaseWarehouse | ParquetWarehouse,
    table: Table,
    route: Route,
    location: str | None = None,
    load_id: str | None = None,
) -> RouteReport:
    """Stage and commit an existing export whose rows have ``schema``. See ``load_by_route``."""
    files = (
        f"{location or export.path}/{'*.txt' if route == 'external' else SEGMENT_MASK}"
    )
    if isinstance(warehouse, ParquetWarehouse):
        load = _stage_in_parquet(export, schema, warehouse, table, route, load_id)
    elif route == "external":
        load = warehouse.stage_external(export, [files], table, load_id)
    else:
        load = warehouse.stage_on_segments(export, files, table, load_id)
    try:
        result = load.commit()
    except Exception:
        load.abort()
        raise
    if route == "segment":
        return RouteReport(
            result, [sql.copy_on_segment_sql(load.staging, export.columns, files)]
        )
    statements = sql.external_load_sql(
        load.staging, warehouse.schema(table), export.columns, [files]
    )
    return RouteReport(result, statements)


def _stage_in_parquet(
    export: Export,
    schema: StructType,
    warehouse: ParquetWarehouse,
    table: Table,
    route: Route,
    load_id: str | None,
) -> StagedLoad:
    """Stage an export. Rows in the wrong segment are dropped, failing the commit's count check."""
    if route == "external":
        with external_table(warehouse, export.path) as lines:
            load = warehouse.stage(decode_lines_strictly(lines, schema), table, load_id)
    else:
        layout = warehouse.layout(table)
        lines = read_segment_files(warehouse.spark, export.path, SEGMENT_MASK)
        decoded_df = decode_lines_strictly(lines, schema, keep=[SEGMENT_ID])
        hash_col = key_hash(decoded_df, layout.distributed_by)
        segment_matches = F.col(SEGMENT_ID) == segment_of_hash(
            hash_col, layout.segments, layout.null_segment
        )
        load = warehouse.stage(
            decoded_df.filter(segment_matches), table, load_id, routed=True
        )
    load.rows_sent = export.rows
    return load

"""Stage data over COPY connections for warehouses without a native COPY receiver."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from longshore.files import work_folder
from longshore.names import Table
from longshore.operators.copy_lines import decode_lines_strictly
from longshore.sinks.copy_connection import DEFAULT_TIMEOUT, copy_to_connections
from longshore.sinks.landing import LandingConnection, read_landed_lines
from longshore.warehouses.base import StagedLoad, Warehouse


def stage_via_copy(
    df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    timeout: timedelta = DEFAULT_TIMEOUT,
    receiver: Callable[[str], LandingConnection] = LandingConnection,
) -> StagedLoad:
    """Stage a DataFrame over COPY connections, with their timeout and single retry.

    ``receiver`` opens a connection given the landing folder's URI. The folder is deleted on both
    success and failure. The commit checks the staged row count against the number of rows sent.
    """
    with work_folder(df.sparkSession, "landing") as landing_dir:
        connect = partial(receiver, landing_dir.uri)
        copy_result = copy_to_connections(
            df, warehouse.resolve(table), connect, timeout
        )
        received_df = decode_lines_strictly(
            read_landed_lines(landing_dir, copy_result), df.schema
        )
        load = warehouse.stage(received_df, table)
    load.rows_sent = copy_result.rows_sent
    return load

"""Warehouse load and unload jobs, one per route."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore.errors import LoadError
from longshore.files import is_single_process, work_folder
from longshore.layout import PARTITION_NAME, Layout, Range
from longshore.loading.bulk_read import unload_table_by_segment
from longshore.loading.external_table import write_landing_files, load_external
from longshore.loading.fast_routes import load_by_route
from longshore.operators.copy_lines import LINE
from longshore.operators.segments import SEGMENT_ID
from longshore.plans.common import (
    DELIVERED_POSTING_SCHEMA,
    NULL_SEGMENT,
    PLANNED_SEGMENTS,
    STORED_SEGMENTS,
    union_with_labels,
    create_warehouse,
    split_at_extract,
)
from longshore.sinks.copy_connection import copy_to_connections
from longshore.sinks.copy_files import write_copy_files
from longshore.sinks.landing import LandingConnection, read_landed_lines
from longshore.sinks.pipe import pipe_to_loader
from longshore.sinks.segment_files import write_segment_files
from longshore.sources.copy_files import read_copy_files, read_segment_files
from longshore.sources.tables import read_table
from longshore.sources.unloads import UnloadConnection, store_unload
from longshore.warehouses.base import bulk_append, new_load_id
from longshore.warehouses.jdbc import JdbcWarehouse
from longshore.warehouses.opening import open_warehouse

JDBC_URL_SETTING = "spark.longshore.jdbc.url"

_SENT_COLUMNS = ["posting_id", "account_id", "amount", "memo"]
_NOTICE = """
    notice_id bigint, account_id bigint, sent_at timestamp_ltz, amount decimal(12,2),
    is_read boolean, seal binary, body string
"""

log = logging.getLogger(__name__)


def copy_connection_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """COPY the postings over one connection per partition and return the received lines."""
    postings = read_table(spark, data_dir, "postings").select(_SENT_COLUMNS)
    landing_dir = work_folder(spark, "received")
    result = copy_to_connections(
        postings, "postings", partial(LandingConnection, landing_dir.uri)
    )
    log.info("copied to public.postings: %s", result)
    return read_landed_lines(landing_dir, result)


def copy_file_checkpoint_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a table covering every data type, then reload it from the COPY files and schema."""
    df = read_table(spark, data_dir, "typed_rows")
    checkpoint_dir = str(work_folder(spark, "export"))
    write_copy_files(df, checkpoint_dir)

    warehouse = create_warehouse(spark)
    restored = read_copy_files(spark, checkpoint_dir, df.schema)
    bulk_append(restored, warehouse, "typed_rows")
    return warehouse.read("typed_rows").withColumn(
        "c_map", F.sort_array(F.map_entries("c_map"))
    )


def external_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delivered COPY lines to landing files and ingest them through an external table."""
    lines = read_table(spark, data_dir, "copy_lines").select(
        F.col("line_text").alias(LINE)
    )
    warehouse = create_warehouse(spark)
    warehouse.create_table("postings", DELIVERED_POSTING_SCHEMA)
    landing_dir = f"{warehouse.root}/landed"
    load_external(
        landing_dir,
        warehouse,
        "postings",
        other_lines=write_landing_files(lines, landing_dir),
    )
    return warehouse.read("postings")


def segment_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one postings file per segment and return the lines with their segment IDs.

    The export runs twice to demonstrate idempotency.
    """
    postings = read_table(spark, data_dir, "postings").select(_SENT_COLUMNS)
    export_dir = str(work_folder(spark, "export"))
    mask = "postings_<SEGID>.txt"
    for _ in ("run", "rerun"):
        write_segment_files(
            postings,
            "account_id",
            PLANNED_SEGMENTS,
            export_dir,
            mask,
            null_segment=NULL_SEGMENT,
        )
    return read_segment_files(spark, export_dir, mask)


def jdbc_insert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the accounts into a relational database over JDBC, and read them back."""
    accounts = read_table(spark, data_dir, "accounts")
    database = _get_jdbc_warehouse(spark)
    table = f"accounts_{new_load_id()}"
    bulk_append(accounts, database, table)
    loaded = database.read(table)
    return loaded.select(
        "account_id", "account_name", "branch", "parent_id", "opened_on"
    )


def piped_loader_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe the accounts to an external program (here ``cat``) and return its output."""
    accounts = read_table(spark, data_dir, "accounts")
    loader_input = accounts.select(
        "account_id", "account_name", "branch", "parent_id", "opened_on"
    )
    return pipe_to_loader(loader_input, "cat")


def fast_route_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load early postings through an external table and the rest directly onto their segments.

    The generated SQL statements are saved in the warehouse root. Returns each row with its route,
    partition and segment.
    """
    postings = read_table(spark, data_dir, "postings")
    bounds = [date(2025, month, 1) for month in (1, 4, 7)]
    quarters = [
        Range(f"p2025_q{n}", *span) for n, span in enumerate(pairwise(bounds), start=1)
    ]
    layout = Layout(
        "account_id", STORED_SEGMENTS, partition_by="posted_at", ranges=quarters
    )
    warehouse = create_warehouse(spark)
    warehouse.create_table(
        "postings", postings.schema, layout, {"amount": "NUMERIC(18,4)"}
    )
    loaded_by_route = {}
    for route, df in zip(
        ("external", "segment"), split_at_extract(postings, first_new=4)
    ):
        with work_folder(spark, "export") as export_dir:
            report = load_by_route(
                df, warehouse, "postings", route, str(export_dir), load_id=route
            )
        log.info("loaded by the %s route: %s", route, report.result)
        (warehouse.root / f"{route}.sql").write_text(";\n".join(report.statements))
        route_loads = [
            load for load in warehouse.live_loads("postings") if load.load_id == route
        ]
        loaded = warehouse.read_placed("postings", route_loads)
        loaded_by_route[route] = loaded.select(
            PARTITION_NAME, SEGMENT_ID, *postings.columns
        )
    return union_with_labels(loaded_by_route, "route")


def database_bulk_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unload the notices with COPY, splitting large segments into slices, and return typed rows."""
    warehouse = create_warehouse(spark)
    with work_folder(spark, "unload") as unload_dir:
        slices = store_unload(
            read_table(spark, data_dir, "unload_lines"), unload_dir / "lines"
        )
        connect = partial(UnloadConnection, (unload_dir / "lines").uri)
        schema = StructType.fromDDL(_NOTICE)
        unload_table_by_segment(
            "notices", schema, connect, sorted(slices), warehouse, slices
        )
    return warehouse.read("notices")


def _get_jdbc_warehouse(spark: SparkSession) -> JdbcWarehouse:
    """Open the configured JDBC warehouse, defaulting to a new embedded Derby one in local mode."""
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return open_warehouse(spark, url)
    if not is_single_process(spark):
        raise LoadError(
            f"set {JDBC_URL_SETTING} to a database that executors can reach"
        )
    dir_uri = work_folder(spark, "derby").uri
    db_location = (
        dir_uri.removeprefix("file:")
        if dir_uri.startswith("file:")
        else f"memory:{dir_uri}"
    )
    return JdbcWarehouse(spark, f"jdbc:derby:{db_location}/database;create=true")

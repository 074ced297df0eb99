"""Load files, export them as COPY text, ingest topics, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from longshore.errors import LoadError
from longshore.layout import Layout, Range
from longshore.loading.fast_routes import SEGMENT_MASK, Route, load_by_route
from longshore.loading.json_tables import NewKeys
from longshore.names import DEFAULT_NAMESPACE, name_list
from longshore.plans.registry import discover_jobs
from longshore.session import build_session
from longshore.sinks.copy_connection import DEFAULT_TIMEOUT
from longshore.sinks.copy_files import write_copy_files
from longshore.sinks.segment_files import write_segment_files
from longshore.sources.copy_files import read_copy_files
from longshore.sources.topics import folder_stream, kafka_stream
from longshore.streaming.batches import Schedule
from longshore.streaming.json_ingest import ingest_inferred_json, ingest_json
from longshore.streaming.positions import ReaderGroup
from longshore.warehouses.base import Warehouse
from longshore.warehouses.opening import open_warehouse

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status: 1 if a load was refused or failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("longshore").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (LoadError, OSError, ValueError) as error:
        print(f"longshore: {error}", file=sys.stderr)
        return 1
    return 0


def load(arguments: Arguments) -> None:
    """Load files into a table through staging and commit, creating the table if it is absent."""
    warehouse = _warehouse(arguments)
    rows = _read_source(warehouse.spark, arguments)
    table = arguments.table
    layout = _build_layout(arguments)
    load_id = arguments.load_id
    if arguments.route and not arguments.export_folder:
        raise ValueError("--route needs --export-folder")
    warehouse.create_table(table, rows.schema, layout, dict(arguments.column_type))
    if arguments.direct:
        print(warehouse.append(rows, table))
    elif arguments.route:
        way = table, arguments.route, arguments.export_folder
        options = {"location": arguments.location, "layout": layout, "load_id": load_id}
        print(load_by_route(rows, warehouse, *way, **options).result)
    else:
        print(warehouse.load(rows, table, load_id))


def export(arguments: Arguments) -> None:
    """Write files as COPY text: in any order, in a chosen one, or as one file per segment."""
    rows = _read_source(
        build_session(arguments.master, dict(arguments.conf)), arguments
    )
    if arguments.segments:
        routing = (
            arguments.distributed_by,
            arguments.segments,
            arguments.folder,
            arguments.mask,
        )
        written = write_segment_files(
            rows, *routing, null_segment=arguments.null_segment
        )
    else:
        written = write_copy_files(rows, arguments.folder, order_by=arguments.order_by)
    print(f"{written.rows} lines in {written.path}")


def ingest(arguments: Arguments) -> None:
    """Load the JSON messages of topics into a table, batch by batch, until stopped or drained."""
    warehouse = _warehouse(arguments)
    topics = arguments.topics
    table = arguments.table
    layout = _build_layout(arguments)
    if arguments.brokers:
        start = (
            ReaderGroup(warehouse, arguments.group).offsets if arguments.group else None
        )
        subscription = arguments.brokers, topics, dict(arguments.option), start
        source = kafka_stream(warehouse.spark, *subscription)
    else:
        source = folder_stream(warehouse.spark, arguments.folder)
    schedule = Schedule(
        arguments.checkpoint,
        arguments.interval,
        arguments.drain,
        cache=bool(arguments.brokers),
    )
    target = warehouse, table, schedule, layout
    if arguments.schema:
        schema = StructType.fromDDL(arguments.schema)
        query = ingest_json(source, topics, schema, *target, group_name=arguments.group)
    else:
        query = ingest_inferred_json(
            source,
            topics,
            *target,
            new_keys=arguments.new_keys,
            group_name=arguments.group,
        )
    query.awaitTermination()


def jobs(_: Arguments) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def run(arguments: Arguments) -> None:
    """Run a ready-made job on a folder of Parquet tables, and show or save its result."""
    spark = build_session(arguments.master, dict(arguments.conf))
    result = discover_jobs()[arguments.job](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _warehouse(arguments: Arguments) -> Warehouse:
    """Parquet tables are defined in the metastore, so that the next run finds them."""
    settings = {"spark.sql.catalogImplementation": "hive", **dict(arguments.conf)}
    spark = build_session(arguments.master, settings)
    limits = arguments.timeout, arguments.max_connections
    return open_warehouse(spark, arguments.warehouse, arguments.namespace, *limits)


def _build_layout(arguments: Arguments) -> Layout:
    return Layout(
        arguments.distributed_by,
        arguments.segments,
        append_only=arguments.append_only,
        partition_by=arguments.partition_by,
        ranges=[Range(*each) for each in arguments.range],
    )


def _read_source(spark: SparkSession, arguments: Arguments) -> DataFrame:
    schema = StructType.fromDDL(arguments.schema) if arguments.schema else None
    if arguments.format != "copy":
        return spark.read.load(
            arguments.source, arguments.format, schema, **dict(arguments.option)
        )
    if schema is None:
        raise ValueError("COPY text has no header, so --format copy needs --schema")
    return read_copy_files(spark, arguments.source, schema)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="longshore", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(function: Callable[[Arguments], None], *groups: Callable) -> Callable:
        own = commands.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        own.set_defaults(command=function)
        for add_group in groups:
            add_group(own)
        return own.add_argument

    add = command(
        load,
        _add_files,
        _add_target,
        _add_types,
        _add_routing,
        _add_parsing,
        _add_session,
    )
    add(
        "--load-id",
        help="a table takes each id once, so the command is safe to run again",
    )
    add("--direct", action="store_true", help="append without staging")
    add(
        "--route", choices=get_args(Route), help="have the segments read exported files"
    )
    add("--export-folder", help="where --route puts the files")
    add("--location", help="the URL or path under which the database sees those files")

    add = command(export, _add_files, _add_routing, _add_parsing, _add_session)
    add("folder", help="a rerun replaces the export in it")
    add("--order-by", type=name_list, default=(), metavar="COLUMNS")
    add("--mask", default=SEGMENT_MASK, help="default: %(default)s")
    add("--null-segment", type=int, help="without it, a null key is an error")

    add = command(
        ingest, _add_topics, _add_target, _add_routing, _add_parsing, _add_session
    )
    add(
        "--checkpoint",
        required=True,
        help="the shared folder that keeps the stream's position",
    )
    add("--interval", type=_seconds, default=Schedule.interval, metavar="SECONDS")
    add("--drain", action="store_true", help="stop once the present records are loaded")
    add(
        "--new-keys",
        choices=get_args(NewKeys),
        default="error",
        help="without --schema",
    )
    add("--group", help="publish offsets under this name, and start where they end")

    command(jobs)

    add = command(run, _add_session)
    add("job", choices=discover_jobs(), metavar="job")
    add("data_dir")
    add("--output", help="a new folder for the whole result, as Parquet")
    return parser


def _add_files(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="a file or folder")
    parser.add_argument(
        "--format", default="parquet", help="copy, or any format that Spark reads"
    )


def _add_topics(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("topics", help="comma-separated")
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument("--brokers", help="Kafka's bootstrap servers")
    origin.add_argument("--folder", help="where Parquet files of records arrive")


def _add_parsing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--schema", help='such as "id bigint, name string"')
    _add_key_value_arg(parser, "--option", "an option of Spark's reader")


def _add_target(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "warehouse", help="a postgresql:// URL, a jdbc: URL or a folder"
    )
    parser.add_argument("table")
    parser.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    parser.add_argument(
        "--timeout", type=_seconds, default=DEFAULT_TIMEOUT, metavar="SECONDS"
    )
    parser.add_argument(
        "--max-connections", type=int, help="to the database, at any one time"
    )
    parser.add_argument(
        "--append-only", action="store_true", help="store a new table by column"
    )
    parser.add_argument(
        "--partition-by", metavar="COLUMN", help="store a new table by its ranges"
    )
    parser.add_argument(
        "--range",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "START", "END"),
    )


def _add_types(parser: argparse.ArgumentParser) -> None:
    _add_key_value_arg(
        parser,
        "--column-type",
        "another type for a column, such as amount=NUMERIC(18,4)",
    )


def _add_routing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--distributed-by", type=name_list, default=(), metavar="COLUMNS"
    )
    parser.add_argument(
        "--segments", type=int, help="the number of segments in the warehouse"
    )


def _add_session(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--master", help="by default the one given to spark-submit")
    _add_key_value_arg(parser, "--conf", "a setting of the Spark session")


def _add_key_value_arg(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar="K=V", help=meaning
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))

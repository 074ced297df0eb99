"""Load through an external table: land text files, expose them in SQL, ingest in parallel."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.files import SharedPath
from longshore.functions.copy_text import BYTE_ORDER_MARK, LINE_END
from longshore.loading.quarantine import ValidatedLoadResult, load_with_quarantine
from longshore.names import Table, TableName, string_literal
from longshore.operators.copy_lines import LINE, validate_lines
from longshore.sinks.exports import resolve_export
from longshore.warehouses.base import new_load_id
from longshore.warehouses.parquet import ParquetWarehouse


def write_landing_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write the ``line`` column to text files in a new folder and return the skipped lines.

    Lines that would not round-trip are skipped: an embedded LF splits a line in two, and readers
    strip a byte order mark at the start of a file. The caller must load them alongside the files.
    """
    is_unsafe = F.col(LINE).contains(LINE_END) | F.col(LINE).startswith(BYTE_ORDER_MARK)
    lines.select(LINE).filter(~is_unsafe).write.text(folder)
    return lines.select(LINE).filter(is_unsafe)


@contextmanager
def external_table(warehouse: ParquetWarehouse, folder: str) -> Iterator[DataFrame]:
    """Create an external table over a folder's text files. Drop it on exit, keeping the files."""
    spark = warehouse.spark
    name = warehouse.catalog_name(
        TableName(warehouse.namespace, f"external_{new_load_id()}")
    )
    warehouse.create_namespace(warehouse.namespace)
    spark.sql(
        f"CREATE TABLE {name} ({LINE} STRING) USING text "
        f"OPTIONS (lineSep {string_literal(LINE_END)}) "
        f"LOCATION {string_literal(SharedPath(spark, resolve_export(spark, folder)).uri)}"
    )
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def load_external(
    folder: str,
    warehouse: ParquetWarehouse,
    table: Table,
    other_lines: DataFrame | None = None,
) -> ValidatedLoadResult:
    """Decode a folder of COPY text using the table's schema and append the rows to the table.

    Row order is not guaranteed. Malformed lines go to the reject table in the same commit.
    ``other_lines`` are loaded together with the lines from the folder.
    """
    with external_table(warehouse, folder) as landing_df:
        lines = (
            landing_df if other_lines is None else landing_df.unionByName(other_lines)
        )
        return load_with_quarantine(
            validate_lines(lines, warehouse.schema(table)), warehouse, table
        )

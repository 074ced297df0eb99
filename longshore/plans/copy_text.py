"""Jobs that encode, decode, audit and repair COPY text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.frames import materialize
from longshore.operators.copy_lines import (
    STATUS,
    decode_lines,
    decode_lines_strictly,
    encode_lines,
)
from longshore.operators.line_repair import rejoin_broken_lines
from longshore.operators.profile import audit_unsafe_text
from longshore.plans.common import DELIVERED_POSTING_SCHEMA, union_with_labels
from longshore.sinks.copy_files import write_copy_files
from longshore.sources.copy_files import read_lines, read_numbered_lines
from longshore.sources.tables import read_table

_NESTED_COLUMNS = ["c_binary", "c_array", "c_tags", "c_map", "c_struct"]


def copy_encode_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode a table that covers every scalar type as COPY lines."""
    scalars_df = read_table(spark, data_dir, "typed_rows").drop(*_NESTED_COLUMNS)
    return encode_lines(scalars_df, keep=["row_id"])


def copy_encode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's binary, array, map and struct columns as a COPY line."""
    nested_df = read_table(spark, data_dir, "typed_rows").select(
        "row_id", *_NESTED_COLUMNS
    )
    return encode_lines(nested_df, keep=["row_id"])


def copy_encode_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode COPY lines with timestamps formatted as ``dd.MM.yyyy;HH:mm`` and amounts in cents."""

    def format_timestamp(ts: Column) -> Column:
        # Avoid date_format: it uses the session time zone and shifts timestamps in a DST gap.
        return F.regexp_replace(
            ts.cast("string"), r"(.+)-(..)-(..) (..:..).*", "$3.$2.$1;$4"
        )

    postings = read_table(spark, data_dir, "postings")
    converters = {
        "posted_at": format_timestamp,
        "amount": lambda col: (col * 100).cast("bigint"),
    }
    export_df = postings.select("posting_id", "branch", "posted_at", "amount")
    return encode_lines(export_df, converters, keep=["posting_id"])


def copy_export_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export documents and web pages one per line, rerun the export, and return the lines."""
    columns_by_table = {
        "documents": ["doc_id", "text", "lang", "source", "n_chars"],
        "pages": ["page_id", "url", "html"],
    }
    export_dir = work_folder(spark, "export")
    lines_by_table = {}
    for table, columns in columns_by_table.items():
        df = read_table(spark, data_dir, table).select(columns)
        for _ in ("run", "rerun"):
            write_copy_files(df, str(export_dir / table))
        lines_by_table[table] = read_lines(spark, str(export_dir / table))
    return union_with_labels(lines_by_table)


def copy_text_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming COPY lines, reporting the file, line number and error for malformed ones."""
    lines_df = read_table(spark, data_dir, "copy_lines")
    decoded_df = decode_lines(
        lines_df,
        DELIVERED_POSTING_SCHEMA,
        line_column="line_text",
        keep=["file_name", "line_no"],
    )
    return decoded_df.withColumnRenamed(STATUS, "status")


def ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export postings sorted by timestamp and return each line's rank across the output files."""
    postings = read_table(spark, data_dir, "postings")
    sort_keys = [F.asc_nulls_last("posted_at"), "posting_id"]
    export = write_copy_files(
        postings, str(work_folder(spark, "export")), order_by=sort_keys
    )
    lines_df = read_numbered_lines(spark, export.path)
    decoded_df = decode_lines_strictly(lines_df, postings.schema, keep=["line_rank"])
    return decoded_df.select("line_rank", "posting_id", "posted_at", "memo")


def broken_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble incoming records that span multiple lines and write them as valid COPY text."""
    records = materialize(
        rejoin_broken_lines(read_table(spark, data_dir, "copy_lines"))
    )
    records.select("record_text").write.text(
        str(work_folder(spark, "export") / "repaired")
    )
    return records


def unsafe_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each text column that incomplete escaping would corrupt."""
    columns_by_table = {
        "accounts": ["account_name", "branch"],
        "postings": ["branch", "memo"],
        "typed_rows": ["c_string"],
    }
    return union_with_labels(
        {
            table: audit_unsafe_text(read_table(spark, data_dir, table), columns)
            for table, columns in columns_by_table.items()
        }
    )

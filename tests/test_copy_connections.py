"""Test per-partition COPY connections, including cleanup, connection limits and retries."""

import json
import sys
import time
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from longshore import (
    LoadError,
    bulk_append,
    open_warehouse,
)
from longshore.errors import mask_passwords
from longshore.loading.bulk_read import unload_table_by_segment
from longshore.plans import routes
from tests.fake_database import FakeConnection


def closed(directory):
    """Return the partition, attempt and write count of each closed connection."""
    return sorted(
        tuple(json.loads(path.read_text())) for path in directory.glob("*.closed")
    )


def test_passwords_are_masked_in_key_value_strings():
    # These are dummy passwords for testing.
    masked = mask_passwords("host=h password='a b' x?Password=c&ssl=1")
    assert masked == "host=h password=*** x?Password=***&ssl=1"


@pytest.fixture
def database_file(tmp_path):
    return str(tmp_path / "db.duckdb")


def test_failed_read_closes_connection_and_writes_no_rows(spark, warehouse, tmp_path):
    def yield_row_then_fail():
        yield b"1\n"
        # This is a dummy password for testing.
        raise ConnectionError("lost password=" + "hunter2")

    def connect():
        cursor = SimpleNamespace(copy=lambda _: nullcontext(yield_row_then_fail()))
        return SimpleNamespace(cursor=lambda: cursor, close=(tmp_path / "closed").touch)

    with pytest.raises(Exception, match="the read broke off") as exc_info:
        unload_table_by_segment("t", spark.range(0).schema, connect, [0], warehouse)
    assert "hunter2" not in str(exc_info.value) and (tmp_path / "closed").exists()
    assert warehouse.read("t").isEmpty()


def test_large_segment_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    original_connection_cls = routes.UnloadConnection

    def connect(uri):
        (tmp_path / f"task-{TaskContext.get().partitionId()}").touch()
        return original_connection_cls(uri)

    monkeypatch.setattr(routes, "UnloadConnection", connect)
    line_suffix = F.lit(";\\N" * 5 + ";" + "x" * 1000)
    lines_df = spark.range(20_000).select(
        F.col("id").alias("line_id"),
        F.expr("if(id < 10, 3, 7)").alias("segment_no"),
        F.concat(F.col("id").cast("string"), line_suffix).alias("line_text"),
    )
    lines_df.write.parquet(str(tmp_path / "unload_lines.parquet"))
    result = routes.database_bulk_read(spark, str(tmp_path)).select(
        "notice_id", "segment_no"
    )
    assert sorted(result.collect()) == [(n, 3 if n < 10 else 7) for n in range(20_000)]
    assert len(list(tmp_path.glob("task-*"))) == 1 + 3


def test_database_url_uses_connection_options_from_session(
    spark, database_file, monkeypatch
):
    def connect(url, user):
        assert (url, user) == ("postgresql://db.invalid/dw", "loader")
        return FakeConnection(database_file)

    session = spark.newSession()
    session.conf.set("spark.longshore.connection.user", "loader")
    monkeypatch.setitem(sys.modules, "psycopg", None)
    with pytest.raises(LoadError, match="needs psycopg"):
        open_warehouse(session, "postgresql://db.invalid/dw")
    monkeypatch.setitem(sys.modules, "psycopg", SimpleNamespace(connect=connect))
    database = open_warehouse(session, "postgresql://db.invalid/dw", max_connections=1)
    assert len(bulk_append(session.range(9), database, "t").partitions) == 1

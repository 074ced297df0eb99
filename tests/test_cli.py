"""Test the command-line interface. Malformed messages are synthetic test data."""

import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

import longshore
from longshore import ParquetWarehouse
from longshore.cli import main
from longshore.records import RECORD_SCHEMA
from tests.building import make_df
from tests.comparison import collect_sorted_rows
from tests.conftest import SHORT_LIVED_JVM


def test_loading_exported_text_is_idempotent_per_load_id(spark, data_dir, tmp_path):
    source_df = spark.read.parquet(f"{data_dir}/accounts.parquet")
    routing_args = ["--distributed-by", "account_id", "--segments", "3"]
    assert (
        main(
            [
                "export",
                f"{data_dir}/accounts.parquet",
                str(tmp_path / "out"),
                *routing_args,
            ]
        )
        == 0
    )
    export_dir = tmp_path / "out"
    warehouse_dir = str(tmp_path / "warehouse")
    file_names = sorted(path.name for path in export_dir.glob("current/s*"))
    assert file_names == [f"segment_{n}.txt" for n in range(3)]

    format_args = ["--format", "copy", "--schema", source_df.schema.toDDL()]
    for _ in range(2):
        assert (
            main(
                [
                    "load",
                    str(export_dir),
                    warehouse_dir,
                    "t",
                    "--load-id",
                    "day-1",
                    *format_args,
                    *routing_args,
                ]
            )
            == 0
        )
    assert collect_sorted_rows(
        ParquetWarehouse(spark, warehouse_dir).read("t")
    ) == collect_sorted_rows(source_df)


def test_external_and_segment_routes_apply_range_partitions_and_type_overrides(
    spark, tmp_path
):
    spark.range(3).write.parquet(source_path := str(tmp_path / "in"))
    options = (
        "--distributed-by id --segments 1 --partition-by id --range low 0 2".split()
    )
    options += ["--column-type", "id=INTEGER", "--export-folder", str(tmp_path / "out")]
    for route in ("external", "segment"):
        assert (
            main(["load", source_path, str(tmp_path), "t", "--route", route, *options])
            == 0
        )
    loaded_df = ParquetWarehouse(spark, str(tmp_path)).read_placed("t")
    assert loaded_df.dtypes[0] == ("id", "int")
    assert collect_sorted_rows(loaded_df) == sorted(
        [(0, "low", 0), (1, "low", 0), (2, "default", 0)] * 2
    )


def test_invalid_load_prints_error_and_returns_exit_code_1(spark, tmp_path, capsys):
    assert main(["load", str(tmp_path), str(tmp_path), "t", "--format", "copy"]) == 1
    assert "needs --schema" in capsys.readouterr().err


def test_jobs_are_listed_and_run_by_name(spark, data_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "\nsegment_failover_check  " in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "segment_failover_check",
                data_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 24


def test_ingest_resumes_from_checkpoint_and_evolves_schema_after_restart(
    spark, tmp_path
):
    command = [
        sys.executable,
        "-m",
        "longshore",
        "ingest",
        "t",
        "warehouse",
        "messages",
        "--drain",
    ]
    command += ["--folder", "inbox", "--checkpoint", "position", "--new-keys", "add"]
    command += ["--conf", "spark.sql.shuffle.partitions=2"]
    command += ["--conf", f"spark.driver.extraJavaOptions={SHORT_LIVED_JVM}"]
    environment = os.environ | {
        "PYTHONPATH": str(Path(longshore.__file__).parent.parent)
    }
    for values in (['{"id":1}', "oops"], ['{"id":2,"later":true}']):
        records = [
            ("t", 0, n, datetime(2025, 6, 1), None, text)
            for n, text in enumerate(values)
        ]
        make_df(spark, RECORD_SCHEMA, *records).write.parquet(
            str(tmp_path / "inbox"), "append"
        )
        subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)

    def read_rows(table):
        files = (tmp_path / "warehouse" / "public.db" / table).rglob("part-*.parquet")
        return [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]

    loaded_rows = sorted((row["id"], row.get("later")) for row in read_rows("messages"))
    assert loaded_rows == [(1, None), (2, True)]
    assert [row["reason"] for row in read_rows("messages_rejects")] == ["malformed"]

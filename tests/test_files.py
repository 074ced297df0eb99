"""Tests for exports, per-segment files, external tables and external loaders."""

import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore import CountMismatchError, Layout, LoadError
from longshore.files import CHECKPOINT_DIR_CONF_KEY, SharedPath, work_folder
from longshore.frames import materialize
from longshore.loading.external_table import write_landing_files, load_external
from longshore.loading.fast_routes import SEGMENT_MASK, load_export
from longshore.loading.quarantine import read_rejects
from longshore.operators.segments import with_segment
from longshore.plans.copy_text import ordered_export
from longshore.sinks.copy_files import write_copy_files
from longshore.sinks.pipe import pipe_to_loader
from longshore.sinks.segment_files import write_segment_files
from longshore.sources.copy_files import (
    read_copy_files,
    read_numbered_lines,
    read_segment_files,
)
from tests.building import EDGE_CASE_STRINGS, make_df
from tests.comparison import collect_sorted_rows

MASK = "t_<SEGID>.txt"


def read_export_contents(export):
    return {
        path.name: path.read_text() for path in sorted(Path(export.path).glob("[!._]*"))
    }


def test_work_folder_is_created_under_checkpoint_dir(spark):
    with work_folder(spark, "test") as work_dir:
        assert work_dir.exists() and str(work_dir).startswith(
            spark.conf.get(CHECKPOINT_DIR_CONF_KEY)
        )
    assert not work_dir.exists()


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(LoadError, match=CHECKPOINT_DIR_CONF_KEY):
        work_folder(spark, "test")


def test_edge_case_strings_round_trip_through_files(spark, tmp_path):
    df = make_df(spark, "s string", *EDGE_CASE_STRINGS, None)
    export = write_copy_files(df, str(tmp_path))
    assert export.rows == df.count()
    assert collect_sorted_rows(
        read_copy_files(spark, export.path, df.schema)
    ) == collect_sorted_rows(df)


def test_byte_order_mark_at_start_of_file_is_preserved(spark, tmp_path):
    df = make_df(spark, "s string", "\ufeffname")
    export = write_copy_files(df, str(tmp_path))
    assert collect_sorted_rows(
        read_copy_files(spark, export.path, df.schema)
    ) == collect_sorted_rows(df)


def test_rerun_overwrites_export_only_on_success(spark, warehouse, tmp_path):
    output_dir = str(tmp_path / "out")
    rerun_df = spark.range(2)
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "source broke").isNull()
    )
    with pytest.raises(Exception, match="source broke"):
        write_copy_files(failing_df, output_dir)
    with pytest.raises(FileNotFoundError):
        read_copy_files(spark, output_dir, failing_df.schema)
    (unrelated_file := tmp_path / "out" / "notes.txt").write_text("kept")
    assert (
        write_copy_files(spark.range(5), output_dir).path
        == write_copy_files(rerun_df, output_dir).path
    )
    with pytest.raises(Exception, match="source broke"):
        write_copy_files(failing_df, output_dir)
    assert collect_sorted_rows(read_copy_files(spark, output_dir, rerun_df.schema)) == [
        (0,),
        (1,),
    ]
    warehouse.create_table("t", rerun_df.schema)
    assert load_external(output_dir, warehouse, "t").loaded.rows_loaded == 2
    assert {path.parent.name for path in tmp_path.glob("out/**/*.txt")} == {
        "out",
        "current",
    }
    assert unrelated_file.exists()


def test_reads_segment_ids_of_any_length(spark, tmp_path):
    (tmp_path / "t_10000.txt").write_text("x\n")
    assert collect_sorted_rows(read_segment_files(spark, str(tmp_path), MASK)) == [
        (10000, "x")
    ]


def test_ordered_export_preserves_extreme_years(spark, tmp_path):
    timestamps = [
        "-0001-12-31 00:00:00",
        "0000-01-01 00:00:00",
        "+10000-01-01 00:00:00",
    ]
    columns = (
        "1L AS posting_id",
        "CAST(time AS timestamp_ntz) AS posted_at",
        "'m' AS memo",
    )
    postings_df = make_df(spark, "time string", *timestamps).selectExpr(*columns)
    postings_df.write.parquet(str(tmp_path / "postings.parquet"))
    exported_df = ordered_export(spark, str(tmp_path)).selectExpr(
        "line_rank", "string(posted_at)"
    )
    assert collect_sorted_rows(exported_df) == list(enumerate(timestamps, start=1))


@pytest.mark.parametrize("route", ["external", "segment"])
def test_truncated_or_swapped_segment_files_abort_load(
    spark, warehouse, tmp_path, route
):
    df = spark.range(30)
    corrupt_dir = tmp_path / "files"
    warehouse.create_table("t", df.schema, Layout("id", segments=2))
    export = write_segment_files(df, "id", 2, str(tmp_path / "out"), SEGMENT_MASK)
    first, second = read_export_contents(export).items()
    corrupt_dir.mkdir()
    (corrupt_dir / first[0]).write_text(second[1])
    (corrupt_dir / second[0]).write_text(first[1] if route == "segment" else "")
    with pytest.raises(CountMismatchError):
        load_export(
            export._replace(path=str(corrupt_dir)), df.schema, warehouse, "t", route
        )
    assert warehouse.read("t").isEmpty() and warehouse.staging_tables() == []


def test_ordered_export_is_sorted_and_splits_equal_keys_across_files(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 3000, 1, 6).select(F.expr("if(id % 3 = 0, -id, 5) AS key"))
    files = read_export_contents(write_copy_files(df, str(tmp_path), order_by=["key"]))
    assert list(map(int, "".join(files.values()).split())) == sorted(
        r.key for r in df.collect()
    )
    assert sum("5" in text.split() for text in files.values()) > 2


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "a b+c.txt").write_text("".join(f"{n}\n" for n in range(1, 401)))
    (tmp_path / "b.txt").write_text("401\n402")
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_sorted_rows(numbered_df) == [
        *(("a b+c.txt", n, n, str(n)) for n in range(1, 401)),
        ("b.txt", 1, 401, "401"),
        ("b.txt", 2, 402, "402"),
    ]


def test_writes_exactly_one_file_per_segment(spark, tmp_path):
    df = make_df(spark, "k string", "a", "a", "42", None)
    export = write_segment_files(df, "k", 6, str(tmp_path), MASK, null_segment=5)
    expected = ["", "42\n", "a\na\n", "", "", "NULL\n"]
    assert read_export_contents(export) == {
        f"t_{segment}.txt": text for segment, text in enumerate(expected)
    }
    assert export.rows == 4


@pytest.mark.parametrize("splices", [False, True])
def test_skewed_segment_part_files_are_merged(
    spark, tmp_path, setting, monkeypatch, splices
):
    if splices:
        raw_fs = SharedPath(spark, str(tmp_path))._fs.getRawFileSystem()
        monkeypatch.setattr(SharedPath, "_fs", raw_fs)
    assert SharedPath(spark, str(tmp_path)).can_splice() == splices
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(0, 30_000, 1, 8).withColumn("k", F.expr("if(id % 3 = 0, id, 7)"))
    export = write_segment_files(df, "k", 3, str(tmp_path), MASK)
    expected_df = with_segment(df, "k", 3).select(
        "segment_id", F.concat_ws(";", "id", "k")
    )
    assert list(read_export_contents(export)) == ["t_0.txt", "t_1.txt", "t_2.txt"]
    assert collect_sorted_rows(
        read_segment_files(spark, export.path, MASK)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("mask", ["t.txt", "<SEGID>_<SEGID>", "a/<SEGID>"])
def test_invalid_segment_file_mask_raises(spark, tmp_path, mask):
    with pytest.raises(ValueError):
        write_segment_files(spark.range(1), "id", 2, str(tmp_path), mask)


def test_external_load_quarantines_invalid_lines_and_keeps_files(
    spark, warehouse, tmp_path
):
    # These lines are deliberately malformed for this test.
    expected_rejects = {
        "": "field_count",
        "2;a\n3;b": "bad_escape",
        "4;a\r": "bad_escape",
        "\ufeff5;a": "bad_id",
    }
    lines_df = make_df(spark, "line string", *expected_rejects, "1;a", "1;a")
    landing_dir = tmp_path / "landed"
    warehouse.create_table("t", StructType.fromDDL("id int, name string"))
    load_external(
        str(landing_dir),
        warehouse,
        "t",
        write_landing_files(lines_df, str(landing_dir)),
    )
    assert collect_sorted_rows(warehouse.read("t")) == [(1, "a"), (1, "a")]
    assert dict(collect_sorted_rows(read_rejects(warehouse, "t"))) == expected_rejects
    assert any(landing_dir.glob("*.txt"))


def test_loader_receives_each_line_once_across_multiple_actions(spark, tmp_path):
    df = spark.range(0, 40_000, 1, 1).withColumn("pad", F.lit("é\u2028" * 20))
    output_df = pipe_to_loader(df, ["tee", "-a", str(tmp_path / "seen")])
    assert output_df.count() == output_df.distinct().count() == 40_000
    assert (tmp_path / "seen").read_bytes().count(b"\n") == 40_000


def test_nonzero_loader_exit_status_fails_load(spark):
    with pytest.raises(Exception, match="exited with status 3"):
        pipe_to_loader(
            spark.range(0, 200_000, 1, 1), [sys.executable, "-c", "raise SystemExit(3)"]
        )


def test_only_unnamed_intermediate_tables_are_deleted_on_exit(
    spark, tmp_path, monkeypatch
):
    # Hadoop closes its file systems on JVM shutdown; simulate that by closing a separate instance.
    fs_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    fs = fs_class.newInstanceLocal(spark._jsc.hadoopConfiguration())
    monkeypatch.setattr(SharedPath, "_fs", fs)
    monkeypatch.setattr("longshore.files._work_root", lambda _: str(tmp_path))
    materialize(spark.range(3), SharedPath(spark, tmp_path / "named"))
    assert (
        materialize(spark.range(3)).count() == 3 and len(list(tmp_path.iterdir())) == 2
    )
    fs.close()
    assert [path.name for path in tmp_path.iterdir()] == ["named"]

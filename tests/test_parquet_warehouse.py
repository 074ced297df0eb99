"""Tests for Parquet warehouse layouts, rewrites, concurrent writes and failure recovery."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore import (
    CommitConflictError,
    Layout,
    LoadError,
    ParquetWarehouse,
    Range,
    bulk_append,
)
from longshore.files import ScratchFolder, SharedPath
from longshore.layout import calendar_ranges
from longshore.loading import maintenance
from longshore.loading.backfill import stage_extracts
from longshore.loading.quarantine import load_with_quarantine, read_rejects
from longshore.loading.ranges import overwrite_range_partition, split_default_partition
from longshore.operators.screening import ValidatedRows
from tests.building import make_df, get_physical_plan
from tests.comparison import collect_sorted_rows


def ids(df):
    return sorted(row.id for row in df.collect())


def get_data_file_mtimes(warehouse):
    root = Path(str(warehouse.root).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*.parquet")}


def test_task_retry_counts_and_writes_rows_exactly_once(spark, warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    df = spark.range(0, 9, 1, 3).mapInArrow(fail_once, "id long")
    totals = bulk_append(df, warehouse, "totals")
    assert (totals.rows_sent, totals.rows_loaded) == (
        9,
        9,
    ) and 0 < totals.task_seconds < 600
    warehouse.create_table("t", df.schema)
    result = warehouse.append(df, "t", per_partition=True)
    assert [tuple(stats[:3]) for stats in result.partitions] == [
        (0, 3, 3),
        (1, 3, 3),
        (2, 3, 3),
    ]
    assert ids(warehouse.read("t")) == list(range(9))


def test_empty_partitions_report_zero_rows(spark, warehouse):
    warehouse.create_table("t", spark.range(0).schema)
    result = warehouse.append(
        spark.range(0, 9, 1, 3).filter("id = 4"), "t", per_partition=True
    )
    assert [stats.rows_loaded for stats in result.by_owner(range(3)).values()] == [
        0,
        1,
        0,
    ]


def test_append_preserves_existing_files_and_snapshots(spark, warehouse):
    bulk_append(spark.range(3), warehouse, "t")
    original_mtimes = get_data_file_mtimes(warehouse)
    snapshot_df = warehouse.read("t")
    warehouse.load(spark.range(3, 5), "t")
    assert original_mtimes.items() <= get_data_file_mtimes(warehouse).items()
    assert (snapshot_df.count(), warehouse.read("t").count()) == (3, 5)


def test_drop_table_deletes_data_only_in_its_namespace(spark, warehouse):
    bulk_append(spark.range(3), warehouse, "t")
    bulk_append(spark.range(3), warehouse, "t", namespace="archive")
    warehouse.drop_table("t")
    warehouse.drop_table("nowhere.t")
    assert all("archive" in str(path) for path in get_data_file_mtimes(warehouse))
    assert warehouse.read("archive.t").count() == 3


def test_ledger_failure_rolls_load_back_to_staging(spark, warehouse, monkeypatch):
    warehouse.create_table("t", spark.range(0).schema, Layout("id", segments=3))
    load = warehouse.stage(spark.range(20), "t")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.ledger, "record", lambda *_: 1 / 0)
        load.commit()
    assert (spark.table(warehouse.catalog_name("t")).count(), load.rows_loaded) == (
        0,
        20,
    )
    load.commit()
    assert (warehouse.read("t").count(), warehouse.staging_tables()) == (20, [])


def test_rerun_drops_staging_table_left_by_post_commit_crash(spark, warehouse):
    warehouse.create_table("t", spark.range(0).schema)
    load = warehouse.stage(spark.range(3), "t", "day-1")
    warehouse.drop_table = lambda _: 1 / 0
    with pytest.raises(ZeroDivisionError):
        load.commit()
    rerun_warehouse = ParquetWarehouse(spark, str(warehouse.root))
    assert rerun_warehouse.staging_tables() == [load.staging]
    rerun_warehouse.load(spark.range(3), "t", "day-1")
    assert (rerun_warehouse.read("t").count(), rerun_warehouse.staging_tables()) == (
        3,
        [],
    )


def test_concurrent_writers_all_commit(spark, warehouse):
    warehouse.create_table("t", spark.range(0).schema)
    writers = [ParquetWarehouse(spark, str(warehouse.root)) for _ in range(6)]
    with ThreadPoolExecutor(len(writers)) as pool:
        list(
            pool.map(
                lambda n: writers[n].load(spark.range(n, n + 1), "t"),
                range(len(writers)),
            )
        )
    assert ids(warehouse.read("t")) == list(range(6))
    assert collect_sorted_rows(warehouse.ledger.history().select("commit_no")) == [
        (n,) for n in range(1, 7)
    ]


def test_only_one_concurrent_publish_to_same_path_succeeds(spark, tmp_path):
    root = SharedPath(spark, str(tmp_path))
    scratch_dirs = [ScratchFolder(root, "_draft") for _ in range(8)]
    for scratch_dir in scratch_dirs:
        (scratch_dir / "owner").write_text(scratch_dir.name)
    with ThreadPoolExecutor(len(scratch_dirs)) as pool:
        published = list(
            pool.map(
                lambda scratch_dir: scratch_dir.publish_as(root / "final"), scratch_dirs
            )
        )
    assert [d.name for d, ok in zip(scratch_dirs, published) if ok] == [
        (root / "final" / "owner").read_text()
    ]
    assert [scratch_dir.exists() for scratch_dir in scratch_dirs] == [
        not ok for ok in published
    ]


def test_rows_collected_on_commit_do_not_scale_with_file_count(
    spark, warehouse, monkeypatch
):
    df_class, collected = type(spark.range(0)), {}
    original_collect = df_class.collect
    warehouse.create_table("t", spark.range(0).schema)
    for num_files in (1, 20, 60):
        load = warehouse.stage(spark.range(0, 1_200_000, 1, num_files), "t")
        with monkeypatch.context() as patch:
            driver_rows = collected[num_files] = []
            patch.setattr(
                df_class,
                "collect",
                lambda df: driver_rows.extend(r := original_collect(df)) or r,
            )
            assert load.commit().rows_loaded == 1_200_000
    assert len(collected[1]) <= len(collected[20]) == len(collected[60])


def test_commit_conflicts_if_table_is_recreated_after_staging(spark, warehouse):
    bulk_append(spark.range(1), warehouse, "t")
    load = warehouse.stage(spark.range(5), "t")
    warehouse.drop_table("t")
    warehouse.create_table("t", spark.range(0).schema)
    with pytest.raises(CommitConflictError):
        load.commit()


def test_rewrite_preserves_concurrent_appends_and_conflicts_with_other_rewrites(
    spark, warehouse
):
    bulk_append(spark.range(4), warehouse, "t")
    first_rewrite = warehouse.stage_rewrite("t", lambda df: df.filter("id < 2"))
    second_rewrite = warehouse.stage_rewrite("t", lambda df: df.filter("id < 2"))
    warehouse.load(spark.range(9, 10), "t")
    snapshot_df = warehouse.read("t")
    first_rewrite.commit()
    with pytest.raises(CommitConflictError):
        second_rewrite.commit()
    assert (ids(snapshot_df), ids(warehouse.read("t"))) == ([0, 1, 2, 3, 9], [0, 1, 9])
    warehouse.drop_replaced("t")
    assert ids(spark.table(warehouse.catalog_name("t"))) == [0, 1, 9]


def test_range_start_is_inclusive_and_unmatched_rows_use_default_partition(
    spark, warehouse
):
    days = [
        None,
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 2, 1),
        date(2025, 3, 1),
    ]
    df = make_df(spark, "day date", *days)
    monthly_ranges = calendar_ranges(days[2:], "p%m")
    for table, ranges in {"bounded": monthly_ranges, "unbounded": ()}.items():
        warehouse.create_table(
            table, df.schema, Layout(partition_by="day", ranges=ranges)
        )
        warehouse.load(df, table)
    partition_names = ["default", "default", "p01", "p02", "default"]
    assert collect_sorted_rows(warehouse.read_placed("bounded")) == list(
        zip(days, partition_names)
    )
    assert collect_sorted_rows(warehouse.read_placed("unbounded")) == [
        (day, "default") for day in days
    ]
    january_df = warehouse.read_placed("bounded").filter("partition_name = 'p01'")
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(january_df)


@pytest.mark.parametrize("count", [1, 2, 3, 8, 100])
def test_range_lookup_handles_any_number_of_unsorted_ranges(spark, count):
    ranges = [Range(f"r{n}", 3 * n, 3 * n + 2) for n in reversed(range(count))]
    result_df = Layout(partition_by="id", ranges=ranges).with_range_name(
        spark.range(-2, 305)
    )
    assert collect_sorted_rows(result_df) == [
        (n, next((name for name, start, end in ranges if start <= n < end), "default"))
        for n in range(-2, 305)
    ]


def test_string_bounds_are_compared_as_partition_column_type(spark, warehouse):
    def create_partitioned_table(*bounds):
        ranges = [Range(f"r{n}", *pair) for n, pair in enumerate(bounds)]
        warehouse.create_table(
            "t", spark.range(0).schema, Layout(partition_by="id", ranges=ranges)
        )

    create_partitioned_table(("2", "10"), ("10", "100"))
    with pytest.raises(ValueError, match="overlap"):
        create_partitioned_table(("0", "100"), ("20", "30"))


def test_partition_overwrite_preserves_other_partitions_and_rejects_out_of_range_rows(
    spark, warehouse
):
    layout = Layout(
        "id", 2, partition_by="id", ranges=[Range("a", 0, 3), Range("b", 3, 6)]
    )
    warehouse.create_table("t", spark.range(0).schema, layout)
    warehouse.load(spark.range(8), "t")
    other_files = {
        path: mtime
        for path, mtime in get_data_file_mtimes(warehouse).items()
        if "=b/" not in str(path)
    }
    with pytest.raises(LoadError, match="belong in default"):
        overwrite_range_partition(spark.range(5, 7), warehouse, "t", "b")
    assert (ids(warehouse.read("t")), warehouse.staging_tables()) == (
        list(range(8)),
        [],
    )
    for new_ids in ([4], [4], []):
        overwrite_range_partition(
            make_df(spark, "id long", *new_ids), warehouse, "t", "b"
        )
        assert ids(warehouse.read("t")) == [0, 1, 2, *new_ids, 6, 7]
    warehouse.drop_replaced("t")
    assert get_data_file_mtimes(warehouse) == other_files


def test_default_partition_split_updates_layout_and_rows_atomically(
    spark, warehouse, monkeypatch
):
    warehouse.create_table("t", spark.range(0).schema, Layout(partition_by="id"))
    warehouse.load(spark.range(3), "t")
    stale_load = warehouse.stage(spark.range(1), "t")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.ledger, "record", lambda *_: 1 / 0)
        split_default_partition(warehouse, "t", [Range("lost", 0, 9)])
    assert warehouse.layout("t").ranges == ()
    for new_range in (Range("a", 0, 1), Range("b", 1, 2)):
        split_default_partition(warehouse, "t", [new_range])
    with pytest.raises(ValueError, match="overlap"):
        split_default_partition(warehouse, "t", [Range("c", 1, 5)])
    with pytest.raises(CommitConflictError):
        stale_load.commit()
    ParquetWarehouse(spark, str(warehouse.root)).load(spark.range(1), "t")
    assert collect_sorted_rows(warehouse.read_placed("t")) == [
        (0, "a"),
        (0, "a"),
        (1, "b"),
        (2, "default"),
    ]


def test_bucketed_tables_join_without_a_shuffle(spark, warehouse, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for table in ("a", "b"):
        warehouse.create_table(table, spark.range(0).schema, Layout("id", buckets=4))
        warehouse.load(spark.range(50), table)
    joined_df = warehouse.read("a").join(warehouse.read("b"), "id")
    assert "Exchange" not in get_physical_plan(joined_df) and joined_df.count() == 50


def test_skewed_segment_is_written_by_multiple_tasks(spark, warehouse, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(0, 40_000, 1, 8).withColumn("key", F.lit(7))
    warehouse.create_table("t", df.schema, Layout("key", segments=4))
    assert len(warehouse.append(df, "t", per_partition=True).partitions) > 1


@pytest.mark.parametrize(
    "options",
    [
        {"segments": 3},
        {"distributed_by": "id", "segments": 3, "buckets": 3},
        {"ranges": [Range("p", 0, 1)]},
        {"partition_by": "id", "ranges": [Range("default", 0, 1)]},
        {"partition_by": "id", "ranges": [Range("a/b", 0, 1)]},
        {"partition_by": "id", "ranges": [Range("a", 0, 100), Range("b", 10, 20)]},
        {"partition_by": "id", "ranges": [Range("a", 5, 5)]},
    ],
)
def test_invalid_layouts_are_rejected(options):
    with pytest.raises(ValueError):
        Layout(**options)


def test_special_identifiers_and_paths_are_quoted(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "it's a 100% folder"))
    df = make_df(spark, "`a.b` int, `se``lect` struct<`x y`:int>", (1, {"x y": 2}))
    warehouse.create_table(
        "order", df.schema, Layout(["a.b"], segments=2, partition_by="a.b")
    )
    warehouse.load(df, "order")
    assert warehouse.read("order").collect() == df.collect()


def test_staging_enforces_varchar_length(spark, warehouse):
    df = make_df(spark, "s string", "abc")
    warehouse.create_table("t", df.schema, column_types={"s": "VARCHAR(2)"})
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        warehouse.load(df, "t")


@pytest.mark.parametrize(
    "layout", [Layout(), Layout("id", segments=2), Layout("id", buckets=2)]
)
def test_quarantine_load_scans_once_and_excludes_rejects_from_target(
    spark, warehouse, layout
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(125, 131, 1, 3).mapInArrow(count_rows, "id long")
    validated = ValidatedRows.of(
        df, F.when(F.col("id") > 127, "too_large"), ["id"], ["id"]
    )
    warehouse.create_table("t", StructType.fromDDL("id tinyint"), layout)
    load_result, reject_result = load_with_quarantine(validated, warehouse, "t")
    assert (rows_read.value, load_result.rows_sent, reject_result.rows_sent) == (
        6,
        3,
        3,
    )
    assert ids(spark.table(warehouse.catalog_name("t"))) == [125, 126, 127]
    assert ids(read_rejects(warehouse, "t")) == [128, 129, 130]


def test_compaction_merges_only_small_loads_and_preserves_load_ids(spark, warehouse):
    bulk_append(spark.range(10), warehouse, "t")
    large_files = get_data_file_mtimes(warehouse)
    for batch_id in (10, 11, 12):
        warehouse.load(spark.range(batch_id, batch_id + 1), "t", f"batch-{batch_id}")
    assert maintenance.compact_loads(warehouse, "t", small_rows=5).rows_loaded == 3
    assert maintenance.compact_loads(warehouse, "t", small_rows=5).rows_loaded == 0
    assert ids(warehouse.read("t")) == list(range(13)) and warehouse.is_committed(
        "t", "batch-11"
    )
    assert len(get_data_file_mtimes(warehouse).items() ^ large_files.items()) == 1


def test_retry_rejects_moves_newly_valid_rows_to_target(spark, warehouse):
    def make_validator(limit):
        return lambda df: ValidatedRows.of(
            df, F.when(df.id >= limit, "large"), ["id"], ["id"]
        )

    load_with_quarantine(make_validator(1)(spark.range(4)), warehouse, "t")
    for limit, moved_count, remaining_ids in [
        (3, 2, [3]),
        (3, 0, [3]),
        (9, 1, []),
        (9, 0, []),
    ]:
        assert (
            maintenance.retry_rejects(warehouse, "t", make_validator(limit)).rows_loaded
            == moved_count
        )
        assert ids(read_rejects(warehouse, "t")) == remaining_ids
    assert ids(warehouse.read("t")) == [0, 1, 2, 3]


def test_backfill_skips_committed_extracts(spark, warehouse):
    df = make_df(spark, "id int, extract int", (1, 2), (2, None), (3, 1), (4, 1))
    warehouse.create_table("t", df.schema)
    first_run = stage_extracts(df, warehouse, "t", "extract")
    next(first_run).commit()
    next(first_run)
    rerun_counts = [
        load.commit().rows_loaded
        for load in stage_extracts(df, warehouse, "t", "extract")
    ]
    assert rerun_counts == [2, 1]
    assert (ids(warehouse.read("t")), warehouse.staging_tables()) == ([1, 2, 3, 4], [])


def test_backfill_scan_count_is_independent_of_extract_count(spark, warehouse):
    def count_source_scans(num_extracts):
        scan_count = spark.sparkContext.accumulator(0)

        def record_scan(batches):
            scan_count.add(1)
            yield from batches

        df = spark.range(num_extracts, numPartitions=1).mapInArrow(
            record_scan, "id long"
        )
        table = f"t{num_extracts}"
        warehouse.create_table(table, df.schema)
        for load in stage_extracts(df, warehouse, table, "id"):
            load.commit()
        assert ids(warehouse.read(table)) == list(range(num_extracts))
        return scan_count.value

    assert count_source_scans(6) == count_source_scans(2)


def test_backfill_does_not_copy_partitioned_source(spark, warehouse, monkeypatch):
    monkeypatch.delattr("longshore.loading.backfill.work_folder")
    warehouse.create_table("t", spark.range(0).schema)
    for load in stage_extracts(spark.range(3), warehouse, "t", "id", partitioned=True):
        load.commit()
    assert ids(warehouse.read("t")) == [0, 1, 2]


def test_upsert_applies_latest_change_per_key_idempotently(spark, warehouse):
    target_df = make_df(
        spark, "id int, name string, owner int", (1, "a", 7), (2, "b", 8)
    )
    changes_df = make_df(
        spark,
        "name string, id int, at int",
        *[
            ("old", 1, None),
            (None, 1, 5),
            ("new", 3, 1),
            ("new", 3, 1),
            ("keyless", None, 9),
        ],
    )
    bulk_append(target_df, warehouse, "t")
    for _ in range(2):
        warehouse.commit(
            *maintenance.stage_upsert(changes_df, warehouse, "t", "id", "at", "feed-1")
        )
    assert collect_sorted_rows(warehouse.read("t")) == [
        (1, None, 7),
        (2, "b", 8),
        (3, "new", None),
    ]
    assert collect_sorted_rows(read_rejects(warehouse, "t")) == [
        ("keyless", None, 9, "null_key")
    ]


def test_append_only_table_rejects_upsert(spark, warehouse):
    warehouse.create_table("t", spark.range(0).schema, Layout(append_only=True))
    with pytest.raises(LoadError, match="append-only"):
        maintenance.stage_upsert(spark.range(1), warehouse, "t", "id", "id")


def test_repeated_deduplication_removes_no_further_rows(spark, warehouse):
    df = make_df(
        spark, "v string, load int", ("a", 2), ("a", 1), ("A", 3), (None, 1), (None, 1)
    )
    bulk_append(df, warehouse, "t")
    maintenance.deduplicate_table(warehouse, "t", ["v"], "load")
    assert collect_sorted_rows(warehouse.read("t")) == [
        (None, 1, 1),
        ("A", 3, 0),
        ("a", 1, 1),
    ]
    maintenance.deduplicate_table(warehouse, "t", ["v"], "load")
    assert collect_sorted_rows(warehouse.read("t")) == [
        (None, 1, 0),
        ("A", 3, 0),
        ("a", 1, 0),
    ]


def test_repeated_placement_repair_moves_no_further_rows(spark, warehouse):
    df = make_df(spark, "k string, segment_id int", ("a", 2), ("a", -1), (None, 99))
    warehouse.create_table("t", df.drop("segment_id").schema, Layout("k", segments=6))
    warehouse.append(df, "t", routed=True)
    maintenance.repair_placement(warehouse, "t")
    assert collect_sorted_rows(warehouse.read_placed("t")) == [
        (None, 99, 0),
        ("a", None, 2),
        ("a", -1, 2),
    ]
    maintenance.repair_placement(warehouse, "t")
    assert collect_sorted_rows(warehouse.read_placed("t")) == [
        (None, None, 0),
        ("a", None, 2),
        ("a", None, 2),
    ]

"""Test streaming ingestion across batches, failures and restarts.

All malformed messages are synthetic.
"""

import itertools
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshore import Layout, Range, Schedule
from longshore.loading.quarantine import read_rejects
from longshore.operators.offsets import audit_commits, compute_consumer_lag
from longshore.records import POSITION
from longshore.sources import topics
from longshore.sources.copy_files import read_segment_files, stream_lines
from longshore.sources.replay import Replay
from longshore.streaming import json_ingest, record_ingest
from longshore.streaming.archive import archive_deduplicated
from longshore.streaming.batches import run_batches
from longshore.streaming.latest import ingest_latest
from longshore.streaming.positions import OFFSET_COMMITS
from longshore.streaming.segment_export import export_segment_batches
from tests.building import make_df
from tests.comparison import collect_sorted_rows

ID_SCHEMA = StructType().add("id", "long")


class FolderSource:
    """A file-based streaming source with a schedule that processes all available records."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._offsets = itertools.count()
        (folder / "inbox").mkdir()
        self.stream = topics.folder_stream(spark, str(folder / "inbox"))
        self.schedule = Schedule(str(folder / "checkpoint"), drain=True)

    def send(self, *values, topic="t", key=None, offsets=None, hour=0):
        rows = [
            (
                topic,
                0,
                offset,
                datetime(2025, 6, 1, hour) + timedelta(offset),
                key,
                value,
            )
            for value, offset in zip(values, offsets or self._offsets)
        ]
        self._write(rows)

    def send_at(self, positions):
        self._write(
            [
                (*position, datetime(2025, 6, 1), None, '{"id":1}')
                for position in positions
            ]
        )

    def _write(self, rows):
        records_df = make_df(self._spark, topics.RECORD_SCHEMA, *rows)
        records_df.coalesce(1).write.mode("append").parquet(str(self._folder / "inbox"))

    def forget_last_position(self):
        """Delete the latest checkpoint commit to simulate a crash just after the sink commit."""
        commits_dir = self._folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return FolderSource(spark, tmp_path)


def test_failed_or_replayed_batch_does_not_duplicate_rows_or_rejects(
    feed, warehouse, monkeypatch
):
    ingest = partial(
        json_ingest.ingest_json,
        feed.stream,
        "t, u",
        ID_SCHEMA,
        warehouse,
        "t",
        feed.schedule,
    )
    feed.send('{"id":1}', "oops")
    feed.send('{"id":9}', topic="T")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.ledger, "record", lambda *_: 1 / 0)
        ingest()
    assert warehouse.read("t").isEmpty()
    ingest()
    feed.forget_last_position()
    feed.send('{"id":2}', topic="u")
    ingest()
    feed.send("not subscribed", topic="other")
    ingest()

    assert collect_sorted_rows(warehouse.read("t")) == [(1,), (2,)]
    rejects_df = read_rejects(warehouse, "t")
    assert collect_sorted_rows(rejects_df.select("msg_offset", "reason")) == [
        (1, "malformed")
    ]
    batches_df = (
        warehouse.ledger.history()
        .select("notes.batch_no", "notes.record_count")
        .distinct()
    )
    assert collect_sorted_rows(batches_df) == [("0", "2"), ("1", "1")]
    assert warehouse.staging_tables() == []


def test_query_runs_at_trigger_interval_until_stopped(feed, warehouse):
    schedule = Schedule(
        feed.schedule.checkpoint, timedelta(milliseconds=100), cache=True
    )
    query = record_ingest.ingest_rows(feed.stream, warehouse, "t", schedule)
    try:
        for expected_count in (1, 2):
            feed.send("x")
            query.processAllAvailable()
            assert query.isActive and warehouse.read("t").count() == expected_count
    finally:
        query.stop()


def test_batches_from_new_checkpoint_are_not_treated_as_replays(
    feed, warehouse, tmp_path
):
    feed.send("x")
    for checkpoint_name in ("first", "second"):
        schedule = Schedule(str(tmp_path / checkpoint_name), drain=True)
        record_ingest.ingest_rows(feed.stream, warehouse, "t", schedule)
    assert warehouse.read("t").count() == 2


def test_all_topics_in_batch_share_one_commit(feed, warehouse):
    feed.send('{"id":1}', topic="b")
    feed.send('{"id":2}', "oops", topic="a")
    json_ingest.ingest_per_topic(
        feed.stream, {"a": ID_SCHEMA, "b": ID_SCHEMA}, warehouse, feed.schedule
    )
    history = (
        warehouse.ledger.history()
        .select("commit_no", "table_name", "rows_loaded")
        .collect()
    )
    assert history == [
        (1, "public.a", 1),
        (1, "public.a_rejects", 1),
        (1, "public.b", 1),
    ]


def test_skewed_range_partition_is_written_by_multiple_tasks(
    spark, warehouse, tmp_path, setting
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(40_000)
    df.write.parquet(str(tmp_path / "inbox"))
    warehouse.create_table(
        "t", df.schema, Layout(partition_by="id", ranges=[Range("low", 0, 9)])
    )
    run_batches(
        topics.folder_stream(spark, str(tmp_path / "inbox"), df.schema).repartition(8),
        lambda batch: warehouse.load(batch.rows, "t"),
        Schedule(str(tmp_path / "checkpoint"), drain=True),
    )
    file_counts = Counter(
        path.parent.name for path in (tmp_path / "warehouse").rglob("part-*.parquet")
    )
    assert (
        file_counts["partition_name=low"] == 1
        and file_counts["partition_name=default"] > 1
    )


def test_late_rows_are_partitioned_by_event_date(feed, warehouse):
    date_ranges = [Range("gap_day", date(2025, 3, 9), date(2025, 3, 10))]
    invalid_timestamps = [
        "2025-03-09T24:00:00Z",
        "2025-03-09T02:30:60Z",
        "2025-03-09 02:30:00Z",
    ]
    for timestamps in (
        ["2025-03-09T02:30:00Z", *invalid_timestamps],
        ["2025-03-09T00:00:00Z"],
    ):
        feed.send(*(f'{{"ts":"{timestamp}"}}' for timestamp in timestamps))
        json_ingest.ingest_by_event_time(
            feed.stream, "t", "ts", date_ranges, warehouse, "t", feed.schedule
        )
    assert collect_sorted_rows(
        warehouse.read_placed("t").select("partition_name", "event_time")
    ) == [
        *[("default", None)] * 3,
        ("gap_day", datetime(2025, 3, 9)),
        ("gap_day", datetime(2025, 3, 9, 2, 30)),
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_ingestion_resumes_from_committed_offsets(
    spark, feed, warehouse, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    schema = "group_name string, topic string, partition_no int, until_offset long"
    commits_df = make_df(
        spark, schema, ("us", "t", 0, 2), ("us", "t", 0, 1), ("them", "u", 0, 9)
    )
    feed.send("a", "b", "c")
    feed.send("d", topic="u")
    record_ingest.ingest_from_offsets(
        feed.stream, "t,u", commits_df, "us", warehouse, "t", feed.schedule
    )
    assert collect_sorted_rows(warehouse.read("t").select("msg_value")) == [
        ("c",),
        ("d",),
    ]


def test_committed_offsets_support_auditing_and_resuming_with_new_checkpoint(
    spark, feed, warehouse, tmp_path, monkeypatch
):
    def ingest(schedule):
        json_ingest.ingest_json(
            feed.stream, "t", ID_SCHEMA, warehouse, "t", schedule, group_name="us"
        )

    feed.send('{"id":1}', "oops", offsets=[3, 4])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.ledger, "record", lambda *_: 1 / 0)
        ingest(feed.schedule)
    ingest(feed.schedule)
    feed.forget_last_position()
    ingest(feed.schedule)
    feed.send('{"id":2}', offsets=[9])
    ingest(Schedule(str(tmp_path / "another"), drain=True))

    commits_df = warehouse.read(OFFSET_COMMITS)
    assert collect_sorted_rows(commits_df.drop("committed_at")) == [
        ("us", "t", 0, 3, 5),
        ("us", "t", 0, 5, 10),
    ]
    assert collect_sorted_rows(warehouse.read("t")) == [("t", 0, 3, 1), ("t", 0, 9, 2)]
    lag_df = compute_consumer_lag(
        spark.read.parquet(str(tmp_path / "inbox")), commits_df
    )
    assert lag_df.first().pending_records == 0 and audit_commits(commits_df).isEmpty()


def test_offset_filter_is_compact_and_pushed_down_to_file_scan(spark, feed, tmp_path):
    partitions = list(itertools.product(("t", "it's"), range(150)))
    start_offsets = {(topic, n): 1 + n % 4 for topic, n in partitions if n % 7}
    positions = [
        (*partition, offset) for partition in partitions for offset in range(4)
    ]
    feed.send_at(positions)
    records_df = spark.read.parquet(str(tmp_path / "inbox"))
    filtered_df = topics.filter_from_offsets(records_df, start_offsets)

    expected = [
        position
        for position in positions
        if position[2] >= start_offsets.get(position[:2], 0)
    ]
    assert Counter(filtered_df.select(POSITION).collect()) == Counter(expected)
    assert filtered_df.schema == records_df.schema
    scan = filtered_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert (
        0 < scan.dataFilters().toString().count("msg_offset") < len(start_offsets) / 10
    )


def test_ingestion_resumes_across_thousands_of_partitions(feed, warehouse, tmp_path):
    positions = []
    for batch_no, partition_ids in enumerate((range(0, 6000, 2), range(6000))):
        batch_positions = [("t", n, (n << 32) + batch_no) for n in partition_ids]
        feed.send_at(batch_positions)
        positions += batch_positions
        schedule = Schedule(str(tmp_path / f"loader-{batch_no}"), drain=True)
        json_ingest.ingest_json(
            feed.stream, "t", ID_SCHEMA, warehouse, "t", schedule, group_name="us"
        )
    assert Counter(warehouse.read("t").select(POSITION).collect()) == Counter(positions)
    offset_ranges_df = warehouse.read(OFFSET_COMMITS).drop("group_name", "committed_at")
    assert Counter(offset_ranges_df.collect()) == Counter(
        (*pos, pos[2] + 1) for pos in positions
    )


def test_redelivery_with_new_timestamp_is_counted_but_stored_once(feed, warehouse):
    for hour, offsets in enumerate(([1, 2], [1, 2, 3])):
        feed.send(*["same"] * len(offsets), offsets=offsets, hour=hour)
        archive_deduplicated(feed.stream, warehouse, "t", feed.schedule)
    history_df = warehouse.ledger.history().select("notes.record_count", "rows_loaded")
    assert collect_sorted_rows(history_df) == [("2", 2), ("3", 1)]


def test_archive_deduplicates_out_of_order_offsets(feed, warehouse):
    for offsets in ([5, 5, 9], [20], [1, 5, 7]):
        feed.send(*["same"] * len(offsets), offsets=offsets)
        archive_deduplicated(feed.stream, warehouse, "t", feed.schedule)
    assert collect_sorted_rows(warehouse.read("t").select("msg_offset")) == [
        (1,),
        (5,),
        (7,),
        (9,),
        (20,),
    ]


def test_archive_deduplicates_across_many_days(feed, warehouse):
    all_offsets = [n * n for n in range(100)]
    for offsets in (all_offsets[::2], all_offsets):
        feed.send(*["same"] * len(offsets), offsets=offsets)
        archive_deduplicated(feed.stream, warehouse, "t", feed.schedule)
    assert collect_sorted_rows(warehouse.read("t").select("msg_offset")) == [
        (n,) for n in all_offsets
    ]


def test_archive_deduplicates_across_thousands_of_partitions(feed, warehouse):
    partitions = list(itertools.product("tu", range(1501)))
    for deltas in ([0, 2], [0, 1, 2]):
        positions = [
            (topic, n, (n << 32) + delta) for topic, n in partitions for delta in deltas
        ]
        feed.send_at(positions)
        archive_deduplicated(feed.stream, warehouse, "t", feed.schedule)
    assert Counter(warehouse.read("t").select(POSITION).collect()) == Counter(positions)


def test_stale_record_does_not_revert_upsert_or_delete(feed, warehouse):
    events = [
        ("a", "first", 3, {"a": "first"}),
        ("", "new", 8, {"": "new", "a": "first"}),
        ("a", None, 9, {"": "new"}),
        (None, "x", 7, {"": "new"}),
        ("a", "old", 1, {"": "new"}),
        ("", "old", 2, {"": "new"}),
    ]
    load_tokens = []
    for key, value, offset, expected in events:
        feed.send(value, key=key, offsets=[offset])
        ingest_latest(feed.stream, "t", warehouse, "t", feed.schedule)
        assert collect_sorted_rows(
            warehouse.read("t").select("msg_key", "msg_value")
        ) == list(expected.items())
        load_tokens.append({load.token for load in warehouse.live_loads("t")})
    feed.forget_last_position()
    ingest_latest(feed.stream, "t", warehouse, "t", feed.schedule)
    assert warehouse.ledger.commit_count() == 5
    # A segment's files are not rewritten if the batch contains none of its keys.
    assert (
        load_tokens[0]
        < load_tokens[1]
        > load_tokens[2]
        == load_tokens[4]
        != load_tokens[5]
    )


def test_replayed_batch_does_not_create_duplicate_export_directory(
    spark, feed, tmp_path
):
    output_dir = tmp_path / "out"
    file_pattern = "s<SEGID>.txt"
    keys_df = feed.stream.select("msg_key")
    for key in ("a", "42"):
        feed.send("x", key=key)
        export_segment_batches(
            keys_df, "msg_key", 6, str(output_dir), file_pattern, feed.schedule
        )
        feed.forget_last_position()
    assert collect_sorted_rows(
        read_segment_files(spark, str(output_dir), file_pattern)
    ) == [(1, "42"), (2, "a")]
    assert len(list(output_dir.glob("batch-*"))) == 2


def test_copy_files_are_loaded_incrementally(spark, warehouse, tmp_path):
    input_dir = tmp_path / "drops"
    schedule = Schedule(str(tmp_path / "checkpoint"), drain=True)
    input_dir.mkdir()
    for name, text in {"a.txt": "1\n1\nx\n", "b.txt": "NULL\n"}.items():
        (input_dir / name).write_text(text)
        lines_df = stream_lines(spark, str(input_dir))
        record_ingest.ingest_copy_lines(lines_df, ID_SCHEMA, warehouse, "t", schedule)
    assert collect_sorted_rows(warehouse.read("t")) == [
        ("a.txt", 1),
        ("a.txt", 1),
        ("b.txt", None),
    ]
    assert collect_sorted_rows(read_rejects(warehouse, "t")) == [
        ("a.txt", "x", "bad_id")
    ]


@pytest.mark.parametrize("rows", [3, 4, 100])
def test_replay_emits_all_rows_in_order_in_three_batches(spark, tmp_path, rows):
    batches = []
    schedule = Schedule(str(tmp_path), drain=True)
    with Replay(spark.range(0, rows, 1, 2)) as replay:
        for _ in replay:
            run_batches(
                replay.stream,
                lambda batch: batches.append(collect_sorted_rows(batch.rows)),
                schedule,
            )
    assert len(batches) == 3 and sum(batches, []) == [(n,) for n in range(rows)]


def test_replay_batch_written_by_one_task_is_read_by_multiple_tasks(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2m")
    df = spark.range(0, 120_000, 1, 1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("x")
    )
    row_counts = []

    def count_rows_per_partition(batch):
        row_counts.extend(
            n for _, n in batch.rows.groupBy(F.spark_partition_id()).count().collect()
        )

    with Replay(df, deliveries=1) as replay:
        for _ in replay:
            run_batches(
                replay.stream,
                count_rows_per_partition,
                Schedule(str(tmp_path), drain=True),
            )
    assert sum(row_counts) == 120_000 and max(row_counts) < 80_000


def test_kafka_options_and_columns(spark):
    assert topics.kafka_options("b:9092", "x, y", {"maxOffsetsPerTrigger": "5"}) == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "x,y",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    resume_options = topics.kafka_options(
        "b:9092", "x", start={("x", 2): 7, ("x", 0): 5, ("z", 0): 1}
    )
    assert resume_options["startingOffsets"] == '{"x": {"0": 5, "1": -2, "2": 7}}'
    assert int(resume_options["maxOffsetsPerTrigger"]) == topics.BATCH_RECORDS
    schema = """
        key binary, value binary, topic string, partition int, offset long, timestamp timestamp
    """
    record = (None, "é".encode(), "x", 1, 2, datetime(2025, 6, 1, tzinfo=UTC))
    kafka_df = make_df(spark, schema, record)
    records_df = topics.from_kafka_columns(kafka_df)
    assert (
        records_df.schema.simpleString()
        == StructType.fromDDL(topics.RECORD_SCHEMA).simpleString()
    )
    assert records_df.collect() == [("x", 1, 2, datetime(2025, 6, 1), None, "é")]

"""Compare offset audits with brute-force results on random commits spanning many blocks."""

import itertools
import random
from datetime import datetime, timedelta

import pytest

from longshore.operators import offsets, skew
from longshore.records import RECORD_SCHEMA
from tests.building import make_df
from tests.comparison import collect_sorted_rows

COMMIT_SCHEMA = """
    group_name string, topic string, partition_no int, from_offset long, until_offset long, at int
"""
START = datetime(2025, 3, 9, 2)


def random_commits():
    rng = random.Random(5)
    commits = [
        (group, "t", partition, start, start + rng.randint(-1, 9), rng.randint(0, 1))
        for group, partition in [("a", 0), ("a", 1), ("b", 0), ("b", 7)]
        for start in rng.choices(range(-10, 90), k=18)
    ]
    return commits + commits[:5]


def random_records():
    rng = random.Random(6)
    return [
        (
            "t",
            partition,
            offset,
            START + timedelta(minutes=offset * 37 % 101),
            None,
            str(offset),
        )
        for partition in range(3)
        for offset in rng.choices(range(-20, 120), k=130)
    ]


COMMITS = random_commits()
RECORDS = random_records()


@pytest.fixture(autouse=True)
def blocks_of_eight(monkeypatch):
    monkeypatch.setattr(skew, "BLOCK_BITS", 3)


@pytest.fixture
def commits(spark):
    return make_df(spark, COMMIT_SCHEMA, *COMMITS)


@pytest.fixture
def records(spark):
    return make_df(spark, RECORD_SCHEMA, *RECORDS)


def spans(group, partition):
    return [range(c[3], c[4]) for c in set(COMMITS) if c[:3] == (group, "t", partition)]


def test_commit_audit_detects_gaps_and_replays(commits):
    expected = []
    for group, topic, partition in sorted({commit[:3] for commit in COMMITS}):
        committed = sorted(itertools.chain(*spans(group, partition)))
        offset_range = range(committed[0], committed[-1] + 1)
        for commit_count, run in itertools.groupby(
            offset_range, lambda offset: min(committed.count(offset), 2)
        ):
            run = list(run)
            if commit_count != 1:
                kind = "replay" if commit_count else "gap"
                expected.append((group, topic, partition, run[0], run[-1] + 1, kind))
    assert collect_sorted_rows(offsets.audit_commits(commits)) == expected


def test_skipped_records_match_brute_force(records, commits):
    def is_skipped(partition, offset):
        committed = [span for span in spans("a", partition) if span]
        return any(span.start > offset for span in committed) and all(
            offset not in span for span in committed
        )

    expected = sorted({record for record in RECORDS if is_skipped(*record[1:3])})
    assert (
        expected
        and collect_sorted_rows(offsets.find_skipped_records(records, commits, "a"))
        == expected
    )


def test_consumer_lag_matches_brute_force(records, commits):
    expected = []
    for group, partition in itertools.product("ab", range(3)):
        resume_offset = max(
            (span.stop for span in spans(group, partition)), default=None
        )
        timestamps = {
            record[2]: record[3] for record in RECORDS if record[1] == partition
        }
        pending = [
            ts
            for offset, ts in timestamps.items()
            if resume_offset is None or offset >= resume_offset
        ]
        lag_stats = len(pending), min(pending, default=None)
        expected.append(
            (group, "t", partition, resume_offset, max(timestamps) + 1, *lag_stats)
        )
    assert (
        collect_sorted_rows(offsets.compute_consumer_lag(records, commits)) == expected
    )


def test_batches_align_to_wall_clock_during_dst_gap(spark):
    timestamps = [START + timedelta(seconds=29 * n) for n in range(4)]
    rows = [
        ("t", n % 2, n, ts, None, "é" * n or None) for n, ts in enumerate(timestamps)
    ]
    sizes_df = offsets.batch_sizes(
        make_df(spark, RECORD_SCHEMA, *rows), timedelta(minutes=1)
    )
    assert collect_sorted_rows(sizes_df) == [
        (START, 3, 6, 2, 2),
        (START + timedelta(minutes=1), 1, 6, 1, 1),
    ]

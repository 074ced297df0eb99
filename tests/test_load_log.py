"""Tests for load totals, stragglers, peak connections and the load time model, with edge cases."""

import math
import random
from datetime import datetime, timedelta

from longshore.operators import load_log
from longshore.operators.load_time import LoadTimeModel, select_training_attempts
from tests.building import make_df
from tests.comparison import collect_sorted_rows

START = datetime(2025, 3, 8)
DEFAULT_ATTEMPT = {
    "load_id long": 1,
    "partition_no int": 0,
    "attempt_no int": 1,
    "target_table string": "public.t",
    "route string": "copy",
    "worker string": None,
    "started_at timestamp_ntz": START,
    "input_bytes long": 1000,
    "rows_sent long": 10,
    "rows_loaded long": 10,
    "task_seconds double": 1.0,
    "timed_out boolean": False,
}


def make_load_log(spark, *attempts):
    rows = (
        tuple(a.get(c.split()[0], default) for c, default in DEFAULT_ATTEMPT.items())
        for a in attempts
    )
    return make_df(spark, ", ".join(DEFAULT_ATTEMPT), *rows)


def test_totals_count_only_latest_attempt_per_partition(spark):
    zero_metrics = {"rows_sent": 0, "rows_loaded": 0, "task_seconds": 0.0}
    log_df = make_load_log(
        spark,
        *({**zero_metrics, "timed_out": True}, {"attempt_no": 2}, {"partition_no": 1})
        * 2,
        {"load_id": 2, "rows_loaded": 9},
        {"load_id": 2, "partition_no": 1, "rows_loaded": 11},
        {"load_id": 3, **zero_metrics},
        {"load_id": 4, **zero_metrics, "timed_out": True},
    )
    assert collect_sorted_rows(load_log.aggregate_load_totals(log_df)) == [
        (1, 2, 1, 20, 20, 2.0, "complete"),
        (2, 2, 0, 20, 20, 2.0, "mismatch"),
        (3, 1, 0, 0, 0, 0.0, "empty"),
        (4, 1, 0, 0, 0, 0.0, "timed_out"),
    ]


def test_straggler_detection_uses_median_of_valid_durations(spark):
    durations = [1.0, 1.0, 1.0, 3.0, 7.0, 8.0, math.nan, math.inf, 0.0]
    attempts = [{"partition_no": n, "task_seconds": s} for n, s in enumerate(durations)]
    attempts[5]["rows_sent"] = 21
    small_load_attempts = [
        {**attempt, "load_id": 2} for attempt in (*attempts[:2], attempts[5])
    ]
    stragglers_df = load_log.find_stragglers(
        make_load_log(spark, *attempts, *attempts[4:], *small_load_attempts)
    )
    assert collect_sorted_rows(stragglers_df) == [
        (1, 4, 1, None, 3.5, "slow"),
        (1, 5, 1, None, 4.0, "skew"),
    ]


def test_daily_peak_connections_match_brute_force(spark):
    rng = random.Random(2)
    durations = [0.0, 0.2, 1800.0, 5400.5, 86_400.0, 86_400.1, math.nan, math.inf, -1.0]
    attempts = [
        {
            "load_id": n,
            "started_at": START + timedelta(minutes=30 * rng.randrange(200)),
            "task_seconds": rng.choice(durations),
            "timed_out": rng.random() < 0.2,
        }
        for n in range(400)
    ]
    intervals = [
        (
            a["started_at"],
            timedelta(0, 3600 if a["timed_out"] else math.ceil(a["task_seconds"])),
        )
        for a in attempts
        if a["timed_out"] or 0 < a["task_seconds"] <= 86_400
    ]
    expected = []
    for day in sorted({start.date() for start, _ in intervals}):
        starts = sorted(start for start, _ in intervals if start.date() == day)
        concurrency = [
            sum(start <= ts < start + duration for start, duration in intervals)
            for ts in starts
        ]
        expected.append(
            (
                day,
                len(starts),
                max(concurrency),
                starts[concurrency.index(max(concurrency))],
            )
        )
    log_df = make_load_log(spark, *attempts, *attempts[:50])
    assert (
        collect_sorted_rows(load_log.daily_peak_connections(log_df, timedelta(hours=1)))
        == expected
    )


def test_model_learns_throughput_per_route_and_handles_unseen_values(spark):
    def make_attempt(load_id, route, input_bytes):
        seconds = 0.5 + input_bytes / {"copy": 5e6, "external": 4e7}.get(route, 1e7)
        return {
            "load_id": load_id,
            "route": route,
            "input_bytes": input_bytes,
            "task_seconds": seconds,
        }

    rng = random.Random(4)
    history = [
        make_attempt(n, rng.choice(["copy", "external"]), int(2 ** rng.uniform(10, 32)))
        for n in range(600)
    ]
    model = LoadTimeModel.fit(
        select_training_attempts(make_load_log(spark, *history[:500]))
    )
    errors = model.errors(
        model.predict(select_training_attempts(make_load_log(spark, *history[500:])))
    ).first()
    assert errors.attempts == 100 and errors.model_error < 0.1 * errors.median_error

    unseen_attempt = {
        **make_attempt(0, "pigeon", 2**62),
        "worker": "new",
        "target_table": "other",
    }
    assert (
        0
        < model.predict(make_load_log(spark, unseen_attempt)).first().predicted_seconds
        < math.inf
    )


def test_model_predicts_with_empty_or_single_row_training_set(spark):
    log_df = make_load_log(spark, {"task_seconds": 4.0, "worker": ""})
    assert (
        LoadTimeModel.fit(log_df.limit(0)).predict(log_df).first().predicted_seconds
        == 1.0
    )
    assert math.isclose(
        LoadTimeModel.fit(log_df).predict(log_df).first().predicted_seconds, 4.0
    )

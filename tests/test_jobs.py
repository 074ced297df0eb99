"""Compare each job with its reference SQL, or check its invariants if it has no reference SQL."""

import importlib
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from longshore.plans import advice, load_log, streams, tables
from longshore.plans.common_sql import MESSAGES, json_kind, segment
from longshore.plans.registry import discover_jobs
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql
from tests.odd_tables import with_edge_case_rows


def jobs_with_sql():
    """Yield each job with its reference query, the uppercase constant in its ``_sql`` module."""
    for name, job in discover_jobs().items():
        if sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        ):
            yield pytest.param(job, sql, id=name)


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


@pytest.fixture(scope="module")
def odd_data_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(
            with_edge_case_rows(path.stem, pq.read_table(path)), output_dir / path.name
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_data_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected SQL comparisons concurrently and yield their futures.

    On small tables jobs mostly wait for the JVM, so running them concurrently cuts the runtime by
    two thirds and also checks that they share no state.
    """

    def compare(job, sql, input_dir):
        assert_matches_sql(job(spark, input_dir), sql, input_dir)

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {}
        for item in request.session.items:
            if item.function is test_job_equals_its_sql:
                job, sql, inputs = map(
                    item.callspec.params.get, ("job", "sql", "inputs")
                )
                input_dir = request.getfixturevalue(inputs)
                futures[job, sql, inputs] = pool.submit(compare, job, sql, input_dir)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "sql"), list(jobs_with_sql()))
@pytest.mark.parametrize("inputs", ["data_dir", "odd_data_dir", "empty_data_dir"])
def test_job_equals_its_sql(comparisons, job, sql, inputs):
    comparisons[job, sql, inputs].result()


def test_hash_distribution_colocates_keys_and_balances_buckets(spark, larger_data_dir):
    bucketed_df = tables.hash_distributed_table(spark, larger_data_dir)
    source_sql = "SELECT posting_id, account_id, branch FROM postings"
    assert_matches_sql(bucketed_df.drop("bucket_no"), source_sql, larger_data_dir)
    keys_df = bucketed_df.groupBy("account_id", "branch").agg(
        F.collect_set("bucket_no").alias("buckets")
    )
    keys_per_bucket = {
        tuple(buckets): count
        for buckets, count in keys_df.groupBy("buckets").count().collect()
    }
    assert sorted(keys_per_bucket) == [(bucket,) for bucket in range(24)]
    assert max(keys_per_bucket.values()) <= 2 * sum(keys_per_bucket.values()) / 24


def test_cardinality_estimates_are_within_five_percent(spark, larger_data_dir):
    estimates = advice.approx_key_cardinality(spark, larger_data_dir).collect()
    assert len(estimates) == 5
    for candidate, keyed_rows, null_rows, estimate in estimates:
        key_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in candidate.split(",")
        )
        exact_sql = f"""
            SELECT count_if({key_not_null}), count_if(NOT ({key_not_null})),
                   count(DISTINCT ({candidate})) FILTER ({key_not_null})
            FROM postings
        """
        [(*row_counts, distinct_count)] = fetch_sql_rows(exact_sql, larger_data_dir)
        assert [keyed_rows, null_rows] == row_counts
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)


def test_range_bounds_are_existing_values_within_rank_tolerance(spark, larger_data_dir):
    sql = "SELECT posted_at FROM postings WHERE posted_at IS NOT NULL ORDER BY 1"
    timestamps = [posted_at for (posted_at,) in fetch_sql_rows(sql, larger_data_dir)]
    bounds = sorted(advice.approx_range_bounds(spark, larger_data_dir).collect())
    assert [bound.bound_no for bound in bounds] == list(range(1, 16))
    for bound_no, bound_at, rows_below in bounds:
        target_rank = bound_no * len(timestamps) / 16
        tolerance = 0.005 * len(timestamps) + 1
        assert rows_below == timestamps.index(bound_at) <= target_rank + tolerance
        assert rows_below + timestamps.count(bound_at) >= target_rank - tolerance


def test_finds_all_hot_keys_with_counts_within_tolerance(spark, larger_data_dir):
    sql = f"""
        SELECT msg_key, count(*), {segment("msg_key", 60)} FROM topic_records
        WHERE msg_key IS NOT NULL GROUP BY 1, 3
    """
    exact_stats = {key: stats for key, *stats in fetch_sql_rows(sql, larger_data_dir)}
    total_rows = sum(count for count, _ in exact_stats.values())
    hot_keys = {
        key: stats
        for key, *stats in advice.approx_hot_keys(spark, larger_data_dir).collect()
    }
    assert {
        key for key, (count, _) in exact_stats.items() if count >= 0.01 * total_rows
    } <= hot_keys.keys()
    for key, (estimate, segment_id) in hot_keys.items():
        count, expected_segment = exact_stats[key]
        assert (
            count >= 0.005 * total_rows >= abs(estimate - count)
            and segment_id == expected_segment
        )


def test_load_time_model_beats_median_baseline_on_holdout_set(spark, larger_data_dir):
    sql = """
        SELECT median(task_seconds) FILTER (started_at < '2025-05-15'),
               count(*) FILTER (started_at >= '2025-05-15')
        FROM (SELECT DISTINCT * FROM load_attempts)
        WHERE NOT timed_out AND input_bytes > 0 AND task_seconds > 0 AND isfinite(task_seconds)
    """
    [(median, holdout_count)] = fetch_sql_rows(sql, larger_data_dir)
    predictions = load_log.load_time_model(spark, larger_data_dir).collect()
    model_error = sum(
        abs(math.log(row.predicted_seconds / row.task_seconds)) for row in predictions
    )
    baseline_error = sum(
        abs(math.log(median / row.task_seconds)) for row in predictions
    )
    assert len(predictions) == holdout_count and model_error <= 0.25 * baseline_error


@pytest.mark.parametrize("inputs", ["data_dir", "odd_data_dir"])
def test_stream_schema_inference_loads_all_fields_and_values(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    sql = f"""
        WITH sent AS (FROM {MESSAGES} WHERE topic IN ('payments', 'refunds') AND doc IS NOT NULL)
        SELECT key, count(nullif(value::VARCHAR, 'null')), (SELECT count(*) FROM sent)
        FROM sent, json_each(doc) GROUP BY key
    """
    fields_df = streams.stream_inferred_table_load(spark, input_dir)
    grouped = fields_df.groupBy(
        "field_name", F.expr("filled_rows + null_rows").alias("all_rows")
    )
    counts_df = grouped.agg(F.sum("filled_rows").alias("values"))
    assert collect_sorted_rows(
        counts_df.select("field_name", "values", "all_rows")
    ) == sorted(fetch_sql_rows(sql, input_dir))


def test_stream_schema_inference_uses_one_numeric_column_per_field(spark, data_dir):
    sql = f"""
        SELECT count(*) FILTER ({json_kind("amount")} IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        FROM {MESSAGES} WHERE topic IN ('payments', 'refunds')
    """
    fields_df = streams.stream_inferred_table_load(spark, data_dir)
    numeric_df = fields_df.filter("field_name = 'amount' AND data_type != 'string'")
    assert collect_sorted_rows(numeric_df.select("filled_rows")) == fetch_sql_rows(
        sql, data_dir
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (tables.hash_distributed_table, 0),
        (advice.approx_key_cardinality, 5),
        (advice.approx_range_bounds, 0),
        (advice.approx_hot_keys, 0),
        (load_log.load_time_model, 0),
        (streams.stream_inferred_table_load, 0),
    ],
)
def test_jobs_without_sql_accept_empty_tables(spark, empty_data_dir, job, rows):
    assert len(job(spark, empty_data_dir).collect()) == rows

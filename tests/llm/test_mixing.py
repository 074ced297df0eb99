"""Tests for Poisson resampling: the count distribution, source proportions and shuffle order."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from longshore.llm.jobs import source_mix
from longshore.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    tempered_weights,
)
from tests.building import get_physical_plan
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_numbered_documents, make_edge_case_documents


@pytest.fixture
def corpus(spark):
    """Create equal-sized documents: 8,000 from source a, 1,500 from b and 500 with a null source."""
    source_expr = "CASE WHEN id < 8000 THEN 'a' WHEN id < 9500 THEN 'b' END AS source"
    return spark.range(10_000).selectExpr("id AS doc_id", "'text' AS text", source_expr)


def reference_quantile(uniform, mean):
    count = 0
    while mean and (uniform := uniform - probability(count, mean)) >= 0:
        count += 1
    return count


def probability(count, mean):
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (u, m)
        for u in (1e-9, 0.2, 0.5, 0.999999)
        for m in (0.0, 1e-9, 0.3, 1.0, 7.5, 2000.0)
    ]
    df = spark.createDataFrame(cases, "uniform double, mean double")
    quantiles_df = df.select("*", poisson_quantile(F.col("uniform"), F.col("mean")))
    assert collect_sorted_rows(quantiles_df) == sorted(
        (u, m, reference_quantile(u, m)) for u, m in cases
    )


@pytest.mark.parametrize("mean", [250.0, 260.0, 30_000.5])
def test_skipping_lower_tail_preserves_quantiles(spark, mean):
    df = spark.range(1, 40).select((F.col("id") / 40).alias("uniform"))
    rows = df.select("*", poisson_quantile(F.col("uniform"), F.lit(mean))).collect()
    assert [count for _, count in rows] == [
        reference_quantile(uniform, mean) for uniform, _ in rows
    ]


def test_large_mean_quantile_avoids_summing_from_zero(spark):
    [count] = spark.range(1).select(poisson_quantile(F.lit(0.9), F.lit(1e9))).first()
    assert count == pytest.approx(NormalDist(1e9, math.sqrt(1e9)).inv_cdf(0.9), abs=2)


def test_poisson_sampling_matches_source_weights(corpus):
    weights = fixed_weights({"a": 2, "b": 3, None: 5, "absent": 90})
    rates = dict(
        compute_sampling_rates(corpus, weights, epochs=2)
        .select("source", "rate")
        .collect()
    )
    assert rates == pytest.approx({"a": 0.5, "b": 4, None: 20})
    mixed_df = mix_sources(corpus, weights, epochs=2)
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"a": 4000, "b": 6000, None: 10_000}, rel=0.05
    )
    copy_histogram = dict(
        mixed_df.filter("source = 'a' AND copy_no = 0")
        .groupBy("n_copies")
        .count()
        .collect()
    )
    for count in (1, 2):
        assert copy_histogram[count] == pytest.approx(
            8000 * probability(count, 0.5), rel=0.12
        )


def test_shuffle_order_is_global_and_depends_only_on_seed(corpus, setting):
    def collect_order(docs_df, seed=0):
        mixed_df = mix_sources(docs_df, tempered_weights(0.5), seed=seed)
        return [
            tuple(row)
            for row in mixed_df.select("shuffle_key", "doc_id", "copy_no").collect()
        ]

    baseline = collect_order(corpus)
    assert baseline == sorted(baseline) and baseline != collect_order(corpus, seed=1)
    assert len({doc_id // 1000 for _, doc_id, _ in baseline[:200]}) == 10
    setting("spark.sql.shuffle.partitions", "3")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_order(corpus.repartition(5)) == baseline


def test_heavily_upsampled_source_is_distributed_across_tasks(corpus, monkeypatch):
    docs_df = corpus.filter("doc_id <= 8000")
    weights = fixed_weights({"a": 1, "b": 1})
    mixed_df = mix_sources(docs_df, weights)
    assert get_physical_plan(mixed_df).count(" Exchange ") == 2
    copies = mixed_df.filter("source = 'b'").collect()
    assert sorted(row.copy_no for row in copies) == list(range(copies[0].n_copies))
    assert len(copies) == pytest.approx(4000, rel=0.05)
    monkeypatch.setattr("longshore.llm.mixing._HIGH_RATE", math.inf)
    assert mixed_df.collect() == mix_sources(docs_df, weights).collect()


def test_partition_count_scales_with_output_size(corpus, monkeypatch):
    monkeypatch.setattr("longshore.llm.mixing._TASK_BYTES", 9_000)
    assert (
        mix_sources(corpus, tempered_weights(1), epochs=2).rdd.getNumPartitions() == 12
    )


def test_empty_weights_yield_no_rows_and_negative_weights_raise(corpus):
    assert mix_sources(corpus, fixed_weights({})).count() == 0
    with pytest.raises(ValueError):
        fixed_weights({"a": -1})


def test_handles_edge_cases_and_empty_input(spark):
    rows = mix_sources(
        make_edge_case_documents(spark), tempered_weights(1), epochs=12
    ).collect()
    assert {row.doc_id for row in rows} == {None, -7, 1, 2, 3, 4, 5, 6}
    duplicate_rows = [row for row in rows if row.doc_id == 1]
    assert len(duplicate_rows) == 2 * duplicate_rows[0].n_copies
    assert {(row.key, row["row"], round(row.rate)) for row in rows} == {
        ("own", "own", 12)
    }
    assert (
        mix_sources(make_numbered_documents(spark, []), tempered_weights(1)).count()
        == 0
    )


def test_job_shuffles_texts_once(spark, data_dir):
    mixed_df = source_mix(spark, data_dir)
    assert get_physical_plan(mixed_df).count(
        " Exchange "
    ) == 1 and "Python" not in get_physical_plan(mixed_df)
    assert 150 < mixed_df.count() < 270

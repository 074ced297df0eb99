"""Test the pipeline from documents to token files with synthetic cases."""

import pytest

import corpus_pipeline
from longshore.frames import materialize
from longshore.llm.jobs import SOURCE_WEIGHTS
from longshore.llm.mixing import mix_sources
from longshore.llm.token_files import read_token_files
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)
from tests.llm.test_tokens import reference_token_ids

BENCHMARK_QUESTION = prose("benchmark", 20)


@pytest.fixture
def tables(spark, tmp_path):
    benchmark_df = make_numbered_documents(spark, [BENCHMARK_QUESTION]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def run_stages(spark, docs, tables_dir):
    return [
        docs := materialize(stage(spark, docs, tables_dir))
        for _, stage in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, tables):
    clean_rows = [(i, prose(i), "en", "ab"[i % 5 == 0]) for i in range(40)] + [
        (40, prose(40, 4000))
    ]
    dirty_rows = [
        (50, "Too short."),
        (51, " | ".join(prose(51).split())),
        (52, f"Home | Shop | Blog\n{prose(52)}"),
        (53, prose(3)),
        (54, prose(40, 4000) + " more"),
        (55, f"{prose(55)} {BENCHMARK_QUESTION.upper()} {prose(56)}"),
    ]
    docs = documents(spark, clean_rows + dirty_rows)
    filtered_df, deduped_df, decontaminated_df, mixed_df, tokens_df = run_stages(
        spark, docs, tables
    )
    assert {
        df.schema for df in (filtered_df, deduped_df, decontaminated_df, mixed_df)
    } == {docs.schema}
    for df, remaining_ids in [(filtered_df, [52, 53, 54, 55]), (deduped_df, [52, 55])]:
        assert [row[0] for row in collect_sorted_rows(df)] == [
            *range(41),
            *remaining_ids,
        ]
    assert collect_sorted_rows(decontaminated_df) == collect_sorted_rows(
        documents(spark, [*clean_rows, (52, prose(52))])
    )

    expected_df = mix_sources(decontaminated_df, SOURCE_WEIGHTS)
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        expected_df.select(docs.columns)
    )
    token_counts = [
        (row.doc_id, row.n_tokens) for row in tokens_df.orderBy("start").collect()
    ]
    assert token_counts == [
        (row.doc_id, len(reference_token_ids(row.text)) + 1)
        for row in expected_df.collect()
    ]


def test_run_writes_token_files_to_configured_directory(spark, data_dir, tmp_path):
    spark.conf.set(corpus_pipeline.TOKENS_DIR_CONF_KEY, str(tmp_path))
    try:
        reported_rows = collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir).drop("ids_crc32")
        )
    finally:
        spark.conf.unset(corpus_pipeline.TOKENS_DIR_CONF_KEY)
    assert len(reported_rows) > 100
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path)).drop("ids"))
        == reported_rows
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, tables, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, tables)
    if name == "token_files":
        assert result.count() == docs.count()
    else:
        assert result.columns == docs.columns
        assert set() < set(result.collect()) <= set(docs.collect())
    assert stage(spark, docs.limit(0), tables).count() == 0

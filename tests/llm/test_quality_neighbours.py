"""Test nearest-neighbour scoring on held-out data and against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from longshore.llm import quality_neighbours
from longshore.llm.jobs import quality_prediction
from longshore.llm.quality_neighbours import fit_neighbour_model, score_by_neighbours
from longshore.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_numbered_documents, make_edge_case_documents, prose


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_held_out_recall_is_high_for_both_classes(spark, larger_data_dir):
    labels = read_table(spark, larger_data_dir, "labels")
    held_out_df = (
        quality_prediction(spark, larger_data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recall = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recall_by_class = dict(held_out_df.groupBy("quality").agg(recall).collect())
    assert recall_by_class[0] > 0.9 and recall_by_class[1] > 0.97


def test_held_out_labels_do_not_affect_predictions(spark, data_dir, tmp_path):
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels = read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = collect_sorted_rows(quality_prediction(spark, data_dir))
    assert collect_sorted_rows(quality_prediction(spark, str(tmp_path))) == expected


def test_blockwise_scores_match_brute_force(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    model = fit_neighbour_model(docs.dropDuplicates(["text"]), labels, max_examples=60)
    assert model.vectors.shape == (60, 48)
    for row in score_by_neighbours(docs, model, neighbours=5).collect():
        latent = quality_neighbours.vectorize_text(row.text.encode()) @ model.projection
        similarities = model.vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-similarities)[:5]
        expected = np.average(model.labels[nearest], weights=similarities[nearest])
        assert row.score == pytest.approx(expected, abs=1e-8)


def test_score_includes_all_tied_neighbours(spark):
    docs = make_numbered_documents(spark, [prose(1)] * 4)
    model = fit_neighbour_model(
        docs, make_labels(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert score_by_neighbours(docs, model, neighbours=1).first().score == 0.25


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    empty_df = make_numbered_documents(spark, [])
    labels = make_labels(
        spark, [(1, 1), (1, 0), (2, 1), (5, 0), (6, None), (None, 1), (99, 1)]
    )
    model = fit_neighbour_model(docs, labels)
    assert model.labels.tolist() == [0.5, 1, 0]
    scores = collect_sorted_rows(
        score_by_neighbours(docs, model, neighbours=1).select("doc_id", "score")
    )
    assert scores[3:9] == [(1, 0.5), (1, 0.5), (2, 0.5), (3, 0.5), (4, 0.5), (5, 0.0)]
    assert score_by_neighbours(empty_df, model).count() == 0
    untrained_scores_df = score_by_neighbours(
        docs, fit_neighbour_model(empty_df, labels)
    )
    assert {row.score for row in untrained_scores_df.collect()} == {0.5}

"""Tests for language identification, using held-out accuracy and synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from longshore.llm import language_id
from longshore.llm.jobs import language_prediction
from longshore.llm.language_id import fit_language_filter, identify_languages
from longshore.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
)


def generate_language_text(language_index, seed, words=200, letters=6):
    """Generate random words from an alphabet unique to the given synthetic language."""
    rng = random.Random(seed)
    alphabet = [chr(0x4E00 + 100 * language_index + i) for i in range(letters)]
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(words))


def test_held_out_accuracy_exceeds_threshold(spark, larger_data_dir):
    docs_df = read_table(spark, larger_data_dir, "documents")
    held_out_df = (
        language_prediction(spark, larger_data_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    accuracy_expr = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    accuracy, count = held_out_df.agg(accuracy_expr, F.count("*")).first()
    assert accuracy > 0.98 and 200 < count < 300


def test_held_out_labels_do_not_leak(spark, data_dir, tmp_path):
    masked_lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs_df = read_table(spark, data_dir, "documents").withColumn("lang", masked_lang)
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_sorted_rows(language_prediction(spark, data_dir))
    assert collect_sorted_rows(language_prediction(spark, str(tmp_path))) == expected


def test_supports_more_than_eight_languages(spark):
    model = fit_language_filter(
        documents(
            spark, [(n, generate_language_text(n, 1), f"l{n}") for n in range(19)]
        )
    )
    predictions_df = identify_languages(
        make_numbered_documents(
            spark, [generate_language_text(n, 2, 5) for n in range(19)]
        ),
        model,
    )
    assert collect_sorted_rows(predictions_df.select("doc_id", "lang_pred")) == [
        (n, f"l{n}") for n in range(19)
    ]


def test_saturated_filter_false_positives_do_not_decide_prediction(spark):
    rows = [
        (0, generate_language_text(0, 1, 2500, letters=60), "crowded"),
        (1, generate_language_text(1, 1, 40), "sparse"),
    ]
    model = fit_language_filter(documents(spark, rows), slot_bits=13)
    assert model.false_positive_rates[0] > 0.9 > 0.01 > model.false_positive_rates[1]
    prediction = identify_languages(
        make_numbered_documents(spark, [generate_language_text(1, 2, 2000)]), model
    ).first()
    assert prediction.lang_pred == "sparse" and prediction.score < 0.9


def test_filter_grows_for_large_alphabet(spark):
    rows = [
        (n, generate_language_text(0, n, 20_000, letters=100), "large")
        for n in range(10)
    ]
    model = fit_language_filter(
        documents(spark, [*rows, (10, generate_language_text(1, 1), "small")])
    )
    assert model.false_positive_rates.max() < 0.01
    predictions_df = identify_languages(
        make_numbered_documents(
            spark,
            [generate_language_text(0, 11, letters=100), generate_language_text(1, 2)],
        ),
        model,
    )
    assert collect_sorted_rows(predictions_df.select("doc_id", "lang_pred")) == [
        (0, "large"),
        (1, "small"),
    ]


def test_saturated_filter_at_size_limit_warns_or_raises(spark, monkeypatch, caplog):
    monkeypatch.setattr(language_id, "LEAST_SLOT_BITS", 10)
    monkeypatch.setattr(language_id, "MOST_FILTER_BYTES", 1 << 13)
    fit_language_filter(
        documents(spark, [(0, generate_language_text(0, 1, 200, letters=60), "tight")])
    )
    assert "the filter of tight claims" in caplog.text
    with pytest.raises(ValueError, match="the filter of crowded claims"):
        fit_language_filter(
            documents(
                spark, [(0, generate_language_text(0, 1, 2500, letters=60), "crowded")]
            )
        )


def test_tie_break_prefers_language_with_more_training_text(spark):
    model = fit_language_filter(
        documents(spark, [(1, "ab", "x"), (2, "ab", "y"), (3, "ab", "y")])
    )
    assert (
        identify_languages(make_numbered_documents(spark, ["AB!"]), model)
        .first()
        .lang_pred
        == "y"
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    empty_df = make_numbered_documents(spark, [])
    model = fit_language_filter(docs_df)
    rows = identify_languages(docs_df, model).collect()
    expected = ["en" if row[1] and row[1].strip() else "und" for row in EDGE_CASE_ROWS]
    assert [row.lang_pred for row in rows] == expected
    assert np.allclose([row.score for row in rows], [lang == "en" for lang in expected])
    predictions_df = identify_languages(
        make_numbered_documents(spark, ["12 ½ ́ 😀", "ж"]), model
    )
    assert collect_sorted_rows(predictions_df.select("lang_pred", "score")) == [
        ("en", 0.0),
        ("und", 0.0),
    ]
    assert identify_languages(empty_df, model).count() == 0
    untrained_predictions_df = identify_languages(
        docs_df, fit_language_filter(empty_df)
    )
    assert {row.lang_pred for row in untrained_predictions_df.collect()} == {"und"}

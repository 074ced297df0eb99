"""Test benchmark overlap detection against a brute-force sliding-window search."""

import random
import re

import pytest

from longshore.llm.jobs import benchmark_contamination
from longshore.llm.jobs_sql import BENCHMARK_CONTAMINATION
from longshore.llm.winnowing import drop_contaminated, find_benchmark_overlap
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlap(text, benchmark, window):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(words_of, benchmark)):
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions |= set(range(i, i + n))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids)


@pytest.mark.parametrize(("window", "gram"), [(10, 7), (10, 1), (6, 9)])
def test_overlap_matches_brute_force(spark, window, gram):
    rng = random.Random(3)

    def make_text(count):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice(" ,_\n") for _ in range(count)
        )

    benchmark = [make_text(count) for count in (0, 7, 8, 9, 10, 11, 14)] + [
        "x",
        "y-y",
        "z " * 12,
    ]
    texts = [make_text(rng.randint(0, 70)) for _ in range(150)] + [
        "x",
        "y",
        "X y y y",
        "z " * 30,
    ]
    overlap_df = find_benchmark_overlap(
        make_numbered_documents(spark, texts),
        items(spark, enumerate(benchmark)),
        window,
        gram,
    )
    rows = overlap_df.collect()
    assert len(rows) == len(texts) and 0 < sum(row.n_hit > 0 for row in rows) < len(
        rows
    )
    for row in rows:
        hit_positions = [position for span in row.spans for position in range(*span)]
        expected = reference_overlap(texts[row.doc_id], benchmark, window)
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
        ) == expected and row.n_hit == len(hit_positions)


def test_windows_do_not_cross_document_boundaries(spark):
    words = prose(1, 10).split()
    docs = make_numbered_documents(
        spark, [" ".join(words[:5]), " ".join(words[5:]), " ".join(words[:9])]
    )
    assert drop_contaminated(docs, items(spark, [(1, prose(1, 10))])).count() == 3


def test_benchmark_contamination_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        benchmark_contamination(spark, data_dir), BENCHMARK_CONTAMINATION, data_dir
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    suffix = " ".join(LONG_TEXT.split()[-12:])
    benchmark_df = items(
        spark, [*[(1, prose(1))] * 2, (None, prose(4)), (2, None), (3, suffix)]
    )
    overlap_df = find_benchmark_overlap(docs, benchmark_df)
    assert overlap_df.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        overlap_df.filter("n_hit > 0").select("doc_id", "n_hit", "item_ids")
    ) == [
        (1, 60, [1]),
        (1, 60, [1]),
        (5, 12, [3]),
        (6, 60, []),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS) - 4,
    )
    assert drop_contaminated(docs, items(spark, [])).count() == len(EDGE_CASE_ROWS)
    assert (
        find_benchmark_overlap(make_numbered_documents(spark, []), benchmark_df).count()
        == 0
    )

"""Tests for line rules, with word statistics checked against a pure-Python reference."""

import random
import re

import pytest

from longshore.llm.jobs import line_quality_report
from longshore.llm.line_rules import LineRules, clean_lines
from longshore.sources.tables import read_table
from tests.building import get_physical_plan
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngram_starts = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(tuple(words[start : start + 8]), []).append(start)
    repeated_positions = {
        start + i
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for i in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    ]


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "é😀 ",
        "#<",
        "\r\n",
        "\x0b",
        "\x1c",
        "a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    for row in clean_lines(
        make_numbered_documents(spark, texts + [row[1] for row in EDGE_CASE_ROWS])
    ).collect():
        assert [row[name] for name in STATISTICS] == reference_statistics(row.text)


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("Home | About us | Shop | Contact", "navigation"),
        ("News > World > Europe", "navigation"),
        ("Read more…", "navigation"),
        ("© 2025 Example. All rights reserved.", "boilerplate"),
        ("This site uses cookies.", "boilerplate"),
        ("buy cheap watches online now", "punctuation"),
        ("WIN!! A!! PRIZE!! NOW!!", "punctuation"),
        ("the$$$ best### deal***.", "punctuation"),
        ("Yes.", None),
        ("It costs $5 & rises by 3% a year.", None),
        ('She said: "It is done." Then a tail without an end', None),
        ("これは文です。", None),
        (prose(1, 40) + " The privacy policy is discussed at length.", None),
    ],
)
def test_returns_first_failing_rule(line, rule):
    words = line.split()
    assert LineRules().failure(line.encode(), len(words), len("".join(words))) == rule


def test_removes_lines_then_applies_loss_threshold(spark):
    body, menu = prose(1, 40), "Home | Shop | Blog"
    texts = [
        f"{menu}\n{body}\n\nAll rights reserved.",
        "\n".join([body, " | ".join(body.split())]),
    ]
    low_loss, high_loss = (
        clean_lines(make_numbered_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert (low_loss.clean_text, low_loss.kept) == (f"{body}\n", True)
    assert (low_loss.n_navigation_lines, low_loss.n_boilerplate_lines) == (1, 1)
    assert (high_loss.clean_text, high_loss.base_failed, high_loss.kept) == (
        body,
        False,
        False,
    )


def test_max_loss_is_inclusive(spark):
    docs_df = make_numbered_documents(spark, ["abc.\nabcd", "abc.\nabcde"])
    cleaned_df = clean_lines(docs_df, max_loss=0.5, min_words=1).orderBy("doc_id")
    assert [row.kept for row in cleaned_df.collect()] == [True, False]


def test_handles_edge_cases_and_empty_input(spark):
    cleaned_df = clean_lines(make_edge_case_documents(spark))
    rows = cleaned_df.collect()
    assert [row.kept for row in rows] == [
        bool(row[1] and row[1].strip()) for row in EDGE_CASE_ROWS
    ]
    assert [row.clean_text for row in rows if row.doc_id == 5] == [LONG_TEXT]
    assert (
        {row["odd.`name"] for row in rows} == {row.results for row in rows} == {"own"}
    )
    assert clean_lines(make_numbered_documents(spark, [])).count() == 0


def test_filter_does_not_evaluate_udf_twice(spark, data_dir):
    plan = get_physical_plan(
        clean_lines(read_table(spark, data_dir, "documents")).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_kept_flag_agrees_with_quality_labels(spark, larger_data_dir):
    labels_df = read_table(spark, larger_data_dir, "labels")
    report_df = line_quality_report(spark, larger_data_dir).filter("NOT base_failed")
    rows = report_df.join(labels_df, "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) > 0.98 * len(rows)

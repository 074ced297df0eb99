"""Test site boilerplate removal against per-host line counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from longshore.llm.jobs import site_boilerplate_removal
from longshore.llm.site_lines import (
    MIN_PAGES,
    BOILERPLATE_PAGE_RATIO,
    strip_site_boilerplate,
)
from longshore.llm.web_pages import url_host, visible_text
from longshore.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_edge_case_documents


def pages(spark, rows):
    return spark.createDataFrame(rows, "host string, text string")


def test_boilerplate_ratio_applies_per_host(spark):
    rows = [
        ("a", "menu\nhalf\none\n\n menu\r"),
        ("a", "two\nmenu\nhalf"),
        ("a", "menu\n\nthree\nthree\nthree"),
        ("a", None),
        ("b", "menu\nalone"),
        *[(None, "menu")] * 2,
    ]
    assert collect_sorted_rows(
        strip_site_boilerplate(pages(spark, rows), ratio=0.5, min_pages=2)
    ) == [
        *[(None, "menu", 1, 0)] * 2,
        ("a", "", 0, 0),
        ("a", "\nthree\nthree\nthree", 5, 1),
        ("a", "half\none\n", 5, 2),
        ("a", "two\nhalf", 3, 1),
        ("b", "menu\nalone", 2, 0),
    ]


def test_strips_rotating_templates_and_keeps_articles_on_large_site(spark):
    articles = [f"article {n // 4}" for n in range(3000)]
    rows = [
        ("a", f"menu {n % 120}\nadvert {n % 60}\n{text}")
        for n, text in enumerate(articles)
    ]
    stripped_rows = strip_site_boilerplate(pages(spark, rows)).collect()
    assert Counter(row.text for row in stripped_rows) == Counter(articles)


def test_skewed_host_spans_multiple_partitions_without_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 99)) AS host", "concat('menu\n', id) AS text"
    )
    stripped_df = strip_site_boilerplate(pages_df).withColumn(
        "task", F.spark_partition_id()
    )
    partition_count = F.count_distinct(F.when(F.col("host") == "hot", F.col("task")))
    n_dropped, n_partitions = stripped_df.agg(
        F.sum("n_dropped_lines"), partition_count
    ).first()
    assert n_dropped == 60_000 and n_partitions > 3


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            url_host,
            {
                "HTTPS://me:pw@Blog.Example.com.:8080/a@b?c": "blog.example.com",
                "//[2001:db8::1]:80": "[2001:db8::1]",
                "no url": None,
                None: None,
            },
        ),
        (
            visible_text,
            {
                '<script>t="</p>"</script>shown': "shown",
                "<P class=x>a <b>b</b> &lt;i&gt;<br/> 1 < 2": "a b <i>\n1 < 2",
                "<li>one</li><!-- <p>hidden --><li>tw&#111;</li><style>p{}": "one\ntwo",
                None: "",
            },
        ),
    ],
)
def test_extracts_url_host_and_visible_text(spark, function, cases):
    input_df = spark.createDataFrame([(value,) for value in cases], "given string")
    assert dict(input_df.select("given", function(F.col("given"))).collect()) == cases


def test_boilerplate_removal_matches_reference(spark, larger_data_dir):
    pages_df = read_table(spark, larger_data_dir, "pages")
    rows = pages_df.select(
        "page_id", url_host(pages_df.url), visible_text(pages_df.html)
    ).collect()
    page_counts = Counter(host for _, host, _ in rows)
    line_counts = Counter(
        (host, line) for _, host, text in rows for line in set(text.split("\n"))
    )
    boilerplate = {
        k
        for k, n in line_counts.items()
        if n >= MIN_PAGES and n / page_counts[k[0]] > BOILERPLATE_PAGE_RATIO
    }
    assert boilerplate
    expected = [
        (
            page_id,
            "\n".join(
                line for line in text.split("\n") if (host, line) not in boilerplate
            ),
        )
        for page_id, host, text in sorted(rows)
    ]
    result = site_boilerplate_removal(spark, larger_data_dir)
    assert collect_sorted_rows(result.select("page_id", "text")) == expected


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark).withColumnRenamed("source", "host")
    rows = strip_site_boilerplate(docs, ratio=0.1, min_pages=2).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.boilerplate for row in rows} == {
        "own"
    }
    assert [(row.doc_id, row.text) for row in rows if row.n_dropped_lines] == [
        (1, "")
    ] * 2
    assert [(row.text, row.n_lines) for row in rows if row.doc_id == 5] == [
        (LONG_TEXT, 260)
    ]
    assert strip_site_boilerplate(pages(spark, [])).count() == 0

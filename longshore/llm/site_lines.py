"""Remove site boilerplate: lines repeated across many pages, such as menus and footers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.frames import materialize
from longshore.functions.evaluation import let
from longshore.llm.documents import join_lookup, unwrap_rows, text_or_empty
from longshore.operators.skew import lookup_join

# Sites use many templates and rotate ads, so each appears on only a small fraction of pages.
# The threshold must be well below that fraction: one of 60 rotating ads appears on 1.7% of pages.
BOILERPLATE_PAGE_RATIO = 0.005
MIN_PAGES = 3


def find_site_boilerplate(
    pages: DataFrame, ratio: float = BOILERPLATE_PAGE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return the sorted ``boilerplate`` line hashes for each ``host`` that has boilerplate.

    A line is boilerplate if it appears on more than ``ratio`` of the host's pages and on at least
    ``min_pages`` pages. Regardless of page count, a host has fewer boilerplate lines than its mean
    lines per page divided by ``ratio``. Only hashes are shuffled, after map-side aggregation.
    """
    if not 0 < ratio <= 1:
        raise ValueError("the boilerplate ratio must be above 0 and at most 1")
    host_pages = pages.select(_host_column(), text_or_empty().alias("text")).filter(
        F.col("host").isNotNull()
    )
    hashes = F.array_distinct(
        F.array_compact(F.transform(F.split("text", "\n"), _hash_line))
    )
    line_counts = (
        host_pages.select("host", F.explode(hashes).alias("line"))
        .groupBy("host", "line")
        .count()
    )
    with work_folder(pages.sparkSession, "site-lines") as temp_dir:
        page_counts = host_pages.groupBy("host").agg(F.count("*").alias("pages"))
        page_counts = materialize(page_counts, temp_dir / "totals")
        repeated_lines = materialize(
            line_counts.filter(F.col("count") >= min_pages), temp_dir / "repeated"
        )
        line_stats = lookup_join(repeated_lines, page_counts, ["host"], "inner")
        frequent_lines = line_stats.filter(F.col("count") / F.col("pages") > ratio)
        sorted_hashes = F.sort_array(F.array_agg("line"))
        return materialize(
            frequent_lines.groupBy("host").agg(sorted_hashes.alias("boilerplate"))
        )


def strip_site_boilerplate(
    pages: DataFrame, ratio: float = BOILERPLATE_PAGE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove from ``text`` the lines that ``find_site_boilerplate`` flags for the page's ``host``.

    Adds ``n_lines`` (the original line count) and ``n_dropped_lines``, overwriting input columns
    with those names. Lines are compared after trimming whitespace, and remaining lines keep their
    order. Pages are not shuffled if the boilerplate is small enough to broadcast. Otherwise the
    join salts skewed hosts.

    Every row counts as a page, including duplicates, and a line counts once per page. Lines whose
    page frequency equals ``ratio`` are retained, as are blank lines and all lines of pages with a
    null host. Null text becomes an empty string, which has zero lines.
    """
    boilerplate = find_site_boilerplate(pages, ratio, min_pages).withColumnRenamed(
        "host", "key"
    )

    def should_keep(line: Column) -> Column:
        return ~let(
            _hash_line(line), partial(_sorted_array_contains, F.col("boilerplate"))
        ).eqNullSafe(True)

    def build_result(lines: Column, kept_lines: Column) -> Column:
        return F.struct(
            F.array_join(kept_lines, "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(kept_lines)).cast("long").alias("n_dropped_lines"),
        )

    text = F.col("row.text").cast("string")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())
    stripped = let(
        lines,
        lambda raw: let(
            F.filter(raw, should_keep), lambda filtered: build_result(raw, filtered)
        ),
    )
    rows = join_lookup(pages, _host_column(), boilerplate).select(
        "row", F.inline(F.array(stripped))
    )
    return unwrap_rows(rows, **{name: F.col(name) for name in rows.columns[1:]})


def _host_column() -> Column:
    return F.col("host").cast("string").alias("host")


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_array_contains(in_order: Column, value: Column) -> Column:
    """Check membership by binary search, since very long pages produce large boilerplate arrays."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(in_order, next_index) <= value, next_index).otherwise(index)

    exponents = F.sequence(F.log2(F.size(in_order)).cast("int"), F.lit(0))
    return F.get(in_order, F.aggregate(exponents, F.lit(0), advance)) == value

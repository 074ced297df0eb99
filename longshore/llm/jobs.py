"""Predefined jobs that each apply one operator to a full table in a folder of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.llm.language_id import fit_language_filter, identify_languages
from longshore.llm.line_rules import RULES, clean_lines
from longshore.llm.mixing import mix_sources, tempered_weights
from longshore.llm.pii import find_personal_data, fit_span_model
from longshore.llm.pii_examples import generate_synthetic_examples
from longshore.llm.quality_neighbours import fit_neighbour_model, score_by_neighbours
from longshore.llm.simhash import find_near_duplicate_groups
from longshore.llm.site_lines import strip_site_boilerplate
from longshore.llm.token_files import read_token_files, write_token_files
from longshore.llm.web_pages import url_host, visible_text
from longshore.llm.winnowing import find_benchmark_overlap
from longshore.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# Weight by the square root of size so that large sources do not dominate the mix.
SOURCE_WEIGHTS = tempered_weights(0.5)


def site_boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text and remove lines repeated across many pages of its site."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        visible_text(F.col("html")).alias("text"),
    )
    return strip_site_boilerplate(pages)


def token_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, ordered by ``doc_id``, and verify the files."""
    return export_tokens(read_table(spark, data_dir, "documents"), ["doc_id"])


def export_tokens(
    docs: DataFrame, order_by: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, length and checksum.

    The tokenizer is loaded from ``$TOKENIZER_DIR``. ``folder`` defaults to a new work folder.
    """
    folder = folder or str(work_folder(docs.sparkSession, "tokens"))
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(docs, folder, tokenizer_file, order_by=order_by)
    return read_token_files(docs.sparkSession, folder, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    overlap = find_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents and predict on all of them."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = fit_language_filter(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, line removal counts and whether it is kept."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "removed_chars"),
        *(f"n_{rule}_lines" for rule in RULES),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled training mix the size of the corpus, upsampling small sources."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def quality_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_neighbour_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_by_neighbours(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those marked ``certain``."""
    model = fit_span_model(generate_synthetic_examples(spark))
    detections = find_personal_data(read_table(spark, data_dir, "documents"), model)
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

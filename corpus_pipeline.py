"""Turn raw documents into shuffled token files for language model training.

    spark-submit corpus_pipeline.py TABLES TOKEN_FOLDER

TABLES is a directory containing ``documents.parquet`` and ``benchmark.parquet``. Each stage takes
the Spark session, the previous stage's output, and that directory. All stages except the last
preserve their input columns, including any extra ones, and all stages accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.frames import materialize
from longshore.llm.documents import unwrap_rows
from longshore.llm.jobs import SOURCE_WEIGHTS, export_tokens
from longshore.llm.line_rules import clean_lines
from longshore.llm.mixing import mix_sources
from longshore.llm.simhash import drop_near_duplicates
from longshore.llm.winnowing import drop_contaminated
from longshore.session import build_session
from longshore.sources.tables import read_table

TOKENS_DIR_CONF_KEY = "spark.longshore.tokens.dir"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and junk lines, and drop documents that fail the quality rules.

    ``n_chars`` is recomputed when lines are removed. Null, empty and very short texts are rejected.
    """
    cleaned_df = clean_lines(docs.select(F.struct("*").alias("row"), "text")).filter(
        "kept"
    )
    column_updates = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        clean_length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        is_shortened = F.col("removed_chars") > 0
        column_updates["n_chars"] = F.when(is_shortened, clean_length).otherwise(
            F.col("row.n_chars")
        )
    return unwrap_rows(cleaned_df, **column_updates)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Items shorter than ten words must match in full. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle the documents.

    Repeated documents keep their ``doc_id``. A null source is treated as a separate source.
    """
    wrapped_df = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    return unwrap_rows(mix_sources(wrapped_df, SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token IDs in input order and return a manifest of the files' contents.

    The mixing stage's output is already stored in shuffled order, so the text needs no further
    shuffle. Files are written to ``spark.longshore.tokens.dir``, or to a new work directory if it
    is unset. A null or empty text produces only the end-of-document token.
    """
    return export_tokens(
        docs, order_by=(), folder=spark.conf.get(TOKENS_DIR_CONF_KEY, None)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the results between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with work_folder(spark, "corpus") as scratch_dir:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir / name)
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("token_folder")
    arguments = parser.parse_args()
    spark = build_session(settings={TOKENS_DIR_CONF_KEY: arguments.token_folder})
    doc_count, token_count = (
        run(spark, arguments.tables).agg(F.count("*"), F.sum("n_tokens")).first()
    )
    print(f"{doc_count} documents, {token_count or 0} tokens")


if __name__ == "__main__":
    main()

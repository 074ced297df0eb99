"""Shared operator helpers for document text, document keys and result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.operators.skew import lookup_join


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a key from ``doc_id`` and a text hash, to distinguish null or duplicate IDs."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def wrap_with_key(rows: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return rows.select(key.alias("key"), F.struct("*").alias("row"))


def join_lookup(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Apply ``wrap_with_key`` and join to a lookup table with at most one row per ``key``."""
    return lookup_join(wrap_with_key(rows, key), lookup_df, ["key"])


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and add the result columns, replacing any with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in results.items()}
    return rows.select(*columns.values())


def expand_struct(rows: DataFrame, results: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    The ``explode`` blocks predicate pushdown, so a later filter does not recompute the struct.
    """
    wrapped = rows.select(
        F.struct("*").alias("row"), F.explode(F.array(results)).alias("results")
    )
    names = wrapped.schema["results"].dataType.names
    return unwrap_rows(wrapped, **{name: F.col("results")[name] for name in names})

"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each sliding window of words is selected as a fingerprint. A
window shared by a document and a benchmark item produces the same fingerprint in both, so the
fingerprint join has no false negatives. Each match is then extended word by word, so hash
collisions cannot affect the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from longshore.frames import materialize
from longshore.llm.batches import limit_arrow_batch_size, iter_text_chunks
from longshore.llm.documents import (
    document_key,
    wrap_with_key,
    unwrap_rows,
    text_or_empty,
)

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The Bloom filter is capped at 32 MiB. The shifts derive its bit positions from a fingerprint.
_BLOOM_MAX_WORDS = 1 << 22
_BLOOM_SHIFTS = (22, 28, 34)

# Each text produces one row with n_words, plus one row per fingerprint with its context words.
_FINGERPRINT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "fingerprint": pa.int64(),
        "span": pa.int32(),
        "position": pa.int32(),
        "gram": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
)


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 7
) -> DataFrame:
    """Find all windows of consecutive words that each document shares with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII alphanumeric or non-ASCII
    characters, with A to Z lowercased. An item shorter than ``window_words`` is a single window.
    ``gram_words`` only affects performance. Returns one row per input row:

    - ``doc_id``, ``n_words``, and ``key``, the row's ``document_key()``;
    - ``n_hit``: the number of words covered by any matching window;
    - ``spans``: those words as ``[start, end)`` ranges of zero-based word positions;
    - ``item_ids``: the sorted, distinct, non-null ids of the matching items.

    Texts are read once and never shuffled. The benchmark can be any size: only a bounded Bloom
    filter is broadcast, and only fingerprints that pass it are joined. Null or empty text has zero
    words in either input. Other input columns are ignored.
    """
    word_counts, overlaps = _find_overlaps(docs, benchmark, window_words, gram_words)
    hit_positions = F.coalesce("hit", F.array())
    next_positions = F.transform(hit_positions, lambda position: position + 1)
    spans = F.zip_with(
        F.array_except(hit_positions, next_positions),
        F.array_except(next_positions, hit_positions),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return word_counts.join(overlaps, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "key",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 7
) -> DataFrame:
    """Return the input rows, unchanged, for which ``find_benchmark_overlap`` finds no match."""
    _, overlaps = _find_overlaps(docs, benchmark, window_words, gram_words)
    return unwrap_rows(
        wrap_with_key(docs, document_key()).join(
            overlaps.select("key"), "key", "left_anti"
        )
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` per row, and ``hit`` and ``item_ids`` per key with an overlap."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    is_fingerprint = F.col("fingerprint").isNotNull()
    items = _compute_fingerprints(
        benchmark, F.col("item_id"), range(1, window_words + 1), gram_words
    )
    items = items.where(is_fingerprint).drop("n_words", "position").distinct()
    items = materialize(
        items.withColumnsRenamed(
            {"key": "item_id", "before": "item_before", "after": "item_after"}
        )
    )
    n_fingerprints, spans = items.agg(F.count("*"), F.collect_set("span")).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, n_fingerprints)
    )
    doc_fingerprints = materialize(
        _compute_fingerprints(docs, document_key(), spans, gram_words, bloom_filter)
    )

    gram_end = F.col("position") + F.least("span", F.lit(gram_words))
    matches = (
        doc_fingerprints.where(is_fingerprint)
        .join(items, ["fingerprint", "span", "gram"])
        .withColumn(
            "start",
            F.col("position") - _count_common_prefix_words("before", "item_before"),
        )
        .withColumn("end", gram_end + _count_common_prefix_words("after", "item_after"))
        .where(F.col("end") - F.col("start") >= F.col("span"))
    )
    match_ranges = F.collect_set(F.struct("start", "end"))
    hit_positions = F.flatten(
        F.transform(match_ranges, lambda r: F.sequence(r["start"], r["end"] - 1))
    )
    overlaps = matches.groupBy("key").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return doc_fingerprints.where(~is_fingerprint).select(
        "key", "n_words"
    ), materialize(overlaps)


def _count_common_prefix_words(left_col: str, right_col: str) -> Column:
    """Count the words in the common prefix of two space-separated string columns."""
    word_matches = F.zip_with(
        F.split(left_col, " "),
        F.split(right_col, " "),
        lambda a, b: a.eqNullSafe(b) & (a != ""),
    )
    return (F.array_position(F.array_append(word_matches, False), False) - 1).cast(
        "int"
    )


def _build_bloom_filter(items: DataFrame, n_fingerprints: int) -> np.ndarray:
    size = min(2 << n_fingerprints.bit_length(), _BLOOM_MAX_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))" for shift in _BLOOM_SHIFTS
    )
    filter_words = items.groupBy(F.col("fingerprint").bitwiseAND(size - 1)).agg(
        F.bit_or(F.expr(mask_expr))
    )
    index, bits = (column.to_numpy() for column in filter_words.toArrow().columns)
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[index] = bits
    return bloom_filter


def _might_contain(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    filter_words = sieve[fingerprints & (len(sieve) - 1)]
    probes = [filter_words >> (fingerprints >> shift & 63) for shift in _BLOOM_SHIFTS]
    return np.bitwise_and.reduce(probes) & 1 == 1


def _compute_fingerprints(
    texts: DataFrame,
    key: Column,
    spans: Sequence[int],
    gram_words: int,
    sieve: Broadcast | None = None,
) -> DataFrame:
    rows = texts.select(key.alias("key"), text_or_empty().alias("text"))
    schema = StructType([rows.schema["key"], *from_arrow_schema(_FINGERPRINT_SCHEMA)])
    fingerprint_partition = partial(
        _fingerprint_batches, spans=sorted(spans), gram_words=gram_words, sieve=sieve
    )
    return rows.mapInArrow(fingerprint_partition, schema)


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch],
    spans: list[int],
    gram_words: int,
    sieve: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the word count and fingerprints of each text.

    Documents are winnowed at every window size in ``spans`` and checked against the Bloom filter
    ``sieve``. Benchmark items are winnowed only at the largest window size that fits.
    """
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = [text.translate(_WORD_TRANSLATION_TABLE).split() for text in texts]
            text_indices = list(range(len(texts)))
            records = [{"n_words": len(text_words)} for text_words in words]
            for span, text_index, position, fingerprint in _select_fingerprints(
                words, spans, gram_words, sieve
            ):
                fields = {
                    "fingerprint": fingerprint,
                    "span": span,
                    "position": position,
                }
                text_indices.append(text_index)
                records.append(
                    fields
                    | _extract_kgram_context(
                        words[text_index], position, min(span, gram_words), span
                    )
                )
            output_batch = pa.RecordBatch.from_pylist(records, _FINGERPRINT_SCHEMA)
            yield output_batch.add_column(
                0, "key", batch["key"][rows].take(text_indices)
            )


def _select_fingerprints(
    words: list[list[bytes]], spans: list[int], gram_words: int, sieve: Broadcast | None
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (span, text index, position, hash) for each k-gram with a window's minimum hash."""
    counts = np.array([len(text_words) for text_words in words])
    word_hashes = np.fromiter(
        map(zlib.crc32, chain.from_iterable(words)), np.uint64, counts.sum()
    )
    text_indices = np.repeat(np.arange(len(words)), counts)
    positions = (
        np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
    )
    for span in (span for span in spans if span <= counts.max()):
        gram_hashes = _hash_kgrams(word_hashes, min(span, gram_words))
        width = span - min(span, gram_words) + 1
        windows = np.lib.stride_tricks.sliding_window_view(gram_hashes, width)
        is_candidate = text_indices[: len(windows)] == text_indices[span - 1 :]
        if sieve is None:
            is_candidate &= (
                np.minimum(counts, spans[-1])[text_indices[: len(windows)]] == span
            )
        else:
            is_candidate &= _might_contain(
                sieve.value, np.minimum.reduce(list(windows.T))
            )
        starts = np.flatnonzero(is_candidate)
        selected = np.unique(starts + windows[starts].argmin(axis=1))
        for entry in zip(
            text_indices[selected].tolist(),
            positions[selected].tolist(),
            gram_hashes[selected].tolist(),
        ):
            yield span, *entry


def _hash_kgrams(word_hashes: np.ndarray, gram_words: int) -> np.ndarray:
    gram_hashes = np.zeros(len(word_hashes) - gram_words + 1, np.uint64)
    for offset in range(gram_words):
        gram_hashes += word_hashes[offset : offset + len(gram_hashes)]
        gram_hashes *= _HASH_MULTIPLIER
    return (gram_hashes ^ (gram_hashes >> 32)).view(np.int64)


def _extract_kgram_context(
    words: list[bytes], position: int, gram_words: int, span: int
) -> dict[str, str]:
    """Return a k-gram and the context words a window can cover on each side, nearest first."""
    parts = {
        "gram": words[position : position + gram_words],
        "before": words[max(position + gram_words - span, 0) : position][::-1],
        "after": words[position + gram_words : position + span],
    }
    return {
        name: b" ".join(part).decode(errors="replace") for name, part in parts.items()
    }

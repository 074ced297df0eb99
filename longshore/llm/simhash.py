"""Near-duplicate detection and removal using SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.frames import materialize
from longshore.llm.batches import iter_texts, limit_arrow_batch_size
from longshore.llm.components import find_connected_components
from longshore.llm.documents import (
    document_key,
    wrap_with_key,
    unwrap_rows,
    text_or_empty,
)
from longshore.llm.popcount_grid import find_near_duplicate_edges
from longshore.operators.skew import lookup_join

SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a non-null text column as a signed long.

    ASCII letters are lowercased and text is split on ASCII whitespace. A bit is set if it is set in
    the XXH64 hash of more than half the shingles, counting duplicates, so a tie gives 0. Text
    shorter than a shingle is treated as one shingle, and text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text, shingle_words) for text in iter_texts(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(text)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 4,
    skew_threshold: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``is_first`` and ``key`` per input row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the minimum id in the connected component, and
    ``is_first`` marks its canonical document. ``key`` is the row's ``document_key()``.
    ``segment_bits`` and ``skew_threshold`` tune the search (see ``popcount_grid``) without
    affecting the result.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so any
    number of exact duplicates count as one. Null and empty texts share fingerprint 0 and are
    matched like any other. Null ids sort last, so ``component_id`` is null only if every id in the
    group is null. Other input columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    with work_folder(docs.sparkSession, "simhash") as scratch_dir:
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
        distinct = materialize(distinct, scratch_dir / "distinct")
        edges = find_near_duplicate_edges(
            distinct, max_distance, segment_bits, skew_threshold, scratch_dir
        )
        roots = find_connected_components(edges, scratch_dir)
        members = roots.union(roots.select("root", "root").distinct()).toDF(
            "fingerprint", "root"
        )
        duplicates = distinct.join(members, "fingerprint", "left").filter(
            "root IS NOT NULL OR rows > 1"
        )
        duplicates = duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
        duplicates = materialize(duplicates, scratch_dir / "shared")
        canonical_docs = duplicates.groupBy("root").agg(F.min("first").alias("first"))
        canonical_docs = materialize(canonical_docs, scratch_dir / "firsts")
        groups = materialize(
            lookup_join(
                duplicates.select("fingerprint", "root"), canonical_docs, ["root"]
            )
        )
    canonical_key = F.coalesce("first.key", "key")
    return lookup_join(fingerprints, groups, ["fingerprint"]).select(
        "key.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("is_first"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the minimum id."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups.filter(~F.col("is_first")).select("key").distinct()
    )
    deduplicated = wrap_with_key(docs, document_key()).dropDuplicates(["key"])
    # An outer join reuses the aggregate's shuffle; an anti join would be pushed down below it.
    flagged = deduplicated.join(
        duplicate_keys.withColumn("is_copy", F.lit(True)), "key", "left"
    )
    return unwrap_rows(flagged.filter(F.col("is_copy").isNull()))

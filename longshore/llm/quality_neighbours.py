"""Document quality scoring by k-nearest neighbours (k-NN) in a latent semantic space."""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.llm.batches import iter_texts, limit_arrow_batch_size, iter_text_chunks
from longshore.llm.documents import document_key, text_or_empty, expand_struct

# Feature vector layout: hash buckets for words and word shapes, then two repetition counts.
WORD_TERMS = 1536
SHAPE_TERMS = 510
TOTAL_TERMS = WORD_TERMS + SHAPE_TERMS + 2

_SMALL = string.ascii_lowercase.encode()
_CAPITAL = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_WORD_TRANSLATION_TABLE = bytes.maketrans(
    _CAPITAL + _PUNCTUATION, _SMALL + b" " * len(_PUNCTUATION)
)
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    _CAPITAL + string.digits.encode(), b"A" * 26 + b"9" * 10
)
_SHAPE_IGNORED_BYTES = _SMALL + bytes(range(128, 256))

_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: a term-to-latent ``projection`` and labelled, unit-length ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_neighbour_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, dimensions: int = 48
) -> NeighbourModel:
    """Train on the documents whose ``doc_id`` has a ``label``, a value between 0 and 1.

    The ``max_examples`` documents with the lowest hashes are sampled. This bounds both the data
    collected to the driver (8 KiB per example) and the later broadcast. Their TF-IDF matrix is
    reduced by truncated SVD. Null ids and labels are dropped, multiple labels for one id are
    averaged, and documents are deduplicated.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labels = labels.filter(F.col("label").isNotNull())
    labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("label").cast("double")).alias("label")
    )
    sampled_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    @F.arrow_udf("binary")
    def pack_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            (vectorize_text(text).tobytes() for text in iter_texts(texts)), pa.binary()
        )

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            document_key().alias("key"),
            "label",
            pack_terms(text_or_empty()).alias("terms"),
        )
        .distinct()
        .orderBy("key")
        .limit(max_examples)
        .toArrow()
    )
    matrix = np.empty((examples.num_rows, TOTAL_TERMS), np.float32)
    for row, packed in zip(matrix, examples["terms"]):
        row[:] = np.frombuffer(packed.as_buffer(), np.float32)
    idf = np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0))) + 1
    matrix *= idf
    basis = _top_singular_vectors(matrix, dimensions)
    vectors = _normalize_rows((matrix @ basis).astype(np.float64))
    return NeighbourModel(idf[:, None] * basis, vectors, examples["label"].to_numpy())


def score_by_neighbours(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 7
) -> DataFrame:
    """Add ``score``, the mean label of the nearest examples, weighted by cosine similarity.

    Runs an exact brute-force search in blocks, with no shuffle. All examples tied with the k-th
    neighbour are included, and those with negative similarity are excluded. Text with no similar
    example, such as null or empty text, falls back to the mean training label, or 0.5 if there are
    no examples. Only ``text`` is read, and an existing ``score`` column is overwritten.
    """
    if neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("struct<score: double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        local_model = NeighbourModel(**broadcast_model.value)
        scores = np.empty(len(texts))
        for rows, chunk in iter_text_chunks(texts):
            embeddings = _normalize_rows(
                np.stack([vectorize_text(text) for text in chunk])
                @ local_model.projection
            )
            blocks = np.split(
                embeddings, range(_BLOCK_ROWS, len(embeddings), _BLOCK_ROWS)
            )
            scores[rows] = np.concatenate(
                [
                    _compute_knn_scores(block, local_model, neighbours)
                    for block in blocks
                ]
            )
        return pa.StructArray.from_arrays([scores], ["score"])

    return expand_struct(docs, score_texts(text_or_empty()))


def _compute_knn_scores(
    embeddings: np.ndarray, model: NeighbourModel, neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(embeddings), 0.5)
    similarities = embeddings @ model.vectors.T
    kth = -min(neighbours, len(model.labels))
    cutoff = np.maximum(
        np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
        _TIE_TOLERANCE,
    )
    rows, neighbour_indices = np.nonzero(similarities >= cutoff)
    weights = similarities[rows, neighbour_indices]
    total_weight = np.bincount(rows, weights, len(embeddings))
    weighted_sum = np.bincount(
        rows, weights * model.labels[neighbour_indices], len(embeddings)
    )
    prior = np.full(len(embeddings), model.labels.mean())
    return np.divide(
        weighted_sum, total_weight, out=prior, where=total_weight > 0
    ).round(9)


def vectorize_text(text: bytes) -> np.ndarray:
    """Return the square roots of a text's relative term frequencies, which form a unit vector.

    A word's shape encodes its uppercase letters, digits and punctuation: ``Done.`` becomes ``A.``.
    Shapes and repetition are stronger quality signals than topic words and are language-agnostic.
    """
    words = _hash_terms(text.translate(_WORD_TRANSLATION_TABLE))
    shapes = _hash_terms(text.translate(_SHAPE_TRANSLATION_TABLE, _SHAPE_IGNORED_BYTES))
    buckets = np.concatenate([words % WORD_TERMS, WORD_TERMS + shapes % SHAPE_TERMS])
    counts = np.bincount(buckets, minlength=TOTAL_TERMS).astype(np.float32)
    trigrams = np.sort(words[:-2] << 30 ^ words[1:-1] << 15 ^ words[2:])
    counts[-2] = np.count_nonzero(words[1:] == words[:-1])
    counts[-1] = np.count_nonzero(trigrams[1:] == trigrams[:-1])
    return np.sqrt(counts / max(counts.sum(), 1))


def _hash_terms(terms: bytes) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, terms.split()), np.int64)


def _top_singular_vectors(matrix: np.ndarray, rank: int) -> np.ndarray:
    """Find the top right singular vectors by randomised subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (TOTAL_TERMS, rank + 16), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    return basis @ vt[:rank].T


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

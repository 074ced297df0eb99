"""Language identification using a bit-sliced Bloom filter of character n-grams.

Every language has a Bloom filter of its n-grams, and all use the same hash functions. The filters
are interleaved, with one bit per language in each slot. The AND of an n-gram's slots is therefore a
bitmask of the languages that contain it, and a text is scored by counting the bits of those masks.
"""

from __future__ import annotations

import logging
import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshore.files import work_folder
from longshore.frames import materialize
from longshore.llm.batches import (
    CHUNK_BYTES,
    coalesce_batches,
    limit_arrow_batch_size,
    iter_text_chunks,
)
from longshore.llm.documents import text_or_empty, expand_struct

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MOST_FILTER_BYTES = 1 << 27
LEAST_SLOT_BITS = 22
# The target false-positive rate used to size a filter, and the rate above which it is rejected.
AIMED_FALSE_POSITIVES = 0.01
MOST_FALSE_POSITIVES = 0.5

# Odd multipliers: one for the 32-bit rolling hash, and one per Bloom filter probe.
_ROLL = np.uint32(0x9E3779B1)
_PROBES = (0x2C1B3C6D, 0x297A2D39, 0x7FEB352D)
_BLANK = ord(" ")
_COUNTS_IN_MEMORY = 1 << 20
# Matches a segment of a long text. Ends on a word boundary if possible, and never mid-character.
_STRETCH = re.compile(rb"(?s).{1,%d}\S{0,100}[\x80-\xbf]*" % CHUNK_BYTES)


@dataclass(frozen=True)
class LanguageFilter:
    """A bit-sliced Bloom filter, with languages in descending order of frequency.

    Language ``i`` is bit ``i % 8`` in row ``i // 8`` of ``slots``.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slots: np.ndarray

    @property
    def false_positive_rates(self) -> np.ndarray:
        """The probability, per language, that an unseen n-gram matches its filter."""
        fill_ratios = [
            (self.slots[i // 8] >> i % 8 & 1).mean() for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** len(_PROBES)


def fit_language_filter(
    labelled_docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    min_share: float = 0.25,
    slot_bits: int | None = None,
) -> LanguageFilter:
    """Fit a filter on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Labels are noisy and texts quote other languages, so in a large corpus every language has nearly
    every n-gram. An n-gram is therefore added to a language's filter only if its frequency there is
    at least ``min_share`` times its highest frequency in any language.

    N-gram counts are pre-aggregated before the shuffle, and only the final filter is collected. It
    takes ``2 ** slot_bits`` bytes per 8 languages and may not exceed ``MOST_FILTER_BYTES``.

    By default, ``slot_bits`` is sized for the language with the most distinct n-grams. If even the
    largest filter exceeds ``AIMED_FALSE_POSITIVES``, a warning is logged; if it exceeds
    ``MOST_FALSE_POSITIVES``, a ``ValueError`` is raised.
    """
    limit_arrow_batch_size(labelled_docs.sparkSession)
    examples = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    counts = (
        examples.filter(F.col("lang").isNotNull())
        .mapInArrow(
            partial(_count_ngrams, orders=orders), "lang string, gram long, n long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    with work_folder(labelled_docs.sparkSession, "language-grams") as temp_dir:
        counts = materialize(counts, temp_dir / "counts")
        min_bits = slot_bits or LEAST_SLOT_BITS
        max_languages = 8 * (MOST_FILTER_BYTES >> min_bits)
        lang_stats = counts.groupBy("lang").agg(
            F.sum("n").alias("total"), F.count("*").alias("grams")
        )
        lang_stats = lang_stats.orderBy(F.desc("total"), "lang").take(max_languages + 1)
        if len(lang_stats) > max_languages:
            raise ValueError(
                f"over {max_languages} languages need a smaller slot_bits than {min_bits}"
            )
        totals = {row.lang: row.total for row in lang_stats}
        num_planes = -(-len(lang_stats) // 8)
        chosen_bits = slot_bits or _choose_slot_bits(
            [row.grams for row in lang_stats], num_planes
        )
        slots = np.zeros((num_planes, 1 << chosen_bits), np.uint8)
        if totals:
            indices, words = (
                _build_bloom_words(counts, totals, min_share, chosen_bits)
                .toArrow()
                .columns
            )
            slots.reshape(-1).view("<i8")[indices.to_numpy()] = words.to_numpy()
    model = LanguageFilter(tuple(totals), tuple(orders), slots)
    if slot_bits is None:
        _check_false_positive_rates(model)
    return model


def _choose_slot_bits(ngram_counts: Sequence[int], num_planes: int) -> int:
    """Size the Bloom filter for the target false-positive rate, capped at ``MOST_FILTER_BYTES``."""
    fill_ratio = AIMED_FALSE_POSITIVES ** (1 / len(_PROBES))
    required_slots = (
        len(_PROBES) * max(ngram_counts, default=1) / -math.log1p(-fill_ratio)
    )
    max_bits = (MOST_FILTER_BYTES // max(num_planes, 1)).bit_length() - 1
    return min(max(math.ceil(math.log2(required_slots)), LEAST_SLOT_BITS), max_bits)


def _check_false_positive_rates(model: LanguageFilter) -> None:
    for language, rate in zip(model.languages, model.false_positive_rates):
        message = f"the filter of {language} claims {rate:.1%} of the n-grams that it never saw"
        if rate > MOST_FALSE_POSITIVES:
            raise ValueError(f"{message}; use shorter n-grams or fewer languages")
        if rate > AIMED_FALSE_POSITIVES:
            log.warning(message)


def _build_bloom_words(
    counts: DataFrame, totals: dict[str, int], min_share: float, slot_bits: int
) -> DataFrame:
    """Return the index and value of each non-zero 64-bit word of the filter."""
    lang_index = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    frequency = F.col("n") / F.get(F.lit(list(totals.values())), lang_index)
    share = frequency / F.max(frequency).over(Window.partitionBy("gram"))
    slots = [
        F.shiftright(F.col("gram") * probe % (1 << 32), 32 - slot_bits)
        for probe in _PROBES
    ]
    return (
        counts.withColumn("share", share)
        .filter(F.col("share") >= min_share)
        .select(lang_index.alias("language"), F.explode(F.array(*slots)).alias("slot"))
        .groupBy(F.expr(f"(language div 8 * {1 << slot_bits} + slot) div 8"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + language % 8)))"))
    )


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred``, the language that matches the most n-grams in a text, and ``score``.

    The score is the fraction of n-grams matched, corrected for false positives, from 0 to 1. Ties
    go to the language with more training text. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Only ``text`` is read, so duplicate
    rows get the same result and no shuffle is needed. Input columns with these names are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_slots = docs.sparkSession.sparkContext.broadcast(model.slots)
    labels = pa.array([*model.languages, UNDETERMINED])
    orders = model.orders
    fp_rates = model.false_positive_rates

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(fp_rates))
        scores = np.zeros(len(texts))
        for rows, chunk in iter_text_chunks(texts) if len(fp_rates) else ():
            has_letter = [
                any(map(str.isalpha, text.decode(errors="replace"))) for text in chunk
            ]
            match_ratios = _compute_match_ratios(chunk, broadcast_slots.value, orders)
            corrected = (match_ratios[:, : len(fp_rates)] - fp_rates) / np.maximum(
                1 - fp_rates, 1e-9
            )
            label_indices[rows] = np.where(
                has_letter, corrected.argmax(axis=1), len(fp_rates)
            )
            scores[rows] = np.where(has_letter, corrected.max(axis=1).clip(0, 1), 0)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["lang_pred", "score"]
        )

    return expand_struct(docs, predict_language(text_or_empty()))


def _compute_match_ratios(
    texts: list[bytes], slots: np.ndarray, orders: Sequence[int]
) -> np.ndarray:
    """Return the fraction of each text's n-grams that match each language's filter."""
    mask_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    mask_counts = np.zeros((len(slots), len(texts) * 256))
    shift = 33 - slots.shape[1].bit_length()
    for ngrams, text_indices in _iter_ngrams(texts, orders):
        slot_indices = [ngrams * np.uint32(probe) >> shift for probe in _PROBES]
        for plane, plane_counts in zip(slots, mask_counts):
            masks = np.bitwise_and.reduce(
                [plane.take(indices) for indices in slot_indices]
            )
            plane_counts += np.bincount(
                text_indices << 8 | masks, minlength=len(plane_counts)
            )
    mask_counts = mask_counts.reshape(len(slots), len(texts), 256)
    num_ngrams = mask_counts[0].sum(axis=1, keepdims=True)
    return np.hstack(mask_counts @ mask_bits) / np.maximum(num_ngrams, 1)


def _iter_ngrams(
    texts: list[bytes], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a chunk's n-gram hashes and their text indices.

    Only the last text in a chunk can be long, so it is processed in segments.
    """
    *leading_texts, last_text = texts
    for segment in _STRETCH.findall(last_text) or [last_text]:
        letters, text_indices = _normalize_code_points([*leading_texts, segment])
        yield from (_hash_ngrams(letters, text_indices, order) for order in orders)
        leading_texts = [b""] * len(leading_texts)


def _normalize_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with one space around each word, and their text indices."""
    decoded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    lookup_table = np.full(codes.max() + 1, _BLANK, np.uint32)
    candidate_codes = [
        *range(min(128, len(lookup_table))),
        *np.unique(codes[codes > 127]).tolist(),
    ]
    word_codes = [
        code for code in candidate_codes if unicodedata.category(chr(code))[0] in "LM"
    ]
    lookup_table[word_codes] = word_codes
    codes = lookup_table.take(codes)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in decoded]
    )
    keep_mask = np.ones(len(codes), bool)
    keep_mask[1:] = (
        (codes[1:] != _BLANK)
        | (codes[:-1] != _BLANK)
        | (text_indices[1:] != text_indices[:-1])
    )
    return codes[keep_mask], text_indices[keep_mask]


def _hash_ngrams(
    letters: np.ndarray, text_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram that does not cross a text boundary."""
    num_ngrams = max(len(letters) - order + 1, 0)
    hashes = np.full(num_ngrams, order, np.uint32)
    for offset in range(order):
        hashes += letters[offset : offset + num_ngrams]
        hashes *= _ROLL
    in_same_text = text_indices[:num_ngrams] == text_indices[order - 1 :]
    return (hashes ^ hashes >> 15)[in_same_text], text_indices[:num_ngrams][
        in_same_text
    ]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    def iter_chunk_counts() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for _, texts in iter_text_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    ngrams = np.concatenate(
                        [ngrams for ngrams, _ in _iter_ngrams(texts, orders)]
                    )
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngrams.astype(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])

    for table in coalesce_batches(iter_chunk_counts(), _COUNTS_IN_MEMORY):
        aggregated = table.group_by(["lang", "gram"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield from aggregated.rename_columns({"n_sum": "n"}).select(
            table.column_names
        ).to_batches()

"""PII detection and redaction using only built-in Spark functions.

Regex patterns generate overlapping candidate spans (``pii_candidates``). Candidates that pass
format validation are always kept. Boosted trees score the rest on format and context features,
with one threshold per kind. All processing is row-local, so there are no shuffles or joins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.functions.evaluation import let
from longshore.llm.boosting import BoostedTrees, fit_boosted_trees
from longshore.llm.documents import text_or_empty, expand_struct
from longshore.llm.pii_candidates import KINDS, find_candidate_spans, prefix_scan

_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Classifier that marks a span as PII if its probability meets the threshold for its kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_span_model(
    annotated_df: DataFrame, min_precision: float = 0.95, max_candidates: int = 20_000
) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans``, each with a kind, start and end.

    Of the candidates not confirmed by format validation, the ``max_candidates`` with the lowest
    hashes are collected to the driver. Two thirds of their texts train the trees. The held-out
    third calibrates the probabilities and selects, per kind, the lowest threshold from 0.5 up that
    meets ``min_precision``. If none does, or a kind has no examples, only its validated spans are
    detected.
    """
    texts = annotated_df.select(text_or_empty().alias("text"), "spans")
    candidates = texts.select(
        "*", F.inline(find_candidate_spans(F.col("text")))
    ).filter(~F.col("certain"))
    bounds = F.struct("start", "end")
    true_spans = F.filter(
        F.coalesce("spans", F.array()),
        lambda span: (span["kind"] == _kind_name(F.col("kind")))
        & _spans_overlap(span, bounds),
    )
    label = F.exists(
        true_spans, lambda span: F.struct(span["start"], span["end"]) == bounds
    )
    is_holdout = F.xxhash64("text") % 3 == 0
    # Exclude partial matches of a true span, since either label would mislead the model.
    sample = candidates.filter(label | (F.size(true_spans) == 0)).select(
        F.xxhash64("text", "start", "kind", "end").alias("draw"),
        F.concat(
            F.array(label.cast("int"), is_holdout.cast("int"), "kind"), "features"
        ),
    )
    rows = [values for _, values in sample.orderBy("draw").take(max_candidates)]
    matrix = np.array(rows, np.int64) if rows else np.empty((0, 3), np.int64)
    labels = matrix[:, 0]
    holdout = matrix[:, 1] == 1
    kinds = matrix[:, 2]
    features = matrix[:, 3:]
    trees = fit_boosted_trees(features[~holdout], labels[~holdout])
    trees = trees.calibrated(features[holdout], labels[holdout])
    probs = trees.probabilities(features)
    thresholds = {
        kind: _select_threshold(
            probs[holdout & (kinds == i)], labels[holdout & (kinds == i)], min_precision
        )
        for i, kind in enumerate(KINDS)
    }
    return SpanModel(trees, thresholds)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for percent in range(50, 100):
        selected_labels = labels[probs >= percent / 100]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return percent / 100
    return _UNREACHABLE_THRESHOLD


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, each with ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then in ``KINDS`` order. ``certain`` marks email addresses, IPv4 addresses, card numbers that
    pass the Luhn check and international phone numbers; these are all kept, even if they overlap.
    Any other span is dropped in favour of an overlapping one that is certain or has a higher
    probability, with ties going to the longer span.

    Null or empty text has no spans. Only ``text`` is read, so duplicate rows get the same result.
    An existing ``spans`` column is overwritten.
    """
    thresholds = F.lit([model.thresholds[kind] for kind in KINDS])

    def score_span(span: Column) -> Column:
        prob = F.when(span["certain"], 1.0).otherwise(
            model.trees.probability(span["features"])
        )
        fields = (
            span[name].alias(name) for name in ("start", "kind", "end", "certain")
        )
        return F.struct(*fields, prob.alias("probability"))

    def decode_kind(span: Column) -> Column:
        fields = (
            span[name].alias(name)
            for name in ("start", "end", "certain", "probability")
        )
        return F.struct(_kind_name(span["kind"]).alias("kind"), *fields)

    accepted = F.filter(
        F.transform(find_candidate_spans(text_or_empty()), score_span),
        lambda span: span["certain"]
        | (span["probability"] >= thresholds[span["kind"]]),
    )
    selected = F.flatten(
        F.transform(
            _group_overlapping_spans(F.sort_array(accepted)), _select_best_spans
        )
    )
    return expand_struct(
        docs, F.struct(F.transform(selected, decode_kind).alias("spans"))
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Run ``find_personal_data`` and mask each span in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans share the first span's tag. Text without spans, including null, is unchanged.
    """

    def mask_text(chars: Column, runs: Column) -> Column:
        def get_run_end(run: Column) -> Column:
            return F.coalesce(F.array_max(run["end"]), F.lit(0))

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def mask_run(run: Column, i: Column) -> Column:
            gap = slice_text(get_run_end(F.get(runs, i - 1)), run[0]["start"])
            return F.concat(gap, F.lit("<"), F.upper(run[0]["kind"]), F.lit(">"))

        tail = slice_text(get_run_end(F.element_at(runs, -1)), F.size(chars))
        return F.concat(F.array_join(F.transform(runs, mask_run), ""), tail)

    runs = _group_overlapping_spans(F.col("spans"))
    redacted = let(
        F.split(text_or_empty(), ""),
        lambda chars: let(runs, lambda r: mask_text(chars, r)),
    )
    text = F.when(F.size("spans") > 0, redacted).otherwise(F.col("text").cast("string"))
    return find_personal_data(docs, model).withColumn("text", text)


def _kind_name(kind: Column) -> Column:
    return F.lit(list(KINDS))[kind]


def _spans_overlap(left: Column, right: Column) -> Column:
    return (left["start"] < right["end"]) & (right["start"] < left["end"])


def _group_overlapping_spans(spans: Column) -> Column:
    """Group spans, which must be sorted by start, into runs of transitively overlapping spans."""

    def split_runs(sorted_spans: Column, max_ends: Column) -> Column:
        def mark_run_start(span: Column, i: Column) -> Column:
            return F.when((i == 0) | (span["start"] >= F.get(max_ends, i - 1)), i)

        def slice_runs(run_starts: Column) -> Column:
            def slice_run(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(run_starts, i + 1), F.size(sorted_spans))
                return F.slice(sorted_spans, start + 1, end - start)

            return F.transform(run_starts, slice_run)

        return let(
            F.array_compact(F.transform(sorted_spans, mark_run_start)), slice_runs
        )

    return let(
        spans,
        lambda s: let(
            prefix_scan(s["end"], F.greatest), lambda max_ends: split_runs(s, max_ends)
        ),
    )


def _select_best_spans(run: Column) -> Column:
    def add_rank(span: Column) -> Column:
        rank = (~span["certain"], -span["probability"], span["start"] - span["end"])
        return F.struct(F.struct(*rank).alias("rank"), span.alias("span"))

    def select_span(acc: Column, span: Column) -> Column:
        has_overlap = F.exists(acc, lambda other: _spans_overlap(other, span))
        return F.when(
            span["certain"] | ~has_overlap, F.array_append(acc, span)
        ).otherwise(acc)

    ranked_spans = F.sort_array(F.transform(run, add_rank))["span"]
    return F.sort_array(F.aggregate(ranked_spans, F.slice(run, 1, 0), select_span))

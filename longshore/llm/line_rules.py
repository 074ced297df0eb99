"""Line-level cleaning: remove non-prose lines, then flag documents that lost too much text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from longshore.llm.batches import iter_texts, limit_arrow_batch_size
from longshore.llm.documents import text_or_empty, expand_struct

REPEAT_WINDOW = 8
RULES = ("navigation", "boilerplate", "punctuation")

# Navigation labels match whole lines; boilerplate phrases match anywhere within a line.
MENU_LINES = (
    "home",
    "menu",
    "next",
    "previous",
    "read more",
    "learn more",
    "click here",
    "back to top",
    "skip to content",
    "log in",
    "sign in",
    "sign up",
    "share this",
    "contact us",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_SYMBOLS = b"#*$%&|<>"
_NOISE_CHARS = _SYMBOLS + b"^~=_{}\\"
_SEPARATORS = tuple(
    mark.encode() for mark in ("|", "·", "•", " > ", " / ", " › ", " » ")
)
# Whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…؟।]["'”’»)\]]*(?:\[\d+\])*(?:\s|$)|[。！？]"""
)

_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "removed_chars",
    *(f"n_{rule}_lines" for rule in RULES),
)
_METRICS_TYPE = pa.struct(
    [*((name, pa.int64()) for name in _COUNT_FIELDS), ("clean_text", pa.string())]
)


@dataclass(frozen=True)
class LineRules:
    """Rules for rejecting a line. The first matching rule is reported as the reason.

    - ``navigation``: the line is in ``menu_lines``, or separators such as ``|`` split it into three
      or more items averaging at most ``menu_item_words`` words.
    - ``boilerplate``: it has at most ``notice_words`` words and contains one of ``notice_phrases``.
    - ``punctuation``: the fraction of symbols and doubled ``!`` or ``?`` exceeds ``max_noise``, or
      it has no sentence terminator. Disable ``require_sentence`` for scripts that do not use one.
    """

    menu_lines: tuple[str, ...] = MENU_LINES
    menu_item_words: int = 4
    notice_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_words: int = 30
    max_noise: float = 0.15
    require_sentence: bool = True

    def failure(self, line: bytes, n_words: int, n_chars: int) -> str | None:
        """Return the first rule that a non-blank line violates, or ``None``."""
        text = line.decode(errors="replace")
        short_text = text.lower() if n_words <= self.notice_words else ""
        n_items = 1 + sum(map(line.count, _SEPARATORS))
        is_menu = n_items >= 3 and n_words <= n_items * self.menu_item_words
        if is_menu or short_text.strip(" \t\r.!…»>") in self.menu_lines:
            return "navigation"
        if short_text and any(phrase in short_text for phrase in self.notice_phrases):
            return "boilerplate"
        n_noise_chars = _count_occurrences(line, _NOISE_CHARS) + 2 * (
            line.count(b"!!") + line.count(b"??")
        )
        is_noisy = n_noise_chars > max(1, self.max_noise * n_chars)
        if is_noisy or (
            self.require_sentence and not _SENTENCE_END_PATTERN.search(text)
        ):
            return "punctuation"
        return None


def clean_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    max_loss: float = 0.4,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Remove lines that violate a rule and flag whether each document should be kept.

    Words are split on ASCII whitespace and lines on LF. No shuffle is needed. Adds:

    - ``clean_text``: the text with rejected lines removed. Blank lines are preserved.
    - ``n_<rule>_lines`` and ``removed_chars``: lines removed per rule, and word characters removed.
    - Metrics on the original text: ``n_words``; ``word_chars``, the code points in words;
      ``n_symbols``, occurrences of ``#*$%&|<>``; ``n_dup_lines``, non-blank lines that duplicate an
      earlier one; ``n_repeat_words``, words covered by any 8-gram that occurs more than once.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeated.
    - ``kept``: not ``base_failed``, and at most ``max_loss`` of the word characters were removed.

    A null or empty text gets zero for every count and is not kept. Rows are evaluated
    independently, so duplicates get the same result. Input columns with these names are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def measure_lines(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_clean_and_measure(text, rules) for text in iter_texts(texts)],
            _METRICS_TYPE,
        )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    base_failed = (n_words < min_words) | is_repetitive
    within_loss_limit = F.col("removed_chars") <= max_loss * F.col("word_chars")
    return expand_struct(docs, measure_lines(text_or_empty())).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _clean_and_measure(text: bytes, rules: LineRules) -> dict:
    counts = dict.fromkeys(_COUNT_FIELDS, 0)
    words, seen_lines, valid_lines = [], set(), []
    for line in text.split(b"\n"):
        if line_words := line.split():
            n_chars = len(line.translate(None, _IGNORED_BYTES))
            words += line_words
            counts["word_chars"] += n_chars
            counts["n_dup_lines"] += line in seen_lines
            seen_lines.add(line)
            if rule := rules.failure(line, len(line_words), n_chars):
                counts[f"n_{rule}_lines"] += 1
                counts["removed_chars"] += n_chars
                continue
        valid_lines.append(line)
    return counts | {
        "n_words": len(words),
        "n_symbols": _count_occurrences(text, _SYMBOLS),
        "n_repeat_words": _count_repeated_words(words),
        "clean_text": b"\n".join(valid_lines).decode(errors="replace"),
    }


def _count_occurrences(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words in repeated windows. Only windows with matching hashes are compared exactly."""
    windows = zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    hashes = np.fromiter(map(hash, windows), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    is_repeat = np.zeros(len(words), bool)
    first_starts = {}
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first_start = first_starts.setdefault(
            tuple(words[start : start + REPEAT_WINDOW]), start
        )
        if first_start != start:
            is_repeat[first_start : first_start + REPEAT_WINDOW] = True
            is_repeat[start : start + REPEAT_WINDOW] = True
    return int(is_repeat.sum())

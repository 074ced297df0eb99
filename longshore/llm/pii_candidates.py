"""Spark expressions that extract candidate PII spans and their features.

Each generator is a regex tuned for recall, and spans from different generators may overlap.
Lookbehinds and possessive quantifiers keep every pattern linear in the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from longshore.functions.evaluation import let

CONTEXT_CHARS = 40

# Context keywords that typically precede each kind of PII.
CUES = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|host|server|client|address|login|connect\\w*",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|tele\\w+|télé\\w+|call|mobile|cell|fax|text|móvil|handy",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|secret|password|passwd|key|apikey|bearer|credentials?|auth",
    "birthdate": "born|birth|birthday|dob|geboren|naissance|nacimiento",
}
KINDS = tuple(CUES)
# Keywords that precede, and units that follow, numbers or codes that are not PII.
HARMLESS_CUES = (
    "order|invoice|isbn|version|release[ds]?|build|section|serial|sku|part|model|tracking|ref|page"
    "|pages|commit|sha\\d*|md5|hash|checksum|digest|total|price|score|published|updated|population"
)
UNITS = "kg|km|m|ms|mb|gb|bytes|usd|eur|euros|dollars|people|units|items|times|years"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAIL_NAME = "[A-Za-z0-9._%+-]"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits and a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = (F.ascii(digit) - 48) * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
        total = F.aggregate(terms, F.lit(0), lambda a, b: a + b)
        return F.length(digits).between(12, 19) & (total % 10 == 0)

    return let(_extract_digits(value), is_valid)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(f"^{_BYTE}$"))


class CandidateGenerator(NamedTuple):
    """A PII regex. ``trigger`` prefilters texts, and matches that pass ``proves`` are certain."""

    kind: str
    trigger: str
    pattern: str
    proves: Callable[[Column], Column] = lambda _: F.lit(False)


GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAIL_NAME})){_MAIL_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "email",
        r"at[\])]|dot[ \])]",
        rf"(?<!{_MAIL_NAME}){_MAIL_NAME}++(?: ?[\[(]at[\])] ?| at (?=[\w.-]++ ?[\[( ]dot))"
        rf"[A-Za-z0-9-]++(?:{_SPELLED_DOT}[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+", passes_luhn),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<!\w)(?:(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,3}|\d{9,11})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<!\w)(?:\+\d{1,3} )?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    ),
    CandidateGenerator("ssn", "[0-9]", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{16,}+",
    ),
    CandidateGenerator(
        "birthdate",
        "[0-9]",
        r"(?<![\w.])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\w)",
    ),
)


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with ``merge``, in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, merge(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(powers, array.cast("array<int>"), scan_step)

    return let(values, scan)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a non-null text column.

    Each has ``start`` and ``end`` as zero-based code point offsets, ``kind`` as an index into
    ``KINDS``, a ``certain`` flag and integer ``features``.
    """
    matches_by_trigger = (
        F.when(
            text.rlike(trigger),
            F.concat(*(_find_matches(text, generator) for generator in group)),
        )
        for trigger, group in groupby(GENERATORS, lambda generator: generator.trigger)
    )

    def add_features(match: Column) -> Column:
        fields = (
            match[name].alias(name) for name in ("start", "kind", "end", "certain")
        )
        return F.struct(*fields, _features(match).alias("features"))

    return F.transform(
        F.flatten(F.array_compact(F.array(*matches_by_trigger))), add_features
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find regex matches, deriving offsets from match and gap lengths as Spark reports none."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column, contexts: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                end.alias("end"),
                generator.proves(values[i]).alias("certain"),
                values[i].alias("value"),
                *(contexts[i][side].alias(side) for side in ("before", "after")),
                F.right(gaps[i], F.lit(2)).alias("gap_before"),
                F.left(gaps[i + 1], F.lit(2)).alias("gap_after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda a, b: a + b)
        return let(
            _extract_contexts(values, gaps),
            lambda contexts: F.transform(
                ends, lambda end, i: build_match(end, i, contexts)
            ),
        )

    def locate_if_any(values: Column) -> Column:
        matches = let(
            F.split(text, generator.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_if_any)


def _extract_contexts(values: Column, gaps: Column) -> Column:
    """Return the ``CONTEXT_CHARS`` characters before and after each match, including other matches.

    Taking a substring would rescan the text from the start for every match, so adjacent matches
    and gaps are truncated and concatenated instead. Matches are never empty, so ``CONTEXT_CHARS``
    neighbours are always enough.
    """
    width = F.lit(CONTEXT_CHARS)

    def build_contexts(tails: Column, heads: Column) -> Column:
        def build_context(_: Column, i: Column) -> Column:
            lookback = F.least(i, width)
            preceding = F.array_join(F.slice(tails, i - lookback + 1, lookback), "")
            following = F.array_join(F.slice(heads, i + 2, width), "")
            return F.struct(
                F.right(F.concat(preceding, gaps[i]), width).alias("before"),
                F.left(F.concat(gaps[i + 1], following), width).alias("after"),
            )

        return F.transform(values, build_context)

    tails = F.transform(
        values, lambda value, i: F.right(F.concat(gaps[i], value), width)
    )
    heads = F.transform(
        values, lambda value, i: F.left(F.concat(value, gaps[i + 1]), width)
    )
    return let(tails, lambda t: let(heads, lambda h: build_contexts(t, h)))


def _features(match: Column) -> Column:
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def follows_cue(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"
        )

    has_kind_cue = F.coalesce(
        *(F.when(kind == i, follows_cue(c)) for i, c in enumerate(CUES.values()))
    )
    format_features = [
        *(kind == i for i in range(len(KINDS))),
        F.length(value),
        *(
            count(pattern)
            for pattern in ("[0-9]", "[a-z]", "[A-Z]", " ", "-", "[.]", ":")
        ),
        count(r"[(\[]"),
        F.size(F.array_distinct(F.split(value, ""))),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "^0*", 0)),
        passes_luhn(value),
        value.rlike(r"^\(?0"),
        value.startswith("+"),
        value.rlike("^(?:AKIA|gh[pos]_|sk[_-]|xox[bp]-|eyJ)"),
        value.rlike("(?:com|org|net|edu|de|fr|es|io)$"),
    ]
    context_features = [
        has_kind_cue,
        follows_cue(HARMLESS_CUES),
        before.rlike(r"""[:=] ?["']?\z"""),
        # Whether the value is part of a longer token. Adjacent matches count as list items instead.
        match["gap_before"].rlike(r"(?:[$€£#/]|\w[.,-]?)\z"),
        match["gap_after"].rlike(r"^[.,/-]?\w"),
        after.rlike(rf"(?i)^ ?(?:{UNITS})\b"),
    ]
    return F.array(
        *(feature.cast("int") for feature in format_features + context_features)
    )

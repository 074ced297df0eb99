"""Synthetic training data for the span model, for use when no annotated corpus is available.

Every value is generated from one of the templates below. Placeholders in braces specify an
alphabet and a length: ``{#4}`` expands to four random digits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NEUTRAL_PREFIXES = [
    "",
    "and the ",
    "it was ",
    "see below. ",
    "Notes:\n",
    "mit der ",
    "pour la ",
    "y el ",
]
_ID_PREFIXES = [
    "order ",
    "invoice no. ",
    "serial number ",
    "tracking ref ",
    "ISBN ",
    "SKU: ",
    "#",
]
_HASH_PREFIXES = [
    "commit ",
    "sha256: ",
    "checksum = ",
    "the md5 hash is ",
    "https://example.com/",
]
_DATE_PREFIXES = [*_NEUTRAL_PREFIXES, "published ", "updated on ", "released "]
_VERSION_PREFIXES = ["version ", "build ", "section ", "v", "release "]
_SUFFIXES = [
    "",
    ".",
    ", and",
    " in the",
    "\n",
    ") or",
    '" und',
    "!! DE",
    " pour",
    "; y",
]

_CARD_TEMPLATES = [
    "{#16}",
    "{#4} {#4} {#4} {#4}",
    "{#4}-{#4}-{#4}-{#4}",
    "{#4}.{#4}.{#4}.{#4}",
]
_PHONE_TEMPLATES = [
    "({#3}) {#3}-{#4}",
    "{#3}-{#3}-{#4}",
    "{#3}.{#3}.{#4}",
    "0{#1} {#2} {#2} {#2} {#2}",
]
_LOCAL_PHONE_TEMPLATES = [
    "{#10}",
    "{#3}-{#4}",
    "{#3} {#3} {#3}",
    "0{#2} {#7}",
    "0{#3}/{#6}",
]
_DATE_TEMPLATES = ["19{#2}-0{#1}-1{#1}", "1{#1}/0{#1}/19{#2}", "2{#1}.0{#1}.20{#2}"]
_TOKEN_TEMPLATES = ["{x32}", "{x40}", "{x64}", "{w20}", "{w40}", "{X40}"]
_API_KEY_TEMPLATES = ["AKIA{A12}{#4}", "ghp_{w36}", "sk_live_{w24}", "xoxb-{#12}-{w24}"]

# Each entry is (PII kind or None for a hard negative, value templates, prefixes, suffixes).
TEMPLATE_FAMILIES = (
    (
        "email",
        ["{a6} [at] {a7} [dot] com", "{a5}.{a4}(at){a6}.org"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        "email",
        ["{a6} at {a7} dot com", "{a4} at {a5} dot net"],
        ["mail ", "", "to "],
        _SUFFIXES,
    ),
    (
        None,
        ["look at the dot {a5}", "aim at one dot {a4}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        "ip",
        ["2001:db8:{x4}:{x4}:{x4}:{x3}:{x4}:{x4}", "fe80::{x4}:{x4}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ["1{#1}:{#2}:{#2}", "{#1}:{#2}:{#2}", "{#2}:{#2}:{#2}:{#3}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ["{#2}.{#1}.1{#4}.{#3}", "{#1}.{#2}.9{#2}.{#1}"],
        _VERSION_PREFIXES + _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    ("card", _CARD_TEMPLATES, _NEUTRAL_PREFIXES, _SUFFIXES),
    (
        "card",
        [*_CARD_TEMPLATES, "{#15}", "{#4} {#6} {#5}"],
        ["card ", "Visa: ", "my card is "],
        _SUFFIXES,
    ),
    (
        None,
        [*_CARD_TEMPLATES, *_PHONE_TEMPLATES, "{#3}-{#2}-{#4}", "{A2}{#18}"],
        _ID_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ["{#12}", "1{#12}", "{#14}", "{#15}", "{#18}", "{#24}", "+{#5}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ["{#15} {#17}", "{#12}-{#14}", "{#20} {#5}", "{#7} {#7} {#12}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (None, ["{#16}", "{#10}", "{#9}"], ["3.", "0.", "$", "total "], _SUFFIXES),
    (
        None,
        ["{#6}0000000000", "{#1} {#2} {#1} {#3} {#2} {#1} {#2} {#4}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ["{#16}", "{#3}.{#3}.{#3}", "{#3} {#3} {#3}"],
        _NEUTRAL_PREFIXES,
        [" bytes", " people", " km"],
    ),
    (
        "phone",
        [*_PHONE_TEMPLATES, "+1 ({#3}) {#3}-{#4}", "+{#2} {#3}-{#3}-{#4}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        "phone",
        _PHONE_TEMPLATES + _LOCAL_PHONE_TEMPLATES,
        ["call ", "Tel.: ", "phone number is ", "Fax "],
        _SUFFIXES,
    ),
    (
        None,
        [*_LOCAL_PHONE_TEMPLATES[:3], "19{#2}-20{#2}", "{#2}-{#2}", "{#2}.{#2}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ["{#2} {#3}", "{#3}.{#2}", "{#2}.{#6}", "{#2} {#2} {#2}", "{#9}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ["9{#2}.{#3}.{#2}.{#3}", "{#3}.8{#2}.{#3}.{#2}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    ("ssn", ["{#3}-{#2}-{#4}"], _NEUTRAL_PREFIXES, _SUFFIXES),
    (
        "ssn",
        ["{#3}-{#2}-{#4}", "{#3} {#2} {#4}", "{#9}"],
        ["SSN: ", "taxpayer no "],
        _SUFFIXES,
    ),
    (
        "iban",
        ["DE{#20}", "GB{#2} {A4} {#4} {#4} {#4} {#2}"],
        [*_NEUTRAL_PREFIXES, "IBAN: "],
        _SUFFIXES,
    ),
    (
        "secret",
        _TOKEN_TEMPLATES,
        ['token = "', "api_key=", "password: ", "Bearer ", "SECRET = '"],
        _SUFFIXES,
    ),
    ("secret", _API_KEY_TEMPLATES, [*_NEUTRAL_PREFIXES, "key: "], _SUFFIXES),
    (None, _TOKEN_TEMPLATES, _HASH_PREFIXES + _NEUTRAL_PREFIXES, _SUFFIXES),
    (
        None,
        ["{a7}-{a5}-20{#2}-{a4}", "{a9}_{a6}_{#2}", "{a16}{#1}"],
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        "birthdate",
        _DATE_TEMPLATES,
        ["born ", "DOB: ", "date of birth ", "geboren am "],
        _SUFFIXES,
    ),
    (None, _DATE_TEMPLATES, _DATE_PREFIXES, _SUFFIXES),
)

_ALPHABETS = {
    "#": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "w": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6000
) -> DataFrame:
    """Generate deterministic rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``)."""

    def hash_id(*salts: Column) -> Column:
        return F.pmod(F.xxhash64("id", *salts), F.lit(1 << 30)).cast("int")

    family_index = (F.col("id") % len(TEMPLATE_FAMILIES)).cast("int")

    def pick_option(field_index: int) -> Column:
        options = F.split(
            F.lit(["\0".join(row[field_index]) for row in TEMPLATE_FAMILIES])[
                family_index
            ],
            "\0",
        )
        return options[hash_id(F.lit(field_index)) % F.size(options)]

    def fill_placeholder(token: Column, i: Column) -> Column:
        cases = (
            F.when(token.startswith("{" + name), charset)
            for name, charset in _ALPHABETS.items()
        )
        alphabet = F.coalesce(*cases)
        positions = F.sequence(
            F.lit(1), F.regexp_extract(token, "[0-9]+", 0).cast("int")
        )
        chars = F.transform(
            positions,
            lambda n: F.substr(
                alphabet, hash_id(i, n) % F.length(alphabet) + 1, F.lit(1)
            ),
        )
        return F.when(token.startswith("{"), F.array_join(chars, "")).otherwise(token)

    parts = spark.range(num_examples, numPartitions=4).select(
        F.lit([row[0] for row in TEMPLATE_FAMILIES])[family_index].alias("kind"),
        F.array_join(
            F.transform(F.split(pick_option(1), r"(?=\{)|\}"), fill_placeholder), ""
        ).alias("value"),
        pick_option(2).alias("before"),
        pick_option(3).alias("after"),
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        F.concat("before", "value", "after").alias("text"),
        F.when(F.col("kind").isNotNull(), F.array(span))
        .otherwise(F.array())
        .alias("spans"),
    )

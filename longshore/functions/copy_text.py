"""Encode and parse the COPY text format: delimiter, null marker and backslash escapes.

It resembles CSV but has no quoting, so Spark's CSV reader and writer cannot handle it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format options used by this library's COPY statements for every load.
DELIMITER = ";"
NULL_MARKER = "NULL"
LINE_END = "\n"

# Spark's text reader strips this character from the start of a file.
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class Dialect(NamedTuple):
    """A COPY writer's null marker and escape letters for control characters.

    ``forms`` maps type names to additional regex patterns that values must match. If it is
    non-empty, fields of every type are unescaped first.
    """

    null_marker: str
    letters: Mapping[str, str]
    forms: Mapping[str, str] = {}


# Dialects for loading into and unloading from a database. The database does not escape the string
# "NULL", so unloads need its default null marker to distinguish that string from a null value.
LOAD_DIALECT = Dialect(NULL_MARKER, {"n": "\n", "r": "\r"})
UNLOAD_DIALECT = Dialect(
    "\\N", {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}
)
# Like UNLOAD_DIALECT, but accepts only the database's canonical output format for these types.
CANONICAL_UNLOAD_DIALECT = UNLOAD_DIALECT._replace(
    forms={
        "boolean": "[tf]",
        "binary": r"\\x[0-9a-f]*",
        "timestamp": r"\S+ [\d:.]+[+-](?:0\d|1[0-5])(?::[0-5]\d)?",
    }
)

# Matches a field with no raw line breaks or dangling backslashes.
VALID_FIELD_PATTERN = rf"[^{DELIMITER}\\\n\r]*+(?:\\[^\n\r][^{DELIMITER}\\\n\r]*+)*+"

_ESCAPES = {"\\": r"\\", DELIMITER: "\\" + DELIMITER, "\n": r"\n", "\r": r"\r"}
_NEXT_FIELD_PATTERN = rf"(?s)\G((?:[^{DELIMITER}\\]+|\\.)*+){DELIMITER}"


def escape(text: Column) -> Column:
    """Escape backslashes, delimiters and line breaks within a field."""
    for character, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return text


def escape_string(text: Column) -> Column:
    """Escape arbitrary strings, including those equal to the null marker.

    Checks for each character before replacing it, because Spark's ``contains`` is several times
    faster than ``replace`` and replacing the empty string is a no-op.
    """
    result = text
    for character, escaped in _ESCAPES.items():
        search = F.when(text.contains(character), character).otherwise("")
        result = F.replace(result, search, F.lit(escaped))
    return F.when(text == NULL_MARKER, "\\" + NULL_MARKER).otherwise(result)


def join_fields(fields: Iterable[Column]) -> Column:
    """Join already escaped fields into one line, without a line terminator."""
    return F.concat_ws(
        DELIMITER, *(F.coalesce(field, F.lit(NULL_MARKER)) for field in fields)
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields without unescaping them."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(DELIMITER)), F.lit(_NEXT_FIELD_PATTERN), 1
    )
    return F.when(line.contains("\\" + DELIMITER), regex_fields).otherwise(
        F.split(line, DELIMITER)
    )


def count_matching_fields(line: Column, patterns: Sequence[str]) -> Column:
    """Count the leading fields that match their patterns, stopping at the first mismatch."""
    prefix_pattern = "".join(
        f"(?:{pattern}{DELIMITER}" for pattern in patterns
    ) + ")?" * len(patterns)
    matched_prefix = F.regexp_extract(
        F.concat(line, F.lit(DELIMITER)), rf"\A{prefix_pattern}", 0
    )
    return F.regexp_count(matched_prefix, F.lit(_NEXT_FIELD_PATTERN))


def unescape(field: Column, dialect: Dialect = LOAD_DIALECT) -> Column:
    r"""Unescape a field from left to right, so ``\\n`` becomes a backslash followed by ``n``."""

    def unescape_part(part: Column) -> Column:
        for letter, character in dialect.letters.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(character))
        return F.replace(part, F.lit("\\"))

    unescaped_parts = F.transform(F.split(field, re.escape(r"\\")), unescape_part)
    return (
        F.when(~field.contains("\\"), field)
        .when(~field.contains(r"\\"), unescape_part(field))
        .otherwise(F.array_join(unescaped_parts, "\\"))
    )


def has_line_break(text: Column) -> Column:
    """Check whether the text contains a raw LF or CR."""
    return text.contains("\n") | text.contains("\r")


def has_bad_escape(line: Column) -> Column:
    """Check whether a line contains a raw line break or ends in a dangling backslash."""
    has_dangling_backslash = line.endswith("\\") & F.replace(
        line, F.lit(r"\\")
    ).endswith("\\")
    return has_line_break(line) | has_dangling_backslash

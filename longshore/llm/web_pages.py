"""Extract the host and visible text from raw web pages."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from longshore.llm.batches import iter_texts

# HTML elements that begin a new line.
BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol option p pre section table td th title tr ul"
).split()

_HIDDEN_CONTENT_PATTERN = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)"
)
_BLOCK_TAG_PATTERN = re.compile(rf"(?i)</?(?:{'|'.join(BLOCK_TAGS)})(?:[\s/][^<>]*)?>")
_TAG_PATTERN = re.compile(r"</?[A-Za-z!?][^<>]*>")
_URL_AUTHORITY_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def url_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if absent."""
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _URL_AUTHORITY_PATTERN, 1)), F.lit(".")),
        F.lit(""),
    )


def visible_text(page: Column) -> Column:
    """Extract visible text as trimmed, non-empty lines. A null page yields an empty string."""

    @F.arrow_udf("string")
    def visible_lines(pages: pa.Array) -> pa.Array:
        return pa.array(map(_extract_visible_text, iter_texts(pages)), pa.string())

    return visible_lines(F.coalesce(page.cast("string"), F.lit("")))


def _extract_visible_text(page: bytes) -> str:
    visible_html = _HIDDEN_CONTENT_PATTERN.sub("", page.decode(errors="replace"))
    text = html.unescape(
        _TAG_PATTERN.sub("", _BLOCK_TAG_PATTERN.sub("\n", visible_html))
    )
    return "\n".join(filter(None, map(str.strip, text.split("\n"))))

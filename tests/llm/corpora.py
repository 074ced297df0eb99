"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with operator output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row results count score Spans kept rate fingerprint n_words n_lines shuffle_key copy_no "
    "lang_pred clean_text label boilerplate _salt odd.`name"
).split()


def prose(seed, words=60):
    """Generate sentences of random words. Different seeds produce no overlapping passages."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
        for _ in range(words)
    ]
    return " ".join(token + "." * (i % 10 == 9) for i, token in enumerate(tokens))


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows. The last two fields are optional."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    records = [
        dict(zip(SCHEMA.names, (*row, len(row[1] or "")))) for row in padded_rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def make_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


LONG_TEXT = "\n".join(prose(f"long {line}", 500) for line in range(260))

EDGE_CASE_ROWS = [
    (1, prose(1)),
    (1, prose(1)),
    (2, None, None, None),
    (3, ""),
    (4, " \n\t "),
    (None, prose(2)),
    (None, None, None, None),
    (5, LONG_TEXT),
    (6, prose(3)),
    (6, prose(4)),
    (-7, "Ünï côde 😀 \x00 ΣΊΣΥΦΟΣ İ " + prose(5)),
]


def make_edge_case_documents(spark):
    """Create documents with nulls, empty and long texts, duplicate rows and IDs, and conflicting columns."""
    escaped_names = (name.replace("`", "``") for name in CONFLICTING_COLUMNS)
    return documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'own' AS `{name}`" for name in escaped_names)
    )

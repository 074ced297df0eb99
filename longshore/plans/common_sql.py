"""DuckDB SQL fragments shared by the reference queries, independent of the Spark code."""

from __future__ import annotations

AMOUNT_TOTAL = "coalesce(sum(amount), 0)::DECIMAL(22,2)"


def fnv(text: str, *, xor_first: bool = False, signed: bool = True) -> str:
    """Build SQL for a 32-bit FNV hash over the low byte of each UTF-16 code unit."""
    low_bytes = f"""flatten([
        if(c > 65535, [((c - 65536) >> 10) & 255, c & 255], [c & 255])
        FOR c IN [unicode(s) FOR s IN regexp_extract_all({text}, '(?s).')]
    ])::BIGINT[]"""
    hash_step = (
        "xor(h, b) * 16777619 % 4294967296"
        if xor_first
        else "xor(h * 16777619 % 4294967296, b)"
    )
    unsigned_hash = (
        f"list_reduce({low_bytes}, lambda h, b: {hash_step}, 2166136261::BIGINT)"
    )
    return (
        f"(xor({unsigned_hash}, 2147483648) - 2147483648)" if signed else unsigned_hash
    )


def segment(text: str, segments: int, **fnv_options: bool) -> str:
    """Build SQL that maps a key's text to its segment, or to 0 if the key is null."""
    return f"coalesce(({fnv(text, **fnv_options)} % {segments} + {segments}) % {segments}, 0)::INTEGER"


def escape_copy_field(text: str) -> str:
    """Build SQL that escapes text as a COPY field."""
    escaped = text
    for old, new in (
        ("'\\'", r"\\"),
        ("';'", r"\;"),
        ("chr(10)", r"\n"),
        ("chr(13)", r"\r"),
    ):
        escaped = f"replace({escaped}, {old}, '{new}')"
    return rf"if({text} = 'NULL', '\NULL', {escaped})"


def line(*fields: str) -> str:
    """Build SQL that concatenates already escaped fields into a COPY line."""
    return (
        "concat_ws(';', "
        + ", ".join(f"coalesce(({f})::VARCHAR, 'NULL')" for f in fields)
        + ")"
    )


def try_parse_date(text: str) -> str:
    """Build SQL that parses text as a yyyy-MM-dd date, returning null if it is invalid."""
    matches_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'"
    )
    return f"if({matches_format}, try_cast({text} AS DATE), NULL)"


def json_kind(path: str) -> str:
    """Build SQL for the JSON type at ``path`` in ``doc``. A missing key also has type NULL."""
    return f"coalesce(json_type(doc, '$.{path}'), 'NULL')"


def json_is_id(path: str) -> str:
    """Build SQL that checks whether ``path`` in ``doc`` is missing, null or a 64-bit integer."""
    fits_bigint = (
        f"try_cast(json_extract_string(doc, '$.{path}') AS BIGINT) IS NOT NULL"
    )
    json_type = json_kind(path)
    return f"({json_type} = 'NULL' OR ({json_type} IN ('BIGINT', 'UBIGINT') AND {fits_bigint}))"


def json_is_number(path: str) -> str:
    """Build SQL that checks whether ``path`` in ``doc`` is missing, null or a number."""
    return f"{json_kind(path)} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"


def json_value(path: str, data_type: str = "VARCHAR") -> str:
    """Build SQL that extracts the value at ``path`` in ``doc`` as ``data_type``."""
    return f"try_cast(json_extract_string(doc, '$.{path}') AS {data_type})"


# All records, with the payload as doc if it is a JSON object. Duplicate keys keep the last value.
MESSAGES = """(
    SELECT *, CASE WHEN NOT json_valid(msg_value) THEN NULL
                   WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END AS sent,
           json_keys(sent) AS sent_keys, json_extract(sent, '$.*') AS sent_values,
           '{' || array_to_string([
               to_json(sent_keys[i]) || ':' || coalesce(sent_values[i], 'null')
               FOR i IN generate_series(1, len(sent_keys))
               IF NOT list_contains(sent_keys[i + 1:], sent_keys[i])
           ], ',') || '}' AS doc
    FROM topic_records
)"""

# Rejection reason for a MESSAGES record whose doc is null.
NON_OBJECT_REASON = r"""CASE
    WHEN regexp_full_match(coalesce(msg_value, ''), '[ \t\n\r]*') THEN 'empty'
    WHEN json_valid(msg_value) THEN 'not_object'
    ELSE 'malformed'
END"""

# All delivered COPY lines, with their validation status and any fields that could be parsed.
DECODED_LINES = rf"""(
    WITH split AS (
        SELECT *, regexp_extract_all(line_text || ';', '(?s)((?:[^;\\]|\\.)*);', 1) AS f
        FROM copy_lines
    ), parsed AS (
        SELECT *,
            if(regexp_full_match(f[1], '-?\d+'), try_cast(f[1] AS BIGINT), NULL) AS posting_id,
            if(regexp_full_match(f[2], '-?\d+'), try_cast(f[2] AS BIGINT), NULL) AS account_id,
            {try_parse_date("f[3]")} AS posted_on,
            if(regexp_full_match(f[4], '-?\d{{1,10}}\.\d\d'), try_cast(f[4] AS DECIMAL(12,2)), NULL)
                AS amount,
            if(f[5] = 'NULL', NULL, array_to_string([
                CASE WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13)
                     ELSE regexp_replace(t, '^\\', '') END
                FOR t IN regexp_extract_all(f[5], '(?s)\\.|[^\\]+')
            ], '')) AS memo
        FROM split
    )
    SELECT *, CASE
        WHEN regexp_matches(line_text, '[\n\r]')
            OR NOT regexp_full_match(line_text, '(?s)(?:[^\\]|\\.)*') THEN 'bad_escape'
        WHEN len(f) <> 5 THEN 'field_count'
        WHEN posting_id IS NULL AND f[1] <> 'NULL' THEN 'bad_posting_id'
        WHEN account_id IS NULL AND f[2] <> 'NULL' THEN 'bad_account_id'
        WHEN posted_on IS NULL AND f[3] <> 'NULL' THEN 'bad_posted_on'
        WHEN amount IS NULL AND f[4] <> 'NULL' THEN 'bad_amount'
        ELSE 'ok' END AS status
    FROM parsed
)"""

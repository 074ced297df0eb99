"""Input tables with edge cases the jobs must handle: nulls, extreme values and many duplicates.

The malformed messages and lines in this module are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa

from tests.building import EDGE_CASE_STRINGS


class TableInvariants(NamedTuple):
    """Rows with the same ``key`` are duplicates; ``key`` and ``filled`` columns are non-null."""

    key: str = ""
    filled: str = ""
    repeats: bool = True


TABLE_INVARIANTS = {
    "topic_records": TableInvariants("topic partition_no msg_offset", "appended_at"),
    "offset_commits": TableInvariants(
        filled="group_name topic partition_no from_offset until_offset committed_at"
    ),
    "accounts": TableInvariants("account_id", repeats=False),
    "account_updates": TableInvariants("update_id"),
    "postings": TableInvariants("posting_id", "extract_no"),
    "typed_rows": TableInvariants("row_id", repeats=False),
    "copy_lines": TableInvariants("file_name line_no", "line_text", repeats=False),
    "stored_postings": TableInvariants(filled="posting_id load_id stored_segment"),
    "load_attempts": TableInvariants(
        "load_id partition_no attempt_no",
        "target_table route started_at rows_sent rows_loaded task_seconds timed_out",
    ),
    "unload_lines": TableInvariants("line_id", "segment_no line_text", repeats=False),
    "customer": TableInvariants("c_custkey", repeats=False),
    "orders": TableInvariants("o_orderkey", repeats=False),
    "lineitem": TableInvariants(filled="l_orderkey"),
    "events": TableInvariants(filled="event_id"),
    "documents": TableInvariants("doc_id", repeats=False),
    "pages": TableInvariants("page_id", repeats=False),
}

_MESSAGES = [
    *(
        '{"id":1,"id":"x"}',
        '{"id":"x","id":2,"amount":true,"amount":1}',
        '{"payment_id":"1"}',
    ),
    *(
        '{"id":9223372036854775808}',
        '{"id":1.0}',
        '{"id":01}',
        '{"amount":""}',
        '{"ts":5}',
    ),
    *('{"id":1} x', "{}{}", " null ", "[]", "{'id':1}", '\n{\r\n"id" :\t3 }\n'),
    *(
        '{"name":[1,"a",{"b":null}]}',
        '{"":1}',
        '{"a.b":{"c[":[[1],[2.5]]}}',
        '{"e":{}}',
    ),
    *(
        '{"Id":1,"ID":"x","`":2,"😀":3}',
        '{"error":1,"values":[1],"reason":2,"msg_value":3}',
    ),
    *('{"device":{"os":5},"tags":[1,null,[1],{"k":"v"}]}', '{"device":[],"tags":{}}'),
    *('{"device":{"build":1.5}}', '{"tags":""}', '{"ts":"2025-06-31T00:00:00Z"}'),
]
_LINES = [
    *(
        "1;2;2025-01-01;1.00;a\nb",
        "007;-0;0001-01-01;-0.00;",
        "NULL;NULL;NULL;NULL;NULL",
        ";;;;",
    ),
    *(
        "1;99999999999999999999;2025-01-01;1.00;x",
        r"1;2;9999-12-31;9999999999.99;\\n\\\n",
        "1;-5",
    ),
    *(
        r"\1;\N;2025-03-09 02:30:00.5-15:59;1\.00;t;\\x;\\N\v",
        "\\N;" * 6 + "NULL\n" + "\\N;" * 6,
    ),
    *(
        rf"1;2;2025-01-01{time};\N;f;\N;"
        for time in ("T00:00:00+03", " 00:00:00+16", " 00:00:00Z")
    ),
    *(
        rf"1;2;\N;\N;{rest};x"
        for rest in (r"T;\N", r"true;\N", r"\t;\N", r"f;\\xAB", r"f;\\xa")
    ),
]
_TIMES = [
    datetime(1, 1, 2),
    datetime(2025, 3, 9, 2, 30),
    datetime(9999, 12, 29, 0, 0, 0, 999000),
]
_EDGE_CASES_BY_COLUMN = {
    "msg_value": _MESSAGES,
    "line_text": _LINES + EDGE_CASE_STRINGS,
    "credit_limit": [
        "+1.005",
        "-0.004",
        "9999999999.995",
        "0" * 50 + "1",
        " 1 ",
        "1e2",
        "",
    ],
    "rows_sent": [0, -1, 2**50],
    "rows_loaded": [0, -1, 2**50],
    "l_extendedprice": [0.0] * 99 + [math.nan],
    "c_tags": [EDGE_CASE_STRINGS],
    "c_map": [[(text, 1) for text in EDGE_CASE_STRINGS]],
    "c_struct": [{"a": text} for text in EDGE_CASE_STRINGS],
}


def with_edge_case_rows(table_name: str, table: pa.Table) -> pa.Table:
    """Return a shuffled copy of the table with nulls and edge-case values injected.

    If the table allows duplicates, they make up about a third of the result.
    """
    if table_name not in TABLE_INVARIANTS:
        return table
    rng, (key_cols, required_cols, allow_duplicates) = (
        random.Random(table_name),
        TABLE_INVARIANTS[table_name],
    )
    key_cols, rows = key_cols.split(), table.to_pylist()
    for field in table.schema:
        values = _EDGE_CASES_BY_COLUMN.get(field.name) or _edge_case_values(field.type)
        null_rate = 0 if field.name in (*key_cols, *required_cols.split()) else 0.08
        edge_case_rate = 0.01 if field.name in (*key_cols, "extract_no") else 0.2
        for row in rows:
            if rng.random() < null_rate:
                row[field.name] = None
            elif rng.random() < edge_case_rate:
                row[field.name] = rng.choice(values)
    if key_cols:
        rows = list({tuple(map(row.get, key_cols)): row for row in rows}.values())
    if allow_duplicates:
        rows += [rows[len(rows) // 2]] * (len(rows) // 2) + rng.sample(rows, 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def _edge_case_values(data_type: pa.DataType) -> list:
    if pa.types.is_integer(data_type):
        limit = 2 ** (data_type.bit_width - 1)
        return [0, -1, limit - 2, -limit]
    if pa.types.is_floating(data_type):
        return [
            0.0,
            -0.0,
            math.nan,
            math.inf,
            -math.inf,
            1e16,
            1e-30,
            0.005,
            2.675,
            86_400.0,
        ]
    if pa.types.is_decimal(data_type):
        return [
            Decimal(text)
            for text in ("9999999999.99", "-9999999999.99", "0.00", "-0.05")
        ]
    if pa.types.is_date(data_type):
        return [date(1, 1, 1), date(1500, 3, 1), date(1969, 12, 31), date(9999, 12, 31)]
    if pa.types.is_timestamp(data_type):
        return [time.replace(tzinfo=UTC if data_type.tz else None) for time in _TIMES]
    if pa.types.is_boolean(data_type):
        return [True, False]
    return (
        EDGE_CASE_STRINGS if data_type in (pa.string(), pa.large_string()) else [None]
    )

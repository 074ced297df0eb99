"""DuckDB SQL for the expected results of the COPY text jobs."""

from longshore.plans.common_sql import DECODED_LINES, escape_copy_field, line


def _format_float(value: str, max_digits: int, data_type: str) -> str:
    """Build SQL for the shortest round-trip string, in scientific notation outside [0.001, 1e7)."""
    exprs = (f"printf('%.{precision}e', {value})" for precision in range(1, max_digits))
    shortest = ", ".join(
        f"if(try_cast({e} AS {data_type}) = {value}, {e}, NULL)" for e in exprs
    )
    return rf"""CASE
        WHEN isnan({value}) THEN 'NaN'
        WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
        WHEN {value} = 0 OR abs({value}) >= 0.001::{data_type} AND abs({value}) < 1e7
            THEN {value}::VARCHAR
        ELSE regexp_replace(coalesce({shortest}), 'e\+?(-?)0*', 'E\1')
    END"""


def _format_timestamp(value: str) -> str:
    return f"regexp_replace(strftime({value}, '%Y-%m-%d %H:%M:%S.%f'), '0{{1,5}}$', '')"


def _format_array(array_expr: str, element_expr: str) -> str:
    formatted_elements = f"[coalesce({element_expr}, 'NULL') FOR e IN {array_expr}]"
    return f"'{{' || array_to_string({formatted_elements}, ',') || '}}'"


_SCALAR_LINE = line(
    "row_id",
    escape_copy_field("c_string"),
    *("c_bool", "c_byte", "c_short", "c_int", "c_long"),
    _format_float("c_float", 9, "FLOAT"),
    _format_float("c_double", 17, "DOUBLE"),
    *("c_decimal", "c_date", _format_timestamp("c_ntz")),
    _format_timestamp("make_timestamp(epoch_us(c_ts))") + " || '+00:00'",
)

_NESTED_LINE = line(
    "row_id",
    escape_copy_field(r"('\x' || hex(c_binary))"),
    _format_array("c_array", "e::VARCHAR"),
    escape_copy_field(
        _format_array(
            "c_tags", r"""'"' || replace(replace(e, '\', '\\'), '"', '\"') || '"'"""
        )
    ),
    escape_copy_field("to_json(c_map)::VARCHAR"),
    escape_copy_field("to_json(c_struct)::VARCHAR"),
)

_CONVERTED_LINE = line(
    "posting_id",
    escape_copy_field("branch"),
    r"strftime(posted_at, '%d.%m.%Y\;%H:%M')",
    "(amount * 100)::BIGINT",
)

COPY_ENCODE_SCALARS = f"SELECT row_id, {_SCALAR_LINE} AS line FROM typed_rows"

COPY_ENCODE_NESTED = f"SELECT row_id, {_NESTED_LINE} AS line FROM typed_rows"

COPY_ENCODE_OVERRIDES = f"SELECT posting_id, {_CONVERTED_LINE} AS line FROM postings"

COPY_EXPORT_LONG_TEXT = f"""
SELECT 'documents' AS table_name,
       {line("doc_id", escape_copy_field("text"), escape_copy_field("lang"), escape_copy_field("source"), "n_chars")} AS line
FROM documents
UNION ALL
SELECT 'pages', {line("page_id", escape_copy_field("url"), escape_copy_field("html"))} FROM pages
"""

COPY_TEXT_READ = f"""
SELECT file_name, line_no, status,
       if(status = 'ok', COLUMNS(['posting_id', 'account_id', 'posted_on', 'amount', 'memo']), NULL)
FROM {DECODED_LINES}
"""

ORDERED_EXPORT = """
SELECT row_number() OVER (ORDER BY posted_at NULLS LAST, posting_id) AS line_rank,
       posting_id, posted_at, memo
FROM postings
"""

BROKEN_LINE_REPAIR = r"""
WITH numbered AS (
    SELECT *, count_if(regexp_matches(line_text, '^(\d+|NULL);'))
                  OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
    FROM copy_lines
)
SELECT file_name, min(line_no) AS first_line_no, count(*) AS line_count,
       string_agg(line_text, '\n' ORDER BY line_no) AS record_text
FROM numbered GROUP BY file_name, record_no
"""

_UNSAFE_TEXT_TEMPLATE = r"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER (regexp_matches({column}, '[\n\r]')) AS line_break_rows,
       count(*) FILTER ({column} = 'NULL') AS null_word_rows,
       count(*) FILTER (regexp_matches({column}, '[^\x00-\x7F]')) AS non_ascii_rows,
       count(*) FILTER (regexp_matches({column}, '[\n\r]|^NULL$|[^\x00-\x7F]')) AS unsafe_rows
FROM {table}
"""

UNSAFE_TEXT_AUDIT = "UNION ALL".join(
    _UNSAFE_TEXT_TEMPLATE.format(table=table, column=column)
    for table, column in [
        ("accounts", "account_name"),
        ("accounts", "branch"),
        ("postings", "branch"),
        ("postings", "memo"),
        ("typed_rows", "c_string"),
    ]
)

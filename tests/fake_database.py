"""A fake PostgreSQL connection backed by a DuckDB file, for real transactions without a server.

A file lock serialises connections. The few statements that DuckDB does not support are translated.
"""

from __future__ import annotations

import fcntl
import glob
import re
import sys
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_TYPE_NAME = """
    if(data_type LIKE '%[]', '_', '') || CASE regexp_extract(data_type, '^[A-Z]+')
        WHEN 'BIGINT' THEN 'int8' WHEN 'INTEGER' THEN 'int4' WHEN 'DOUBLE' THEN 'float8'
        WHEN 'DECIMAL' THEN 'numeric' WHEN 'BOOLEAN' THEN 'bool' WHEN 'VARCHAR' THEN 'text'
        ELSE lower(data_type) END
"""


class FakeConnection:
    def __init__(self, path: str):
        self._lock = open(path + ".lock", "w")
        fcntl.flock(self._lock, fcntl.LOCK_EX)
        self._database = duckdb.connect(path)
        self._database.execute("CREATE SCHEMA IF NOT EXISTS public; BEGIN")
        self.rowcount = -1

    def cursor(self):
        return self

    def execute(self, statement: str):
        if like_match := re.fullmatch(
            r'CREATE TABLE (.+) \(LIKE "(.+)"\."(.+)" INCLUDING .*', statement
        ):
            ddl_query = "SELECT sql FROM duckdb_tables() WHERE schema_name = ? AND table_name = ?"
            (source_ddl,) = self._database.execute(
                ddl_query, like_match.groups()[1:]
            ).fetchone()
            statement = (
                f"CREATE TABLE {like_match[1]} {source_ddl[source_ddl.index('('):]}"
            )
        if external_match := re.match(
            r"CREATE EXTERNAL TABLE (\S+) (.+) LOCATION \('(.+?)'", statement
        ):
            self._database.execute(
                f"CREATE TABLE {external_match[1]} {external_match[2]}"
            )
            self._insert_files(external_match[1], external_match[3])
        elif segment_match := re.fullmatch(
            r"COPY (.+) FROM '(.+?)' .* ON SEGMENT", statement
        ):
            self._insert_files(
                segment_match[1], segment_match[2].replace("<SEGID>", "*")
            )
        else:
            statement = statement.replace("DROP EXTERNAL", "DROP").replace(
                "udt_name", _TYPE_NAME
            )
            self._database.execute(statement)

    def fetchall(self):
        return self._database.fetchall()

    @contextmanager
    def copy(self, statement: str):
        if query_match := re.match(r"COPY \((.*)\) TO STDOUT", statement):
            rows = self._database.sql(
                f"SELECT COLUMNS(*)::VARCHAR FROM ({query_match[1]})"
            ).fetchall()
            null_match = re.search(r"TO STDOUT .*NULL '(.*)'", statement)
            escape = partial(_escape, null_match[1] if null_match else "\\N")
            yield [(";".join(map(escape, row)) + "\n").encode() for row in rows]
            return
        self._received = b""
        yield self
        self._insert(re.match(r"COPY (.*) FROM STDIN", statement)[1], self._received)

    def write(self, data):
        self._received += data

    def commit(self):
        self._database.execute("COMMIT")

    def close(self):
        self._database.close()
        self._lock.close()

    def _insert_files(self, target: str, pattern: str):
        self._insert(
            target, b"".join(Path(path).read_bytes() for path in glob.glob(pattern))
        )

    def _insert(self, target: str, data: bytes):
        rows = [_fields(line) for line in data.decode().split("\n")[:-1]]
        self._database.executemany(
            f"INSERT INTO {target} VALUES ({'?,' * len(rows[0])})", rows
        )
        self.rowcount = len(rows)


def _fields(line: str) -> list[str | None]:
    return [
        (
            None
            if text == "NULL"
            else re.sub(r"(?s)\\(.)", lambda m: _CONTROL_ESCAPES.get(m[1], m[1]), text)
        )
        for text in re.findall(r"(?s)((?:[^;\\]|\\.)*);", line + ";")
    ]


def _escape(null_marker: str, text: str | None) -> str:
    if text is None:
        return null_marker
    text = re.sub(r"[;\\]", r"\\\g<0>", text)
    for letter, control_char in _CONTROL_ESCAPES.items():
        text = text.replace(control_char, "\\" + letter)
    return text

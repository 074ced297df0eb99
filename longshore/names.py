"""Table and column names, and their quoting in Spark SQL."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "public"


class TableName(NamedTuple):
    """A table name qualified by its namespace (database schema)."""

    namespace: str
    name: str

    @classmethod
    def of(
        cls, table: str | TableName, namespace: str = DEFAULT_NAMESPACE
    ) -> TableName:
        """Parse ``name`` or ``namespace.name``. Use the constructor for names containing dots."""
        if isinstance(table, TableName):
            return table
        qualifier, _, name = table.rpartition(".")
        return cls(qualifier or namespace, name)

    def with_suffix(self, suffix: str) -> TableName:
        """Return this table name with ``suffix`` appended, in the same namespace."""
        return TableName(self.namespace, self.name + suffix)

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"


Table = str | TableName
Names = str | Iterable[str]


def name_list(names: Names) -> tuple[str, ...]:
    """Normalize a comma-separated string or an iterable of names to a tuple."""
    if isinstance(names, str):
        return tuple(name.strip() for name in names.split(",") if name.strip())
    return tuple(names)


def quote(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Build a Spark SQL string literal, escaping ``$`` because Spark expands ``${...}`` in SQL."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots."""
    return F.col(quote(name))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a condition that is true when all of the named columns are non-null."""
    return functools.reduce(operator.and_, (column(name).isNotNull() for name in names))


def int_array(numbers: Iterable[int]) -> Column:
    """Build an integer array literal in a single JVM call instead of one per element."""
    return F.expr(f"array({', '.join(map(str, numbers))})")

"""Constraint validation for Parquet tables, which have no database engine to enforce constraints."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.errors import ConstraintError
from longshore.names import TableName, column, quote
from longshore.table_rules import TableRules

_LITERAL_OR_IDENTIFIER = re.compile(r"""'(?:[^']|'')*'|"((?:[^"]|"")*)\"""")


def enforce_constraints(
    rules: TableRules,
    table: TableName,
    new_df: DataFrame,
    read_existing: Callable[[], DataFrame],
) -> None:
    """Raise ``ConstraintError`` for the first constraint that the new rows violate.

    All row-level constraints are checked in one scan. Primary key uniqueness is checked last,
    across new and existing rows, using partial aggregation to count keys before the shuffle.
    """
    violations = {("not_null", name): column(name).isNull() for name in rules.required}
    violations |= {
        ("check", check): ~F.expr(_to_spark_sql(check)) for check in rules.checks
    }
    if violations:
        counts = new_df.agg(*map(F.count_if, violations.values())).first()
        for (kind, rule), count in zip(violations, counts):
            if count:
                raise ConstraintError(str(table), kind, rule, count)
    if rules.primary_key:
        key_cols = list(map(column, rules.primary_key))
        grouped = (
            new_df.select(key_cols)
            .union(read_existing().select(key_cols))
            .groupBy(key_cols)
        )
        if (
            count := grouped.agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > 1)
            .count()
        ):
            raise ConstraintError(
                str(table), "duplicate_key", ", ".join(rules.primary_key), count
            )


def _to_spark_sql(condition: str) -> str:
    """Requote double-quoted identifiers, which Spark would otherwise parse as string literals."""
    return _LITERAL_OR_IDENTIFIER.sub(
        lambda match: quote(match[1].replace('""', '"')) if match[1] else match[0],
        condition,
    )

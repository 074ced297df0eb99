"""Validate rows against the target table's constraints before they are committed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshore.frames import materialize
from longshore.names import Names, all_not_null, column, name_list
from longshore.operators.screening import ValidatedRows
from longshore.operators.skew import lookup_join

_VIOLATION = "_violation"


@dataclass(frozen=True)
class NotNull:
    """Require a column to be non-null."""

    name: str
    reason: str

    def mark(self, df: DataFrame) -> DataFrame:
        """Flag rows that violate this constraint and have no earlier violation."""
        return _flag_violation(df, column(self.name).isNull(), self.reason)


@dataclass(frozen=True)
class ForeignKey:
    """Require each key without nulls to exist in the parent, under the same column names."""

    keys: Names
    parent: DataFrame
    reason: str

    def mark(self, df: DataFrame) -> DataFrame:
        """Flag rows that violate this constraint and have no earlier violation."""
        keys = name_list(self.keys)
        parent_keys_df = (
            self.parent.select(*keys).distinct().withColumn("_known", F.lit(True))
        )
        is_orphan = F.col("_known").isNull() & all_not_null(keys)
        return _flag_violation(
            lookup_join(df, parent_keys_df, keys), is_orphan, self.reason
        ).drop("_known")


@dataclass(frozen=True)
class Unique:
    """Allow one row per key among rows passing earlier constraints. Keys with nulls are exempt."""

    keys: Names
    reason: str

    def mark(self, df: DataFrame) -> DataFrame:
        """Flag rows that violate this constraint and have no earlier violation.

        An aggregation selects the row to keep for each key. Ranking duplicates with a window
        function would send all rows of a hot key to a single task.
        """
        keys = name_list(self.keys)
        numbered_df = materialize(
            df.withColumn("_row", F.monotonically_increasing_id())
        )
        retained_ids_df = (
            numbered_df.filter(F.col(_VIOLATION).isNull())
            .groupBy(*keys)
            .agg(F.when(F.count("*") > 1, F.min("_row")).alias("_survivor"))
            .dropna()
        )
        is_duplicate = F.col("_row") != F.col("_survivor")
        flagged_df = _flag_violation(
            lookup_join(numbered_df, retained_ids_df, keys), is_duplicate, self.reason
        )
        return flagged_df.drop("_row", "_survivor")


Constraint = NotNull | ForeignKey | Unique


def validate_constraints(
    df: DataFrame, constraints: Sequence[Constraint]
) -> ValidatedRows:
    """Apply constraints in order, rejecting rows with the reason for their first violation."""
    flagged_df = df.withColumn(_VIOLATION, F.lit(None).cast("string"))
    for constraint in constraints:
        flagged_df = constraint.mark(flagged_df)
    columns = list(map(column, df.columns))
    return ValidatedRows.of(flagged_df, F.col(_VIOLATION), columns, columns)


def _flag_violation(df: DataFrame, is_violated: Column, reason: str) -> DataFrame:
    return df.withColumn(
        _VIOLATION, F.coalesce(_VIOLATION, F.when(is_violated, reason))
    )

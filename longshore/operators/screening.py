"""Shared result type for row validation: each row is either accepted or rejected with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"
REJECT = "_reject"


@dataclass(frozen=True)
class ValidatedRows:
    """Accepted and rejected rows in one DataFrame, so they are parsed and validated only once.

    ``rows`` has the columns to load and a ``_reject`` struct, which is null for accepted rows.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        reason: Column,
        load_columns: Sequence[str | Column],
        reject_columns: Sequence[str | Column],
    ) -> ValidatedRows:
        """Select ``load_columns``, capturing ``reject_columns`` where ``reason`` is not null."""
        reject_details = F.struct(*reject_columns, F.col("_reason").alias(REASON))
        tagged_df = df.withColumn("_reason", reason)
        return cls(
            tagged_df.select(
                *load_columns,
                F.when(F.isnotnull("_reason"), reject_details).alias(REJECT),
            )
        )

    @property
    def accepted(self) -> DataFrame:
        """The valid rows to load."""
        return self.rows.filter(f"{REJECT} IS NULL").drop(REJECT)

    @property
    def rejected(self) -> DataFrame:
        """The diagnostic columns and ``reason`` of rows that failed validation."""
        return self.rows.filter(f"{REJECT} IS NOT NULL").selectExpr(f"{REJECT}.*")

"""Table constraint and index definitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from longshore.names import Names, name_list


@dataclass(frozen=True)
class TableRules:
    """A table's constraints and indexes. Any constraint violation rejects the entire load.

    Attributes:
        primary_key: Non-null columns that together uniquely identify a row.
        not_null: Additional columns that must not be null.
        checks: SQL CHECK conditions. As in SQL, a row fails only on false; NULL passes.
        indexes: The columns of each index. Parquet tables store Bloom filters for these columns.
    """

    primary_key: Names = ()
    not_null: Names = ()
    checks: Sequence[str] = ()
    indexes: Sequence[Names] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "primary_key", name_list(self.primary_key))
        object.__setattr__(self, "not_null", name_list(self.not_null))
        object.__setattr__(self, "checks", tuple(self.checks))
        object.__setattr__(self, "indexes", tuple(map(name_list, self.indexes)))

    @property
    def required(self) -> tuple[str, ...]:
        """All non-nullable columns, including the primary key."""
        return (*self.primary_key, *self.not_null)

    @property
    def indexed(self) -> tuple[str, ...]:
        """The distinct columns used by the primary key and indexes."""
        return tuple(dict.fromkeys(sum(self.indexes, self.primary_key)))

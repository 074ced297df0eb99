"""Result types for load metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class PartitionResult(NamedTuple):
    """Metrics from the accepted task attempt for one non-empty partition."""

    partition_no: int
    rows_sent: int
    rows_loaded: int
    task_seconds: float
    attempt_id: int | None = None


@dataclass(frozen=True)
class LoadResult:
    """Aggregate load metrics. ``task_seconds`` is the sum over all tasks, not wall-clock time."""

    rows_sent: int = 0
    rows_loaded: int = 0
    task_seconds: float = 0.0
    partitions: tuple[PartitionResult, ...] = field(
        default=(), repr=False, compare=False
    )

    @classmethod
    def of(cls, partitions: list[PartitionResult]) -> LoadResult:
        """Aggregate partition results. All totals are zero if there are no partitions."""
        return cls(
            sum(partition.rows_sent for partition in partitions),
            sum(partition.rows_loaded for partition in partitions),
            sum((partition.task_seconds for partition in partitions), 0.0),
            tuple(sorted(partitions)),
        )

    def by_owner(self, owners: Sequence[int]) -> dict[int, LoadResult]:
        """Return totals per owner, given each partition's owner. Owners with no rows get zeros."""
        results_by_owner: dict[int, list[PartitionResult]] = {
            owner: [] for owner in owners
        }
        for partition in self.partitions:
            results_by_owner[owners[partition.partition_no]].append(partition)
        return {
            owner: LoadResult.of(partitions)
            for owner, partitions in results_by_owner.items()
        }
